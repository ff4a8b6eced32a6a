"""What the streaming jobs shuffle per batch."""

from __future__ import annotations

from parcela.streaming.common import new_rows, write_batch


def test_rows_of_a_batch_are_shuffled_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    write_batch(new_rows(spark, spark.range(5).selectExpr("id", "nullif(id, 3) AS name"), path, 0), path, 0)
    batch = spark.range(3, 8).union(spark.range(3, 8)).selectExpr("id", "nullif(id, 3) AS name")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = new_rows(spark, batch, path, 1)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2, plan  # the batch's rows, and the keys stored before
        assert sorted(row.id for row in fresh.collect()) == [5, 6, 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
