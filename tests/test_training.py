"""Split, indexing, model laws and selection rules of the training stage."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from parcela.plans import presets as P
from parcela.plans import training as TR


def _expected_split(code: str):
    h = int(hashlib.md5(f"42:{code}".encode()).hexdigest()[:8], 16)
    train = h % 100 < 70
    return train, (h // 100) % 5 if train else None


def test_split_is_hash_based_and_partition_independent(spark):
    codes = [str(i * 7919) for i in range(400)]
    df = spark.createDataFrame([(c,) for c in codes], "propertyCode string")
    one = {r[0]: (r[1], r[2]) for r in TR.split_columns(df.repartition(1)).collect()}
    many = {r[0]: (r[1], r[2]) for r in TR.split_columns(df.repartition(7)).collect()}
    assert one == many
    assert all(one[c] == _expected_split(c) for c in codes)
    share = sum(1 for v in one.values() if v[0]) / len(one)
    assert 0.6 < share < 0.8


def test_indexer_orders_by_frequency_then_text_and_keeps_unseen(spark):
    from pyspark.ml.feature import StringIndexer

    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = StringIndexer(inputCol="v", outputCol="i", handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    assert model.labels == ["c", "a", "b"]
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "v string")
    assert [r["i"] for r in model.transform(test).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_depth_one_tree_predicts_group_means(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    rows = [(float(i % 2), 100.0 + (i % 2) * 50 + (i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, label double")
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = DecisionTreeRegressor(maxDepth=1, seed=42).fit(data)
    preds = {r["x"]: r["prediction"] for r in model.transform(data).select("x", "prediction").distinct().collect()}
    means = {r["x"]: r["m"] for r in df.groupBy("x").agg(F.avg("label").alias("m")).collect()}
    assert preds == pytest.approx(means)


def test_bins_cover_largest_category_set(spark):
    rows = [(str(i), 0, "flat", 1) for i in range(73)]
    df = spark.createDataFrame(rows, "neighborhood string, exterior int, propertyType string, status int")
    assert TR.max_bins(df) == 74


def test_tie_goes_to_the_tree():
    assert TR.choose({TR.FOREST: 1.0, TR.TREE: 1.0}) == TR.TREE
    assert TR.choose({TR.FOREST: 0.5, TR.TREE: 1.0}) == TR.FOREST


def test_rmse_table_matches_definition(spark):
    preds = spark.createDataFrame([("m", "a", 1.0, 2.0), ("m", "b", 3.0, 1.0)], "model string, propertyCode string, price double, prediction double")
    row = TR.rmse_table(preds).first()
    assert row["rows"] == 2 and row["rmse"] == pytest.approx(((1 + 4) / 2) ** 0.5)


def test_model_round_trip_and_versions(spark, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    df = spark.createDataFrame([(float(i), float(i * 2)) for i in range(50)], "x double, label double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="features"),
                             DecisionTreeRegressor(maxDepth=3, seed=42)]).fit(df)
    root = str(tmp_path)
    assert TR.save_model_version(spark, model, root, P.MODEL_NAME) == 1
    assert TR.save_model_version(spark, model, root, P.MODEL_NAME) == 2
    loaded = TR.load_model_version(spark, root, P.MODEL_NAME, 1)
    a = [r["prediction"] for r in model.transform(df).collect()]
    b = [r["prediction"] for r in loaded.transform(df).collect()]
    assert a == b
    with pytest.raises(LookupError):
        TR.load_model_version(spark, root, P.MODEL_NAME, 9)


def test_forest_does_not_depend_on_partitioning(spark):
    rows = spark.range(600).selectExpr("cast(id % 17 as double) x", "cast(id % 5 as double) y", "cast(id * 37 % 101 as double) label")
    shown = []
    for partitions in (3, 8):
        data = TR.assembler().copy().setInputCols(["x", "y"]).transform(TR.arranged(rows.repartition(partitions)))
        shown.append(TR.forest(num_trees=3).fit(data).toDebugString.split("\n")[1:])
    assert shown[0] == shown[1]


def test_error_report_by_neighbourhood(spark):
    scored = spark.createDataFrame([("A", 10.0, 13.0), ("A", 20.0, 16.0), (None, 5.0, 5.0)],
                                   "neighborhood string, price double, prediction double")
    got = {r["neighborhood"]: tuple(r)[1:] for r in TR.error_by_neighborhood(scored, 10.0).collect()}
    assert got["A"] == pytest.approx((2, 12.5**0.5, -0.5, 50**0.5))
    assert got[None] == pytest.approx((1, 0.0, 0.0, 5.0))


def test_large_tables_are_fitted_fewer_at_a_time():
    assert TR.fits_at_once(0) == TR.fits_at_once(100_000) == 8
    assert TR.fits_at_once(2_000_000) == 5
    assert TR.fits_at_once(50_000_000) == 2


def test_forest_remembers_nodes_and_stays_the_same(spark):
    rows = spark.range(400).selectExpr("cast(id % 17 as double) x", "cast(id % 5 as double) y", "cast(id * 37 % 101 as double) label")
    data = TR.assembler().copy().setInputCols(["x", "y"]).transform(TR.arranged(rows))
    forest = TR.forest(num_trees=3, max_depth=6)
    assert forest.getCacheNodeIds()
    shown = [f.fit(data).toDebugString.split("\n")[1:] for f in (forest, forest.copy().setCacheNodeIds(False))]
    assert shown[0] == shown[1]
