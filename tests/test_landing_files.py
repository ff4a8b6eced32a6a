"""Reading dated snapshot folders: drifting schemas, unreadable files, undated folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcela.sources.landing_files import read_csv_lines, read_snapshot_folders, scan_source, snapshot_schema_drift


def test_drift_corruption_and_undated_folders(spark, tmp_path):
    root = tmp_path / "snapshots"
    spark.createDataFrame([("a", 3, "x")], "code string, floor int, extra string").write.parquet(str(root / "2020_01_15_listings"))
    spark.createDataFrame([("b", "bj"), ("c", None)], "code string, floor string").write.parquet(str(root / "2020_02_15_listings"))
    spark.createDataFrame([("d", "1")], "code string, floor string").write.parquet(str(root / "latest_listings"))
    broken = root / "2020_03_15_listings"
    broken.mkdir()
    # made-up damaged file: a Parquet header with no valid footer
    (broken / "part-0.parquet").write_bytes(b"PAR1 not really parquet")
    (broken / "notes.txt").write_text("not parquet\n")
    rows, report = read_snapshot_folders(spark, str(root))
    got = sorted((r["code"], r["floor"], r["extra"], r["name"], r["month"]) for r in rows.collect())
    assert got == [("a", "3", "x", "2020_01_15_listings", 1), ("b", "bj", None, "2020_02_15_listings", 2),
                   ("c", None, None, "2020_02_15_listings", 2)]
    assert dict(rows.dtypes)["floor"] == "string"
    reasons = sorted((r["reason"], r["entry"].rsplit("/", 2)[-2] if r["reason"] == "unreadable_file" else r["entry"])
                     for r in report.collect())
    assert reasons == [("undated_folder", "latest_listings"), ("unreadable_file", "2020_03_15_listings")]
    assert rows.where(F.col("name") == "latest_listings").count() == 0


def test_files_with_other_types_are_read_and_listed_as_drift(spark, tmp_path):
    root = tmp_path / "snapshots"
    spark.createDataFrame([("a", 3)], "code string, floor int").write.parquet(str(root / "2020_01_15_listings"))
    spark.createDataFrame([("b", "bj", 1.5)], "code string, floor string, size double").write.mode("append").parquet(
        str(root / "2020_01_15_listings"))
    rows, report = read_snapshot_folders(spark, str(root))
    assert sorted((r["code"], r["floor"], r["size"]) for r in rows.collect()) == [("a", "3", None), ("b", "bj", 1.5)]
    assert report.count() == 0
    drift = {(r["column"], r["type"]): (r["rows"], r["drifted"]) for r in snapshot_schema_drift(spark, str(root)).collect()}
    assert drift == {("code", "string"): (2, False), ("floor", "int"): (1, True), ("floor", "string"): (1, True),
                     ("size", "double"): (1, True), ("size", "absent"): (1, True)}


def test_source_merges_all_columns_and_kinds(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "code string, x int").write.parquet(str(tmp_path / "one"))
    spark.createDataFrame([("b", 2)], "code string, y int").write.parquet(str(tmp_path / "two"))
    (tmp_path / "more.json").write_text('[{"code": "c"}, {"code": "d", "z": [1, 2]}]')
    (tmp_path / "lines.csv").write_text("code,w\ne,5\n")
    rows = scan_source(spark, str(tmp_path)).collect()
    assert sorted((r["code"], r["x"], r["y"], r["w"]) for r in rows) == [
        ("a", 1, None, None), ("b", None, 2, None), ("c", None, None, None), ("d", None, None, None), ("e", None, None, "5")]


def test_csv_file_without_header_has_only_data_lines(spark, tmp_path):
    (tmp_path / "with.csv").write_text('"code",w\na,1\n')
    (tmp_path / "without.csv").write_text("b,2\nc,3\n")
    lines = read_csv_lines(spark, str(tmp_path), {"code", "w"}).collect()
    assert sorted((r["line"], r["line_no"] > 0) for r in lines) == [('"code",w', False), ("a,1", True), ("b,2", True), ("c,3", True)]
