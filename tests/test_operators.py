"""Edge cases of the cleaning, casting, reshaping and parsing operators, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from parcela.functions.casts import lenient_int
from parcela.functions.dates import snapshot_date
from parcela.functions.missing import is_missing
from parcela.operators import clean as C
from parcela.operators import reshape as R
from parcela.operators.union import union_by_name, widen
from parcela.sources.csv_lines import parse_csv_lines


def test_lenient_int_text_doubles_booleans(spark):
    texts = ["3.7", "-3.7", " 4 ", ".5", "1e3", "", "bj", "3000000000", None, "+2", "-0.5", "12."]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_int(df, "s")).collect()]
    assert got == [3, -3, 4, 0, None, None, None, None, None, 2, 0, 12]
    nums = spark.createDataFrame([(2.9,), (-2.9,), (float("nan"),), (float("inf"),), (1e12,), (None,)], "d double")
    assert [r[0] for r in nums.select(lenient_int(nums, "d")).collect()] == [2, -2, None, None, None, None]
    flags = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in flags.select(lenient_int(flags, "b")).collect()] == [1, 0, None]


def test_missing_dispatches_on_type(spark):
    df = spark.createDataFrame(
        [("None", float("nan"), None), ("nan", 1.0, True), ("NaN", None, False), ("", 2.0, None)],
        "s string, d double, b boolean",
    )
    rows = df.select(*[is_missing(df, c).alias(c) for c in df.columns]).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (True, False, False), (False, True, False), (False, False, True)]


def test_snapshot_dates(spark):
    df = spark.createDataFrame([("2020_01_15_listings",), ("latest_listings",), ("2020_02_30_x",)], "s string")
    got = [r[0] for r in df.select(snapshot_date("s")).collect()]
    assert str(got[0]) == "2020-01-15" and got[1] is None and got[2] is None


def test_dedup_rows_nulls_nan_and_signed_zero(spark):
    rows = [(None,), (None,), (float("nan"),), (float("nan"),), (0.0,), (-0.0,)]
    df = spark.createDataFrame(rows, "x double")
    out = C.dedup_rows(df)
    assert out.count() == 3
    assert C.dedup_rows(out).count() == 3


def test_drop_sparse_columns_threshold_and_empty(spark):
    rows = [(i, None if i < 8 else "v", None if i < 9 else "w") for i in range(10)]
    df = spark.createDataFrame(rows, "k int, eight string, nine string")
    assert C.drop_sparse_columns(df).columns == ["k", "eight"]
    empty = spark.createDataFrame([], "k int, v string")
    assert C.drop_sparse_columns(empty).columns == ["k", "v"]


def test_missing_profile_empty_table_share_is_null(spark):
    empty = spark.createDataFrame([], "k int, v string")
    rows = C.missing_profile(empty).collect()
    assert {r["column"] for r in rows} == {"k", "v"} and all(r["share"] is None for r in rows)


def test_dedup_by_key_same_survivor_under_any_partitioning(spark):
    rows = [("a", 2, "x"), ("a", 1, "y"), ("b", 3, None), ("b", 3, "z"), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, v int, w string")
    one = sorted(map(tuple, C.dedup_by_key(df.repartition(1), ["k"]).collect()))
    four = sorted(map(tuple, C.dedup_by_key(df.repartition(4, "v"), ["k"]).collect()))
    assert one == four and len(one) == 3
    assert C.dedup_by_key(df, ["k"]).columns == ["k", "v", "w"]


def test_duplicate_key_check_counts_null_parts(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), (None, None)], "k string, s string")
    row = C.duplicate_key_check(df, ["k", "s"]).first()
    assert (row["rows"], row["distinct_keys"], row["repeated"]) == (4, 3, 1)


def test_impute_mean_truncates(spark):
    df = spark.createDataFrame([("2",), ("3",), ("3",), ("bj",), (None,)], "floor string")
    assert [r[0] for r in C.impute_mean(df, "floor").collect()] == [2, 3, 3, 2, 2]
    none = spark.createDataFrame([("bj",), (None,)], "floor string")
    assert [r[0] for r in C.impute_mean(none, "floor").collect()] == [None, None]


def test_recode_values_keeps_unknowns(spark):
    df = spark.createDataFrame([("good", True), ("nan", False), (None, None), ("Good", True)], "status string, hasLift boolean")
    out = C.recode_values(df, {"status": {"newdevelopment": "1", "renew": "2", "good": "3"},
                               "hasLift": {"True": "1", "False": "0"}})
    assert [tuple(r) for r in out.collect()] == [("3", "1"), ("nan", "0"), (None, None), ("Good", "1")]


def test_stringify_keeps_nulls(spark):
    df = spark.createDataFrame([(True, {"a": "x", "b": None}), (None, None)], "f boolean, s struct<a:string,b:string>")
    assert [tuple(r) for r in C.stringify_columns(df).collect()] == [("True", '{"a":"x"}'), (None, None)]


def test_explode_and_flatten(spark):
    df = spark.createDataFrame(
        [("n1", [(1, 2)]), ("n2", [(3, 4), (5, None)]), ("n3", [])],
        "name string, info array<struct<year:int,pop:int>>",
    )
    assert R.explode_records(df, "info").count() == 3
    s = spark.createDataFrame([(1, None), (2, ("t", "s"))], "id int, d struct<typology:string,subTypology:string>")
    flat = R.flatten_structs(s, ["d", "absent"])
    assert flat.columns == ["id", "typology", "subTypology"]
    assert flat.orderBy("id").first()["typology"] is None
    clash = spark.createDataFrame([(1, "x", ("t", "s"))], "id int, typology string, d struct<typology:string,subTypology:string>")
    with pytest.raises(ValueError):
        R.flatten_structs(clash, ["d"])


def test_select_columns_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert R.select_columns(df, keep=["c", "a"], drop=["a"]).columns == ["c", "a"]
    assert R.select_columns(df, drop=["b"]).columns == ["a", "c"]
    assert R.select_columns(df).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        R.select_columns(df, keep=["z"])


def test_union_widens_types(spark):
    assert widen(T.IntegerType(), T.LongType()) == T.LongType()
    assert widen(T.IntegerType(), T.StringType()) == T.StringType()
    a = spark.createDataFrame([(1, 5)], "floor int, k int")
    b = spark.createDataFrame([("bj", 6, "d")], "floor string, k long, extra string")
    out = union_by_name([a, b])
    assert out.columns == ["floor", "k", "extra"]
    assert dict(out.dtypes) == {"floor": "string", "k": "bigint", "extra": "string"}
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("1", 5, None), ("bj", 6, "d")], key=str)


def test_csv_lines_align_by_each_files_header(spark):
    # made-up CSV lines: two files with reordered, renamed headers, a quoted comma and a short line
    lines = [
        ("a.csv", 0, "Codi Incident,NK Any,Nom barri"),
        ("a.csv", 1, '01,2020,"Vila, Nova"'),
        ("a.csv", 2, "02,2021"),
        ("b.csv", 0, "Nom_barri,Codi_Incident,NK_Any"),
        ("b.csv", 1, '"El ""Port""", 03, 2019'),
        ("b.csv", 2, "Mar,04, 2018"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    cols = [("Codi_Incident", "string"), ("Nom_barri", "string"), ("NK_Any", "int")]
    rows, rejected = parse_csv_lines(df, cols, {"Codi Incident": "Codi_Incident", "NK Any": "NK_Any", "Nom barri": "Nom_barri"})
    got = sorted(map(tuple, rows.collect()), key=str)
    assert ("01", "Vila, Nova", 2020) in got
    assert (" 03", 'El "Port"', 2019) in got
    assert ("04", "Mar", 2018) in got
    assert [(r["file_name"], r["line_no"]) for r in rejected.collect()] == [("a.csv", 2)]
