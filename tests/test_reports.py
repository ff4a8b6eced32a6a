"""Name reconciliation and reports, checked against exact or independent computations."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from parcela.plans import geography as GEO
from parcela.plans import landing as L
from parcela.plans import presets as P


def python_normal_form(name: str) -> str:
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    spaced = re.sub(r"[-'’]", " ", plain.lower())
    return re.sub(r"\s+", " ", spaced).strip()


def test_normal_form_matches_unicode_decomposition(spark, medium):
    names = GEO.source_names(spark, medium).select("source_name").distinct()
    rows = names.select("source_name", GEO.normal_form(F.col("source_name")).alias("form")).collect()
    assert rows
    for r in rows:
        assert r["form"] == python_normal_form(r["source_name"]), r["source_name"]


def test_reconcile_flags_unmatched_and_is_unique(spark, medium):
    out = GEO.reconcile_names(spark, medium)
    rows = out.collect()
    keys = Counter((r["source"], r["source_name"]) for r in rows)
    assert max(keys.values()) == 1
    assert all((r["_id"] is None) == (not r["matched"]) for r in rows)
    assert all(r["canonical"] is not None for r in rows if r["matched"])
    assert any(r["matched"] for r in rows if r["source"] == "income")


def test_approx_distinct_within_five_percent(spark, small):
    approx = {(r[0], r[1]): r[2] for r in L.approx_distinct_listings(spark, small).collect()}
    exact_rows = L._formatted_listings(spark, small).groupBy("neighborhood", "year").agg(
        F.count_distinct("propertyCode").alias("n")).collect()
    exact = {(r[0], r[1]): r[2] for r in exact_rows}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_top_values_thresholds(spark, medium):
    got = {(r["column"], r["value"]): r["count"] for r in L.approx_top_values(spark, medium).collect()}
    listings = P.read(spark, medium, P.LISTINGS)
    for column in L.APPROX_TOP_COLUMNS:
        counts = listings.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("v")).count().collect()
        total = sum(r["count"] for r in counts)
        for r in counts:
            share = r["count"] / total
            if share > 0.01:
                assert (column, r["v"]) in got
            if share < 0.005:
                assert (column, r["v"]) not in got
            if (column, r["v"]) in got:
                assert abs(got[(column, r["v"])] - r["count"]) <= 0.05 * r["count"]


def test_polygon_audit_accounts_for_every_row(spark, small):
    audit = GEO.polygon_assignment_audit(spark, small).collect()
    total = sum(r["inside"] + r["nearest"] + r["no_coordinates"] for r in audit)
    assert total == P.read(spark, small, P.LISTINGS).count()
    assert sum(1 for r in audit if r["feature_id"] is None) == 1
    barri = P.read(spark, small, P.BOUNDARIES).where("TIPUS_UA = 'BARRI'").select("feature_id").distinct().count()
    assert sum(1 for r in audit if r["feature_id"] is not None) == barri


def test_price_outliers_flag_zero_and_extreme_prices(spark):
    from parcela.plans.features import price_outliers_frame

    # made-up listings: one neighbourhood with a zero price and a hundredfold price
    rows = [(f"c{i}", "s", "A", 100.0 + i) for i in range(20)] + [("z", "s", "A", 0.0), ("h", "s", "A", 11000.0),
                                                                     ("n", "s", None, 5.0)]
    df = spark.createDataFrame(rows, "propertyCode string, name string, neighborhood string, price double")
    got = {r["propertyCode"]: r["reason"] for r in price_outliers_frame(df).collect()}
    assert got == {"z": "not_positive", "h": "too_high"}


def test_district_summary_counts_every_feature_row(spark, small):
    from parcela.plans import features as FE

    summary = FE.district_year_summary(spark, small).collect()
    assert sum(r["listings"] for r in summary) == FE.build_feature_table(spark, small).count()
    assert all(r["district"] is not None for r in summary)
