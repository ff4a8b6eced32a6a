"""Feature drift against exact shares, and price changes as a stream against plain histories."""

from __future__ import annotations

import datetime as dt
import random

from parcela.plans import drift as D
from parcela.plans import landing as L
from parcela.plans import presets as P
from parcela.sources.zones import collection_path
from parcela.streaming import price_changes as PC


def exact_shift(a: list[int], b: list[int]) -> float | None:
    if not a or not b:
        return None
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_stays_within_the_error_of_exact_shares(spark, tmp_path):
    draw = random.Random(3)
    columns = ["snapshot", *D.FEATURES]
    rows, values = [], {}
    for month, (centre, size) in enumerate([(100, 3000), (100, 4000), (160, 2500), (400, 3)], 1):
        prices = [int(draw.gauss(centre, 30)) for _ in range(size)]
        values[dt.date(2020, month, 1)] = prices
        rows += [(f"2020_{month:02d}_01_x", i, "4.9", "nan" if month < 4 else "7", 3, float(price), 2, None) for i, price in enumerate(prices)]
    rows += rows[:500] + [("latest", 1, "1", "1", 1, 1.0, 1, 1.0)]  # repeats don't count, nor does a folder without a date
    types = "snapshot string, bathrooms long, distance string, floor string, numPhotos long, price double, rooms long, size double"
    listings = spark.createDataFrame(rows, types).select(columns)
    later = listings.where("snapshot >= '2020_03'")
    assert len(D.refresh_summaries(spark, listings.where("snapshot < '2020_03'"), str(tmp_path))) == 2
    assert D.refresh_summaries(spark, later, str(tmp_path)) == ["2020_03_01_x", "2020_04_01_x"]
    assert D.refresh_summaries(spark, listings, str(tmp_path)) == []
    stored = spark.read.parquet(collection_path(str(tmp_path), P.REPORT_ZONE, D.COLLECTION))
    found = {(r.feature, r.crawl): r for r in D.drift_frame(stored).collect()}
    assert len(found) == 4 * len(D.FEATURES)
    before: list[int] = []
    for crawl, prices in values.items():
        row, shift = found["price", crawl], exact_shift(before, prices)
        assert row.value_count == len(prices)
        assert max(sum(p < row.median for p in prices), sum(p > row.median for p in prices)) <= 0.51 * len(prices)
        assert row.shift is None if shift is None else abs(row.shift - shift) < 0.02, (row.shift, shift)
        before = prices
    assert found["distance", dt.date(2020, 2, 1)].shift == 0 and found["distance", dt.date(2020, 2, 1)].median == 4
    assert tuple(found["size", dt.date(2020, 2, 1)])[2:] == (0, None, None)
    assert found["floor", dt.date(2020, 4, 1)].shift is None  # no values before


def test_price_changes_are_corrected_by_late_files(spark, tmp_path):
    draw = random.Random(8)
    rows = [(f"c{i % 12}", f"2021_{draw.randint(1, 9):02d}_01_x", dt.datetime(2022, 1, draw.randint(1, 5), draw.randint(0, 2)), float(draw.randint(1, 3))) for i in range(400)]
    rows += [("c1", "latest", dt.datetime(2023, 1, 1), 99.0)] + rows[:50]
    draw.shuffle(rows)
    listings = spark.createDataFrame(rows, "propertyCode string, snapshot string, loaded_at timestamp_ntz, price double")
    paths = [str(tmp_path / name) for name in ("landing", "log", "checkpoint")]
    for start in range(0, len(rows), 90):  # the stream stops after each part; old crawls keep arriving
        spark.createDataFrame(rows[start : start + 90], listings.schema).repartition(2).write.mode("append").parquet(paths[0])
        PC.follow_prices(spark, paths[0], listings.schema, *paths[1:], files_per_batch=1)
    PC.follow_prices(spark, paths[0], listings.schema, *paths[1:])
    seen: dict = {}
    for code, name, loaded, price in rows:
        if name != "latest":
            crawl = dt.date(2021, int(name[5:7]), 1)
            seen[code, crawl] = max(seen.get((code, crawl), (loaded, price)), (loaded, price))
    expected = set()
    for (code, crawl), (_, price) in seen.items():
        before = max((other for c, other in seen if c == code and other < crawl), default=None)
        if before and seen[code, before][1] != price:
            expected.add((code, crawl, before, seen[code, before][1], price))
    found = [tuple(r) for r in PC.current_changes(spark, paths[1]).collect()]
    assert len(found) == len(expected) and set(found) == expected
    moves = {r.propertyCode: r.price_cuts + r.price_rises for r in L.listing_lifecycle_frame(listings).collect()}
    assert {code: n for code, n in moves.items() if n} == {code: sum(f[0] == code for f in found) for code in {f[0] for f in found}}


def test_price_changes_are_found_without_a_python_call_per_listing(spark):
    rows = [("a", "2021_01_01_x", dt.datetime(2021, 1, 2), 5.0), ("a", "2021_02_01_x", dt.datetime(2021, 2, 2), 4.0), ("a", "2021_03_01_x", dt.datetime(2021, 3, 2), float("nan"))]
    listings = spark.createDataFrame(rows, "propertyCode string, snapshot string, loaded_at timestamp_ntz, price double")
    held = PC.new_entries(PC.crawl_prices(listings.where("snapshot < '2021_02'")), None)
    entries = PC.new_entries(PC.crawl_prices(listings), held)
    assert "Python" not in entries._jdf.queryExecution().executedPlan().toString()
    assert {(r.crawl.month, r.price, r.previous_price, r.holds) for r in entries.collect()} == {(2, 4.0, 5.0, True), (3, None, None, False)}
