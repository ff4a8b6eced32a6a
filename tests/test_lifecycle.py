"""Listings followed over crawls, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from parcela.plans.landing import listing_lifecycle_frame


def test_lifecycle_takes_the_latest_price_of_each_crawl(spark):
    rows = [
        ("a", "2020_01_01_listings", "2020-01-01 10:00:00", 100.0),
        ("a", "2020_01_01_listings", "2020-01-01 12:00:00", 90.0),  # loaded later: this price counts
        ("a", "2020_02_01_listings", "2020-02-01 10:00:00", 80.0),
        ("a", "2020_02_01_listings", "2020-02-01 10:00:00", 80.0),
        ("a", "2020_03_01_listings", "2020-03-01 10:00:00", 95.0),
        ("b", "2020_01_01_listings", "2020-01-01 10:00:00", None),
        ("b", "latest_listings", "2020-04-01 10:00:00", 7.0),
    ]
    df = spark.createDataFrame(rows, "propertyCode string, snapshot string, loaded_at string, price double")
    got = {r[0]: tuple(r)[1:] for r in listing_lifecycle_frame(df).collect()}
    first, last = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert got == {"a": (first, last, 3, 90.0, 95.0, 1, 1, True), "b": (first, first, 1, None, None, 0, 0, False)}
