"""Market reports on made-up listings, compared with plain loops over all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from statistics import median

from pyspark.sql import functions as F

from parcela.operators.as_of import latest_as_of
from parcela.operators.nearby import EARTH_RADIUS, nearest_neighbours
from parcela.plans import market as M

LISTING = (
    "propertyCode string, snapshot string, loaded_at timestamp_ntz, price double, propertyType string, rooms long, bathrooms long, "
    "floor string, address string, size double, latitude double, longitude double"
)


def ground(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(part)))


def test_latest_record_at_or_before(spark):
    draw = random.Random(1)
    left = [(i, draw.choice(["hot", "hot", "a", "b", None]), draw.choice([None, *range(2005, 2020)])) for i in range(300)]
    records = [(draw.choice(["hot", "a", "c", None]), draw.choice([None, *range(2000, 2018)]), draw.choice([None, 1.0, 2.0]), i % 7) for i in range(90)]
    rows = spark.createDataFrame(left, "id long, key string, year int")
    known = spark.createDataFrame(records, "key string, since int, x double, y long")
    found = latest_as_of(rows, known, "key", "year", "since", ["x", "y"]).collect()

    def best(key, year):
        fits = [(r[1], r[2] if r[2] is not None else -math.inf, r[3]) for r in records if None not in (key, year, r[1]) and r[0] == key and r[1] <= year]
        at, x, y = max(fits, default=(None, None, None))
        return at, None if x == -math.inf else x, y

    assert sorted(map(tuple, found), key=str) == sorted(((i, key, year, *best(key, year)) for i, key, year in left), key=str)


def test_income_names_meet_in_normal_form(spark):
    placed = spark.createDataFrame([("Sant Martí", 2012), ("Sant Martí", 2009), ("El Raval", 2012)], "neighborhood string, year int")
    income = [(" sant  MARTI", 2010, 5, 90.0), ("Sant-Martí", 2010, 9, 80.0), ("sant martí", 2011, None, 1.0), ("el raval", 2013, 1, 1.0)]
    found = M.income_as_of_frame(placed, spark.createDataFrame(income, "neigh_name string, year long, pop long, RFD double"))
    assert sorted(map(tuple, found.select("neighborhood", "year", "income_year", "pop", "RFD").collect()), key=str) == [
        ("El Raval", 2012, None, None, None), ("Sant Martí", 2009, None, None, None), ("Sant Martí", 2012, 2010, 5, 90.0)]


def made_up_listings(size: int) -> list[tuple]:
    draw = random.Random(size)
    places = [(41.4 + draw.gauss(0, 0.02), 2.15 + draw.gauss(0, 0.02)) for _ in range(size)]
    places += [(-17.0, 179.99999), (-17.0, -179.99999), (89.9999, 10.0), (89.9999, -170.0), (0.0, 0.0), (None, 1.0), (math.nan, 1.0)]
    rows = []
    for i, (lat, lon) in enumerate(places):
        lat, lon = (41.4, 2.15) if i % 3 == 0 and i < size else (lat, lon)  # a third of them share one place
        code, kind, rooms = f"{i * 37 % 1000:03d}", draw.choice(["flat", "flat", "studio"]), draw.choice([None, 1, 2, 2])
        kind, rooms = ("villa", 9) if i >= size else (kind, rooms)
        for month in (1, 2):
            rows.append((code, f"2020_0{month}_01_listings", dt.datetime(2020, month, 2), draw.choice([0.0, 100.0 + i, 200.0 + i]),
                         kind, rooms, 1, "1", "a", 50.0, lat, lon))
    return rows + rows[:5] + [("000", "latest", dt.datetime(2020, 9, 1), 5.0, "loft", 7, 1, "1", "a", 1.0, 1.0, 1.0)]


def test_comparables_equal_all_pairs(spark):
    rows = made_up_listings(400)
    found: dict = {}
    for r in M.comparable_listings_frame(spark.createDataFrame(rows, LISTING).repartition(7)).collect():
        found.setdefault(r.propertyCode, []).append((r["rank"], r.comparable_code, r.distance_m, r.comparable_price))
    last = {}
    for r in rows:
        if r[1].startswith("2020_02"):
            price = max(x[3] for x in rows if x[:3] == r[:3])
            if r[5] is not None and price > 0 and None not in r[10:] and not math.isnan(r[10]) and r[10:] != (0.0, 0.0):
                last[r[0]] = (r[4], r[5], r[10:], price)
    expected = {}
    for code, (kind, rooms, place, _) in last.items():
        near = sorted((ground(place, other[2]), c) for c, other in last.items() if c != code and other[:2] == (kind, rooms))[:5]
        if near:
            expected[code] = [(i, c, d, last[c][3]) for i, (d, c) in enumerate(near, 1)]
    assert found.keys() == expected.keys()
    for code, near in expected.items():
        got = sorted(found[code])
        assert [g[:2] + g[3:] for g in got] == [e[:2] + e[3:] for e in near], code
        assert all(abs(g[2] - e[2]) < 1e-3 for g, e in zip(got, near))


def test_few_far_points_are_all_neighbours(spark):
    places = [("a", 0.0, 0.5), ("b", 0.3, 0.9), ("c", 45.0, 180.0)]
    points = spark.createDataFrame([(code, "g", lat, lon) for code, lat, lon in places], "code string, kind string, lat double, lon double")
    for frame, size in ((points, 3), (points.where("code < 'c'"), 2)):
        found = nearest_neighbours(frame, "code", ["kind"], "lat", "lon", 5).collect()
        assert {(r.code, r.neighbour) for r in found} == {(a, b) for a in "abc"[:size] for b in "abc"[:size] if a != b}


def test_relisted_flats_equal_all_pairs(spark):
    draw = random.Random(4)
    rows, flats = [], {}
    for i in range(260):
        lat, lon = 41.4 + draw.choice([0, 0, 0.0001, 0.0002, 0.0003, 0.01]), 2.1 + draw.choice([0, 0, 0.0001, 0.0003])
        values = (draw.choice(["flat", "loft"]), draw.choice([None, 2, 3]), draw.choice([1, 1, 2]), draw.choice(["1", "1", "nan"]),
                  draw.choice([" Carrer A 1 ", "Carrer A 1", None]), draw.choice([50.0, 52.0, 60.0, None]), lat, lon)
        first = draw.randint(1, 11)
        months = range(first, min(12, first + draw.randint(0, 2)) + 1)
        prices = {m: float(draw.randint(100, 120)) for m in months}
        rows += [(f"c{i}", f"2021_{m:02d}_01_x", dt.datetime(2021, m, 3), prices[m], *values) for m in months]
        flats[f"c{i}"] = (values, dt.date(2021, months[0], 1), dt.date(2021, months[-1], 1), prices[months[0]], prices[months[-1]])
    expected = {}
    for code, (new, since, _, price, _) in flats.items():
        options = []
        for other, (old, _, until, _, before) in flats.items():
            pairs = [(a.strip() if isinstance(a, str) else a, b.strip() if isinstance(b, str) else b) for a, b in zip(old[1:5], new[1:5])]
            agreeing = sum(a == b and a not in (None, "nan") for a, b in pairs)
            agreeing += None not in (old[5], new[5]) and abs(old[5] - new[5]) <= 0.05 * max(old[5], new[5])
            if until < since and old[0] == new[0] and agreeing >= 4 and ground(old[6:], new[6:]) <= 30:
                options.append((-agreeing, -until.toordinal(), other, (since - until).days, price - before))
        if options:
            best = min(options)
            expected[code] = (code, best[2], -best[0], best[3], best[4])
    found = {r.propertyCode: tuple(r) for r in M.relisted_frame(spark.createDataFrame(rows, LISTING)).collect()}
    assert len(expected) > 30
    assert found == expected


def test_subtotals_equal_figures_computed_afresh(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, 1, 2]), draw.choice([2020, 2021]), draw.choice(["flat", "loft"]), f"c{draw.randint(0, 60)}", float(draw.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(rows, "district_code long, year int, propertyType string, propertyCode string, price double")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in M.price_cube_frame(df).collect()}
    expected = {}
    for kept in itertools.product([True, False], repeat=3):
        groups: dict = {}
        for r in rows:
            groups.setdefault((not kept[0], *(value if keep else None for value, keep in zip(r, kept))), []).append(r)
        expected |= {key: (len({r[3] for r in group}), median(r[4] for r in group)) for key, group in groups.items()}
    assert found == expected


def test_reports_over_empty_tables(spark):
    listings = spark.createDataFrame([], LISTING)
    assert M.comparable_listings_frame(listings).collect() == []
    assert M.relisted_frame(listings).collect() == []
    assert M.latest_listings(listings.where(F.lit(True))).collect() == []
