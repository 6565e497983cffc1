"""Reports over the star schema against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from estateflow import jobs
from estateflow.plans import star_reports
from tests import plain_rules as ref


def test_stale_listings(spark, odd_dir):
    as_of, latest = dt.datetime(2026, 1, 1), {}
    for d in ref.rows(odd_dir, "listing_docs"):
        if d["id"] is not None:
            latest[d["id"]] = max(latest.get(d["id"], (dt.datetime.min, "")), (d["scraped_at"], d["source_file"]))
    stale = {i: v for i, v in latest.items() if as_of - v[0] > dt.timedelta(days=90)}
    files = Counter(f for _, f in stale.values())
    want = {(f, i, at, (as_of - at).days, files[f]) for i, (at, f) in stale.items()}
    got = [tuple(r) for r in jobs.stale_listings(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_stale_listings_at_the_limit(spark):
    rows = [("a", dt.datetime(2025, 10, 3), "f"), ("b", dt.datetime(2025, 10, 2, 23, 59), "f"), ("b", dt.datetime(2025, 1, 1), "g"), (None, dt.datetime(2020, 1, 1), "f")]
    docs = spark.createDataFrame(rows, "id string, scraped_at timestamp_ntz, source_file string")
    got = star_reports.stale_listings(docs, dt.datetime(2026, 1, 1)).collect()
    assert [tuple(r) for r in got] == [("f", "b", dt.datetime(2025, 10, 2, 23, 59), 90, 1)]


def test_listing_calendar(spark):
    from estateflow.plans import gold

    day = dt.date(2020, 1, 2)
    props = spark.createDataFrame([(dt.datetime(2020, 1, 2, 23), None), (None, day), (dt.datetime(2020, 1, 2), day), (dt.datetime(1999, 1, 1), None)],
                                  "posted_date timestamp_ntz, possession_date date")
    got = star_reports.listing_calendar(gold.dim_date(spark), props).collect()
    assert len(got) == 3653
    assert {r["full_date"]: (r["posted"], r["possessions"]) for r in got if r["posted"] or r["possessions"]} == {day: (2, 2)}


def test_namesake_localities(spark):
    cities = spark.createDataFrame([(1, "Pune"), (2, "Delhi"), (3, " pune")], "city_key bigint, city_name string")
    localities = spark.createDataFrame([(1, "Camp", 1), (2, "camp ", 2), (3, "Hill", 1), (4, "Hill", 3)], "locality_key bigint, locality_name string, city_key bigint")
    props = spark.createDataFrame([("Camp", "Pune"), ("CAMP", "pune"), ("Hill", "Pune"), (None, "Pune")], "locality string, city string")
    got = star_reports.namesake_localities(localities, cities, props).collect()
    assert {tuple(r) for r in got} == {("CAMP", "PUNE", 2, 2), ("CAMP", "DELHI", 2, 0)}


def test_fact_summaries(spark):
    facts = spark.createDataFrame(
        [("a", 1, 20250105, 7, 10.0), ("a", 1, 20250105, 8, 10.0), ("b", 1, 20250131, 7, 20.0), ("c", 999, 20250201, 999, None)],
        "property_id string, locality_key bigint, date_key int, property_type_key bigint, avg_price double").selectExpr(
        "*", "avg_price as min_price", "avg_price * 2 as max_price")
    names = spark.createDataFrame([(1, " Camp")], "locality_key bigint, locality_name string")
    got = {tuple(r) for r in star_reports.fact_listings_by_locality(facts, names).collect()}
    assert got == {(1, "CAMP", dt.date(2025, 1, 1), 3, 2, 15.0), (999, None, dt.date(2025, 2, 1), 1, 1, None)}
    types = spark.createDataFrame([(7, "Plot", "Residential", False), (8, "Shop", "Commercial", False), (9, "Villa", "Residential", True)],
                                  "property_type_key bigint, property_type string, property_category string, is_luxury boolean")
    got = {tuple(r) for r in star_reports.property_type_summary(types, facts).collect()}
    assert got == {("Plot", "Residential", False, 2, 2, 10.0, 40.0), ("Shop", "Commercial", False, 1, 1, 10.0, 20.0),
                   ("Villa", "Residential", True, 0, 0, None, None), ("Unknown", None, None, 1, 1, None, None)}
