"""Market reports, listing versions and the field profile against plain Python, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from estateflow import jobs, schemas
from estateflow.plans import market_reports, scrape, versions
from estateflow.sources.tables import TableStore

# All rows are made up for these tests, apart from those of the odd input folder.


def test_locality_price_growth(spark):
    past = [(" Pune ", "CAMP", "100 per sq ft"), ("pune", "camp", "300"), ("pune", "camp", None), ("pune", None, "5"), ("goa", "hill", "-"), ("goa", "zero", "0")]
    now = [("Pune", " Camp", 400.0), ("Pune", "Camp", None), ("Goa", "Hill", 9.0), ("Goa", "Zero", 9.0), (None, "Camp", 1.0), ("Goa", "New", 1.0)]
    got = market_reports.locality_price_growth(spark.createDataFrame(past, "City_name string, Locality_Name string, Price_per_unit_area string"),
                                               spark.createDataFrame(now, "city string, locality string, avg_price_per_sqft double"))
    assert {tuple(r) for r in got.collect()} == {("pune", "camp", 2, 1, 200.0, 400.0, 1.0), ("goa", "zero", 1, 1, 0.0, 9.0, None)}


def test_market_cube_counts_each_project_once(spark, odd_dir):
    parts = jobs._silver_frames(spark, odd_dir)
    props, status, configs = (parts[n].collect() for n in ("properties", "property_status", "property_configurations"))
    flags, types = {r["id"]: r for r in status}, defaultdict(set)
    for r in configs:
        types[r["id"]].add(r["config_type"])
    want = defaultdict(set)
    for p in props:
        f, top = flags.get(p["id"]), p["max_price_val"]
        name = "Unknown" if f is None else "Under Construction" if f["is_under_construction"] else "Ready to Move" if f["is_ready_to_move"] else "Unknown"
        tier = "Tier 1" if top > 1e7 else "Tier 2" if top > 5e6 else "Tier 3"
        for config, level in product(types.get(p["id"], {None}), range(16)):
            row = [None if level >> (3 - k) & 1 else v for k, v in enumerate((p["city"], tier, name, config))]
            want[level, *row].add((p["id"], p["min_price_val"], top))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.market_cube(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert got[key] == (len(rows), min(r[1] for r in rows), max(r[2] for r in rows), pytest.approx(sum((a + b) / 2 for _, a, b in rows) / len(rows)))


def _plain_versions(rows):
    best = {}
    for r in rows:
        at = (r["id"], r["scraped_at"])
        rank = (r["source_file"], r["posted_date"] is not None, r["posted_date"] or "")
        if r["id"] is not None and (at not in best or rank > best[at][0]):
            best[at] = (rank, tuple(r[c] for c in schemas.FLAT_SCALARS))
    out = []
    for _, seen in groupby(sorted((k, v[1]) for k, v in best.items()), key=lambda x: x[0][0]):
        states = [(state, next(group)[0][1]) for state, group in groupby(seen, key=lambda x: x[1])]
        out += [(*state, at, states[k + 1][1] if k + 1 < len(states) else None, k + 1 == len(states)) for k, (state, at) in enumerate(states)]
    return Counter(out)


def test_versions_follow_the_states_whatever_the_order_of_loads(spark, scratch):
    names = [*schemas.FLAT_SCALARS, "scraped_at", "source_file"]
    kind = ", ".join(f"{c} {'bigint' if c in ('min_price', 'max_price') else 'int' if c == 'bathrooms' else 'string'}" for c in schemas.FLAT_SCALARS)
    day = lambda n: dt.datetime(2025, 1, n)
    sketch = [("a", 10, 1, "f"), ("a", 10, 3, "f"), ("a", 12, 5, "f"), ("a", 10, 7, "f"), ("a", 10, 7, "e"), ("b", None, 2, "f"), ("b", None, 4, "f"), (None, 1, 1, "f"), ("a", 10, 1, "f"),
              ("a", 11, 2, "g"), ("b", 1, 1, "g"), ("c", 1, 9, "g"), ("a", 13, 7, "g")]
    rows = [tuple({"id": i, "min_price": p, "scraped_at": day(d), "source_file": f}.get(c) for c in names) for i, p, d, f in sketch]
    frame = lambda part: spark.createDataFrame(part, f"{kind}, scraped_at timestamp_ntz, source_file string")
    want = _plain_versions([dict(zip(names, r, strict=True)) for r in rows])
    for order, parts in enumerate([(rows[:9], rows[9:]), (rows[9:], rows[:9]), (rows, rows[:2])]):
        store = TableStore(spark, f"{scratch}/versions-{order}")
        for n, part in enumerate([*parts, parts[-1]]):
            got = versions.add_versions(frame(part), store, f"part{min(n, 1)}")
        assert Counter(map(tuple, got.collect())) == want


def test_versions_of_the_odd_listings(spark, odd_dir):
    parent = jobs.bronze_frame(spark, odd_dir, jobs.LISTING_SOURCE_COLUMNS).properties
    got = jobs.listing_versions(spark, odd_dir)
    assert got.filter("is_current").count() == got.select("id").distinct().count() == parent.select("id").dropna().distinct().count()


def test_field_profile(spark):
    docs = [[{"a": 1, "b": {"c": [1, "x", {"d": None}]}}, {"a": "1", "a.b": True}, 5], [{"a": 2.5}, {"a": 3}], []]
    rows = [(k, f"f{k}", dt.datetime(2025, 1, 1 + k), json.dumps(d, indent=k)) for k, d in enumerate(docs)]
    rows += [(8, "bad", dt.datetime(2020, 1, 1), '[{"z": 1'), (9, "twice", dt.datetime(2025, 2, 1), '[{"a": 1, "a": null}]')]
    files = spark.createDataFrame(rows, "file_id bigint, file_name string, fetched_at timestamp_ntz, payload string")
    got = {(r[0], r[1]): (r[2], r[3], r[4].day, r[5].day) for r in scrape.field_profile(files).collect()}
    assert got == {("a", "number"): (3, 2, 1, 2), ("a", "string"): (1, 1, 1, 1), ("a", "null"): (1, 1, 1, 1), ("a.b", "boolean"): (1, 1, 1, 1), ("b", "object"): (1, 1, 1, 1),
                   ("b.c", "array"): (1, 1, 1, 1), ("b.c[]", "number"): (1, 1, 1, 1), ("b.c[]", "string"): (1, 1, 1, 1), ("b.c[]", "object"): (1, 1, 1, 1),
                   ("b.c[].d", "null"): (1, 1, 1, 1)}
