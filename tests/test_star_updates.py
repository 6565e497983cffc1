"""Updates of a loaded star schema against loads from scratch."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estateflow.operators import nested
from estateflow.operators.keys import clustered_keys
from estateflow.plans import bronze, star, star_updates
from estateflow.sources.tables import TableStore

AS_OF = dt.date(2026, 1, 1)
CUTOFF = "2025-07-01 00:00:00"
JUNE = "raw/listings/2025/06/"
DATES = ("date_key", "posted_date_key", "possession_date_key")


def _plain(value):
    return repr(sorted(value.items())) if isinstance(value, dict) else repr(value)


def _contents(store, names):
    """Rows of each table without surrogate keys."""
    found = {}
    for name in names:
        df = store.read(name)
        if name == "dim_locality":
            df = df.join(store.read("dim_city"), "city_key")
        cols = [c for c in sorted(df.columns) if not c.endswith("_key") or c in DATES]
        found[name] = Counter(tuple(map(_plain, r)) for r in df.select(*cols).collect())
    return found


def _members(store):
    return {n: {tuple(r) for r in store.read(n).collect()} for n in star.DIMENSIONS}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/listing_docs.parquet"), spark.read.parquet(f"{odd_dir}/config_catalog.parquet")


def test_added_listings_equal_a_full_load(spark, tables, scratch):
    raw, catalog = tables
    old, new = raw.filter(F.col("scraped_at") < CUTOFF), raw.filter(F.col("scraped_at") >= CUTOFF)
    whole, grown = TableStore(spark, f"{scratch}/update-whole"), TableStore(spark, f"{scratch}/update-grown")
    star.listings_to_star(raw, catalog, whole, AS_OF)
    star.listings_to_star(old, catalog, grown, AS_OF)
    members, old_rows = _members(grown), _contents(grown, star.DIMENSIONS)
    star_updates.add_listings(new, catalog, grown, AS_OF, "july")
    facts = bronze.BRONZE_TABLES + star.SILVER_TABLES + star.FACTS
    after = _contents(grown, facts + star.DIMENSIONS)
    expected = _contents(whole, facts + star.DIMENSIONS)
    assert {n: after[n] for n in facts} == {n: expected[n] for n in facts}
    for name, rows in members.items():
        assert rows <= _members(grown)[name]
        # The dimension gains what the full load has and nothing else.
        assert after[name] == old_rows[name] | expected[name]
    keys = [r[0] for r in grown.read("fact_property_listings").select("listing_key").collect()]
    assert len(keys) == len(set(keys))
    before = _members(grown)
    star_updates.add_listings(new, catalog, grown, AS_OF, "july")
    assert _contents(grown, facts + star.DIMENSIONS) == after and _members(grown) == before


def test_withdrawn_files_leave_no_trace(spark, tables, scratch):
    raw, catalog = tables
    kept, cut = TableStore(spark, f"{scratch}/withdraw-kept"), TableStore(spark, f"{scratch}/withdraw-cut")
    star.listings_to_star(raw.filter(~F.col("source_file").startswith(JUNE)), catalog, kept, AS_OF)
    star.listings_to_star(raw, catalog, cut, AS_OF)
    before = _members(cut)
    everything = bronze.BRONZE_TABLES + star.SILVER_TABLES + star.GOLD_TABLES
    for _ in range(2):
        star_updates.withdraw_files(JUNE, catalog, cut, AS_OF)
        assert _contents(cut, everything) == _contents(kept, everything)
    # Members that stay keep their keys: a surviving key still names the same row.
    for name, rows in _members(cut).items():
        old = {r[0]: r for r in before[name]}
        assert all(old.get(r[0], r) == r for r in rows)
    known = {r["locality_key"] for r in cut.read("dim_locality").collect()} | {999}
    assert {r[0] for r in cut.read("fact_property_listings").select("locality_key").distinct().collect()} <= known


def test_fact_files_hardly_overlap(spark, tables, scratch):
    """The date ranges of the fact's files meet only at their edges."""
    raw, catalog = tables
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore(spark, f"{scratch}/layout")
        star.listings_to_star(raw, catalog, store, AS_OF)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.read("fact_property_listings").groupBy(F.input_file_name()).agg(F.min("date_key").alias("a"), F.max("date_key").alias("b")).orderBy("a", "b").collect()
    assert len(files) > 2
    assert all(one["b"] <= next_["a"] for one, next_ in zip(files, files[1:]))


def test_fresh_facts_are_numbered_as_they_are_written(spark):
    """Facts that stay keep their keys; the others get new ones in the same write."""
    rows = spark.createDataFrame([(2000, 3), (None, 1), (1500, 2), (None, 4)], "listing_key bigint, date_key int")
    keyed = {r["date_key"]: r["listing_key"] for r in clustered_keys(rows, "listing_key", ["date_key"], start_after=2000).collect()}
    assert (keyed[3], keyed[2]) == (2000, 1500)
    assert 2000 < keyed[1] < keyed[4]


def test_entry_labels_are_read_once_per_listing(spark, tables):
    """Normalising a label costs the same however many entries a listing has."""
    flat = nested.flatten_listings(tables[0]).select("configurations", "amenities")
    plan = flat._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 2
