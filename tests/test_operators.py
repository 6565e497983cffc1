"""Smaller operators: table store versions, catalog defaults, lookups,
previews and discovered pivots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.operators import quality
from estateflow.operators.aggregates import value_flags
from estateflow.plans import gold
from estateflow.sources import catalog
from estateflow.sources.tables import TableStore


def test_table_store_switches_versions_and_appends(spark, scratch):
    store = TableStore(spark, f"{scratch}/store-versions", fmt="json")
    a = spark.createDataFrame([(1,), (2,)], "v int")
    store.overwrite("t", a)
    store.append("t", spark.createDataFrame([(3,)], "v int"))
    assert sorted(r.v for r in store.read("t", a.schema).collect()) == [1, 2, 3]
    store.overwrite("t", spark.createDataFrame([(9,)], "v int"))
    assert [r.v for r in store.read("t", a.schema).collect()] == [9]
    assert not store.exists("missing")
    assert store.read("missing", a.schema).count() == 0


def test_append_with_defaults_fills_audit_columns(spark, scratch):
    tables = catalog.create_layer_tables(spark, f"{scratch}/declared", database="estateflow_defaults_test")
    assert tables.count() == 15
    # Made-up fact row naming only some columns.
    row = spark.createDataFrame([(1, "p1", 20250101)], "listing_key bigint, property_id string, date_key int")
    catalog.append_with_defaults(spark, "estateflow_defaults_test.fact_property_listings", row)
    got = spark.table("estateflow_defaults_test.fact_property_listings").first()
    assert got["property_id"] == "p1" and got["currency"] == "INR"
    assert got["created_timestamp"] is not None and got["is_active_property"] is True
    assert got["is_most_contacted"] is False


def test_lookup_parent_city(spark):
    cities = spark.createDataFrame([(1, "Pune", "Maharashtra", "North", "India"),
                                    (2, "Pune", "Maharashtra", "South", "India")], schemas.DIM_CITY)
    # Only the first member per city name is a candidate, and it must be the
    # locality's parent: Kothrud's parent is member 2, so it finds none.
    localities = spark.createDataFrame([(10, "Baner", 1, 18.5, 73.8, "Residential", "Tier 2"),
                                        (11, "Kothrud", 2, 18.5, 73.8, "Residential", "Tier 2")], schemas.DIM_LOCALITY)
    props = spark.createDataFrame([("a", "Baner", "Pune"), ("b", "Baner", "Mumbai"), ("c", None, None),
                                   ("d", "Kothrud", "Pune")], "id string, locality string, city string")
    got = {r["id"]: r["city_key"] for r in gold.lookup_parent_city(props, cities, localities).collect()}
    assert got == {"a": 1, "b": None, "c": None, "d": None}


def test_match_city_separates_namesake_localities(spark):
    cities = spark.createDataFrame([(1, "Pune", "S", "R", "India"), (2, "Goa", "S", "R", "India")], schemas.DIM_CITY)
    locs = spark.createDataFrame([(10, "Baner", 1, 0.0, 0.0, "Residential", "Tier 3"),
                                  (11, "Baner", 2, 0.0, 0.0, "Residential", "Tier 3")], schemas.DIM_LOCALITY)
    grain = spark.createDataFrame([("x", "Baner", "Goa", None, None, None)],
                                  "id string, locality string, city string, seller_name string, "
                                  "config_type string, config_category string")
    empty = {n: spark.createDataFrame([], s) for n, s in [
        ("dim_builder", schemas.DIM_BUILDER), ("dim_property_type", schemas.DIM_PROPERTY_TYPE),
        ("dim_configuration", schemas.DIM_CONFIGURATION), ("dim_property_status", schemas.DIM_PROPERTY_STATUS),
        ("dim_amenities", schemas.DIM_AMENITIES)]}
    dims = {**empty, "dim_locality": locs, "dim_city": cities}
    status = spark.createDataFrame([], schemas.SILVER_STATUS)
    amen = spark.createDataFrame([], schemas.SILVER_AMENITIES)
    by_name = gold.resolve_keys(grain, status, amen, dims).first()["locality_key"]
    by_city = gold.resolve_keys(grain, status, amen, dims, match_city=True).first()["locality_key"]
    assert (by_name, by_city) == (10, 11)


def test_preview_is_ordered_top_n(spark):
    df = spark.range(100).withColumn("k", 99 - F.col("id"))
    assert [r.k for r in quality.preview(df, 3, ["k"]).collect()] == [0, 1, 2]


def test_value_flags_discovers_values(spark):
    df = spark.createDataFrame([("1", " Pool"), ("1", "Gym"), ("2", "Gym"), ("2", None)], "id string, a string")
    got = {r["id"]: (r["has_Gym"], r["has_Pool"]) for r in value_flags(df, "id", "a").collect()}
    assert got == {"1": (True, True), "2": (True, False)}


def test_dim_date_calendar(spark):
    cal = gold.dim_date(spark, start=dt.date(2024, 3, 30), days=4).orderBy("date_key").collect()
    assert [r["date_key"] for r in cal] == [20240330, 20240331, 20240401, 20240402]
    assert [(r["day_name"], r["day_of_week"], r["is_weekend"]) for r in cal][:2] == [("Sat", 7, True), ("Sun", 1, True)]
    assert [(r["fiscal_year"], r["fiscal_quarter"]) for r in cal][1:3] == [(2023, 4), (2024, 1)]


def test_append_once_skips_a_committed_batch(spark, scratch):
    store = TableStore(spark, f"{scratch}/append-once")
    batch = spark.createDataFrame([(1,), (2,)], "v int")
    store.append_once("t", batch, "batch000000000007")
    store.append_once("t", batch, "batch000000000007")
    store.append_once("t", spark.createDataFrame([(3,)], "v int"), "batch000000000008")
    assert sorted(r.v for r in store.read("t", batch.schema).collect()) == [1, 2, 3]
