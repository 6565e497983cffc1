"""Bronze and silver jobs against the plain-Python rules, on the odd-rows tables
(NULLs, repeated rows, repeated keys) and the smallest scale."""

from __future__ import annotations

from collections import Counter

import pytest

from estateflow import jobs, schemas
from tests import plain_rules as ref


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


@pytest.fixture(scope="module")
def docs(folder):
    return ref.rows(folder, "listing_docs")


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_bronze_properties(spark, folder, docs):
    got = [tuple(r) for r in jobs.bronze_properties(spark, folder).collect()]
    want = [tuple(ref.bronze_parent(d)[c] for c in schemas.FLAT_SCALARS) for d in docs]
    assert bag(got) == bag(want)


@pytest.mark.parametrize("name", ["configs", "tags", "amenities", "places"])
def test_bronze_children(spark, folder, docs, name):
    got = [tuple(r) for r in getattr(jobs, f"bronze_{name}")(spark, folder).collect()]
    want = [row for d in docs for row in ref.bronze_children(d)[name]]
    assert bag(got) == bag(want)


def test_flat_configuration_map_keeps_last_duplicate(spark, folder, docs):
    flat = jobs.flat_listings(spark, folder).select("id", "configurations").collect()
    got = Counter((r["id"], tuple(sorted((r["configurations"] or {}).items()))) for r in flat)
    want = Counter()
    for d in docs:
        details = d["details"] or {}
        m = ref.keyed((details.get("config") or {}).get("propertyConfig"), "label", "range")
        want[(d["id"], tuple(sorted(m.items())))] += 1
    assert got == want


def test_silver_status(spark, folder, docs):
    tags = [row for d in docs for row in ref.bronze_children(d)["tags"]]
    want = ref.status_flags(tags)
    got = {r["id"]: {k: r[k] for k in schemas.STATUS_FLAGS} for r in jobs.silver_status(spark, folder).collect()}
    assert got == want


def test_silver_places(spark, folder, docs):
    places = [row for d in docs for row in ref.bronze_children(d)["places"]]
    want = ref.places_clean(places)
    got = {(r["id"], r["place_type"], r["place_name"], r["distance_km"]): r["travel_time_min"]
           for r in jobs.silver_places(spark, folder).collect()}
    assert got == want


def test_silver_configurations(spark, folder, docs):
    configs = {(i, k, v) for d in docs for (i, k, v) in ref.bronze_children(d)["configs"]}
    got = bag((r["id"], r["min_price_lakhs"], r["max_price_lakhs"])
              for r in jobs.silver_configurations(spark, folder).collect())
    want = Counter()
    for i, _k, v in configs:
        parts = v.split("-")
        lo = ref.lakhs(parts[0])
        hi = ref.lakhs(parts[1]) if len(parts) > 1 else lo
        want[(i, lo, hi)] += 1
    assert got == want


def test_parse_listing_values_amounts(spark, folder, docs):
    got = bag((r["id"], r["min_price_val"], r["max_price_val"], r["property_price"], r["avg_price_per_sqft"])
              for r in jobs.parse_listing_values(spark, folder).collect())
    want = Counter()
    for d in docs:
        b = ref.bronze_parent(d)
        lo, hi = ref.price_range(b["price_display_value"])
        rate = b["avg_price_per_sqft"].split("/")[0] if b["avg_price_per_sqft"] is not None else None
        want[(b["id"], lo, hi, ref.amount(b["property_price"]), ref.amount(rate))] += 1
    assert got == want


def test_silver_properties_one_row_per_kept_id(spark, folder, docs):
    got = jobs.silver_properties(spark, folder).collect()
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids)) and None not in ids
    for r in got:
        assert r["latitude"] is not None and r["longitude"] is not None
        assert r["min_price_val"] <= r["max_price_val"]
        assert r["bedrooms"] is not None and r["brochure_url"] is not None


def test_layer_row_counts_match_tables(spark, folder):
    counts = {r["table_name"]: r["row_count"] for r in jobs.layer_row_counts(spark, folder).collect()}
    assert counts["df_properties"] == jobs.bronze_properties(spark, folder).count()
    assert counts["df_tags"] == jobs.bronze_tags(spark, folder).count()
    assert counts["properties"] == jobs.silver_properties(spark, folder).count()
    assert counts["property_nearby_places"] == jobs.silver_places(spark, folder).count()


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_freeze(x) for x in v)
    return v


def test_flatten_job_round_trips_through_json(spark, folder):
    written = Counter(_freeze(r) for r in jobs.flatten_listings(spark, folder).collect())
    computed = Counter(_freeze(r) for r in jobs.flat_listings(spark, folder).collect())
    assert written == computed
