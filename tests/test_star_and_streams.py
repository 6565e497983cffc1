"""Star-schema invariants, reruns after a stop, streaming restarts and
upsert idempotence."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estateflow import jobs, schemas
from estateflow.operators import nested
from estateflow.operators.keys import UNKNOWN_KEY, assign_keys
from estateflow.plans import audits, star, upsert
from estateflow.sources.tables import TableStore
from estateflow.streaming import ingest
from tests import plain_rules as ref

AS_OF = dt.date(2026, 1, 1)


def freeze(v):
    """Rows as hashable values (lists and rows become tuples, maps sorted)."""
    if isinstance(v, dict):
        return tuple(sorted((k, freeze(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(freeze(x) for x in v)
    return v


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, scratch):
    store = TableStore(spark, f"{scratch}/star-odd")
    raw = spark.read.parquet(f"{odd_dir}/listing_docs.parquet")
    catalog = spark.read.parquet(f"{odd_dir}/config_catalog.parquet")
    manifest = {r["table_name"]: r["row_count"] for r in star.listings_to_star(raw, catalog, store, AS_OF).collect()}
    return store, raw, catalog, manifest


def test_fact_grain_and_keys(loaded):
    store, _, _, manifest = loaded
    props = store.read("properties")
    configs = store.read("property_configurations")
    per_id = {r["id"]: r["n"] for r in configs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = sum(max(1, per_id.get(r["id"], 0)) for r in props.select("id").collect())
    fact = store.read("fact_property_listings")
    assert manifest["fact_property_listings"] == fact.count() == expected
    keys = [r[0] for r in fact.select("listing_key").collect()]
    assert len(keys) == len(set(keys))
    for dim, key in [("dim_city", "city_key"), ("dim_locality", "locality_key"), ("dim_builder", "builder_key"),
                     ("dim_configuration", "config_key"), ("dim_amenities", "amenity_key"),
                     ("dim_property_status", "status_key")]:
        ks = [r[0] for r in store.read(dim).select(key).collect()]
        assert len(ks) == len(set(ks)), dim
    status_keys = {r[0] for r in store.read("dim_property_status").select("status_key").collect()}
    assert UNKNOWN_KEY in status_keys
    for fk, dim, key in [("status_key", "dim_property_status", "status_key"),
                         ("amenity_key", "dim_amenities", "amenity_key"),
                         ("property_type_key", "dim_property_type", "property_type_key")]:
        dangling = fact.join(store.read(dim).select(F.col(key).alias(fk)), fk, "left_anti") \
            .filter(F.col(fk) != UNKNOWN_KEY).count()
        assert dangling == 0, fk


def test_properties_without_configurations_get_unknown_config(loaded):
    store, *_ = loaded
    fact = store.read("fact_property_listings")
    configs = store.read("property_configurations").select("id").distinct()
    lonely = fact.join(configs.withColumnRenamed("id", "property_id"), "property_id", "left_anti")
    assert lonely.filter((F.col("config_key") != UNKNOWN_KEY) | (F.col("property_type_key") != UNKNOWN_KEY)).count() == 0


def test_dimension_contents(loaded):
    store, *_ = loaded
    assert store.read("dim_date").count() == 3653
    d = store.read("dim_date").filter(F.col("date_key") == 20240331).first()
    assert (d["fiscal_year"], d["fiscal_quarter"], d["day_of_week"], d["is_weekend"]) == (2023, 4, 1, True)
    assert [r[0] for r in store.read("dim_property_type").orderBy("property_type_key").select("property_type").collect()][:3] \
        == ["Apartment", "Villa", "Independent House"]
    amen = store.read("dim_amenities")
    assert amen.filter(F.col("amenity_score") == 0).count() >= 1
    for r in amen.collect():
        assert r["amenity_score"] == sum(bool(r[c]) for c in schemas.AMENITY_FLAGS)


def _contents(store):
    out = {}
    for name in star.GOLD_TABLES:
        df = store.read(name)
        cols = [c for c in df.columns if not c.endswith("_key") or c in ("date_key", "posted_date_key",
                                                                        "possession_date_key")]
        out[name] = Counter(tuple(r) for r in df.select(*cols).collect())
    return out


@pytest.mark.parametrize("stop_at", ["dim_builder", "fact_property_listings"])
def test_rerun_after_stop_equals_single_run(spark, loaded, scratch, stop_at):
    store, raw, catalog, manifest = loaded
    again = TableStore(spark, f"{scratch}/star-rerun-{stop_at}")
    rerun = {r["table_name"]: r["row_count"] for r in
             star.rerun_after_stop(raw, catalog, again, AS_OF, stop_at).collect()}
    assert rerun == manifest
    assert _contents(again) == _contents(store)


def test_star_integrity_report(loaded):
    store, *_ = loaded
    report = {r["check_name"]: r["failing_rows"] for r in star.star_integrity_report(store, AS_OF).collect()}
    assert report["fact_grain"] == 0 and report["duplicate_listing_key"] == 0
    assert set(report) == {"fact_grain", "duplicate_listing_key", "unknown_locality", "unknown_property_type",
                           "unknown_status", "unknown_builder", "unknown_config", "unknown_amenity",
                           "unresolved_place"}


def test_assign_keys_dense_and_skip_reserved(spark):
    df = spark.range(0, 2000, numPartitions=7).withColumnRenamed("id", "v")
    keys = sorted(r["k"] for r in assign_keys(df, "k", ["v"], start_after=990).collect())
    assert keys[0] == 991 and UNKNOWN_KEY not in keys and len(set(keys)) == 2000 and keys[-1] == 2991


def _split_input(spark, folder, target, parts):
    raw = spark.read.parquet(f"{folder}/listing_docs.parquet")
    raw.repartition(parts, "source_file").write.parquet(target)
    return raw


def test_stream_ingest_survives_restart(spark, odd_dir, scratch):
    src = f"{scratch}/stream-src"
    raw = _split_input(spark, odd_dir, src, 6)
    sink, ckpt = f"{scratch}/stream-flat", f"{scratch}/stream-ckpt"
    stream = ingest.read_stream(spark, src, ingest.LISTING_STREAM_SCHEMA, max_files_per_trigger=2)
    # First run: stop after the first micro-batch has been committed.
    q = ingest.ingest_listings(stream, sink, ckpt, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    stream = ingest.read_stream(spark, src, ingest.LISTING_STREAM_SCHEMA, max_files_per_trigger=2)
    ingest.run_to_end(ingest.ingest_listings(stream, sink, ckpt))
    got = spark.read.parquet(sink)
    want = nested.flatten_listings(raw, ingest.SOURCE_COLUMNS)
    assert Counter(freeze(r) for r in got.collect()) == Counter(freeze(r) for r in want.collect())


def test_stream_latest_matches_batch_upsert(spark, odd_dir, scratch):
    src = f"{scratch}/latest-src"
    raw = _split_input(spark, odd_dir, src, 5)
    store = TableStore(spark, f"{scratch}/latest-store")
    stream = ingest.read_stream(spark, src, ingest.LISTING_STREAM_SCHEMA, max_files_per_trigger=2)
    ingest.run_to_end(ingest.maintain_latest(stream, store, f"{scratch}/latest-ckpt", compact_every=2))
    streamed = ingest.read_latest(store)
    batch_store = TableStore(spark, f"{scratch}/latest-batch")
    parent = nested.bronze_parent(nested.flatten_listings(raw, ingest.SOURCE_COLUMNS), ingest.SOURCE_COLUMNS)
    batch = upsert.merge_latest(batch_store, "current_listings", parent)
    assert Counter(tuple(r) for r in streamed.collect()) == Counter(tuple(r) for r in batch.collect())
    ids = [r["id"] for r in streamed.collect()]
    assert len(ids) == len(set(ids)) and None not in ids


def test_upsert_is_order_and_split_independent(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/listing_docs.parquet")
    parent = nested.bronze_parent(nested.flatten_listings(raw, ingest.SOURCE_COLUMNS), ingest.SOURCE_COLUMNS)
    one = upsert.merge_latest(TableStore(spark, f"{scratch}/ups-one"), "t", parent)
    store = TableStore(spark, f"{scratch}/ups-split")
    a, b = parent.randomSplit([0.5, 0.5], seed=7)
    upsert.merge_latest(store, "t", b)
    upsert.merge_latest(store, "t", a)
    twice = upsert.merge_latest(store, "t", parent)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in one.collect())


def test_price_change_log_brute_force(spark, odd_dir):
    got = Counter(tuple(r) for r in audits.price_change_log(spark.read.parquet(f"{odd_dir}/listing_docs.parquet")).collect())
    docs = ref.rows(odd_dir, "listing_docs")
    seen, versions = set(), {}
    for d in docs:
        key = repr(sorted(d.items(), key=lambda kv: kv[0]))
        if d["id"] is None or key in seen:
            continue
        seen.add(key)
        versions.setdefault(d["id"], []).append(d)
    want = Counter()
    for ident, vs in versions.items():
        # Versions tied on the three keys may pair either way; the job orders
        # them by price (NULL first), and so does this check.
        vs.sort(key=lambda v: (v["scraped_at"], v["source_file"], (v["posted_date"] is not None, v["posted_date"] or ""),
                               (v["min_price"] is not None, v["min_price"] or 0),
                               (v["max_price"] is not None, v["max_price"] or 0)))
        for a, b in zip(vs, vs[1:]):
            if (a["min_price"], a["max_price"]) != (b["min_price"], b["max_price"]):
                want[(ident, a["scraped_at"], b["scraped_at"], a["min_price"], b["min_price"],
                      a["max_price"], b["max_price"])] += 1
    assert got == want


def test_duplicate_report_brute_force(spark, odd_dir):
    got = {r["table_name"]: tuple(r)[1:] for r in jobs.duplicate_report(spark, odd_dir).collect()}
    for table, key in [("listing_docs", "id"), ("listing_history", "Property_id")]:
        rs = ref.rows(odd_dir, table)
        distinct = {repr(sorted(r.items())): r for r in rs}
        keys = Counter(r[key] for r in distinct.values() if r[key] is not None)
        want = (len(rs), len(distinct), len(rs) - len(distinct), sum(r[key] is None for r in rs),
                len(keys), sum(1 for v in keys.values() if v >= 2))
        assert got[table] == want, table


def test_row_funnel_steps(spark, odd_dir):
    got = [(r["step_no"], r["step"], r["rows"]) for r in jobs.row_funnel(spark, odd_dir).orderBy("step_no").collect()]
    docs = ref.rows(odd_dir, "listing_docs")
    assert got[0] == (1, "input", len(docs))
    assert got[1] == (2, "dedupe", len({d["id"] for d in docs}))
    assert got[1][2] >= got[2][2] >= got[3][2]


def test_stream_scrape_files_once_per_file(spark, odd_dir, scratch):
    from estateflow.plans import scrape

    src = f"{scratch}/scrape-src"
    files = spark.read.parquet(f"{odd_dir}/scrape_files.parquet")
    files.repartition(files.count() or 1, "file_id").write.parquet(src)
    store = TableStore(spark, f"{scratch}/scrape-store")
    schema = ingest.SCRAPE_FILE_SCHEMA
    q = ingest.ingest_scrape_files(ingest.read_stream(spark, src, schema, max_files_per_trigger=1), store,
                                   f"{scratch}/scrape-ckpt", available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    ingest.run_to_end(ingest.ingest_scrape_files(ingest.read_stream(spark, src, schema, max_files_per_trigger=1),
                                                 store, f"{scratch}/scrape-ckpt"))
    rows, bad = scrape.parse_scrape_files(files)
    got = store.read("scraped_listings")
    assert Counter(freeze(r) for r in got.collect()) == Counter(freeze(r) for r in rows.collect())
    assert sorted(tuple(r) for r in store.read("scrape_quarantine").collect()) == sorted(tuple(r) for r in bad.collect())
