"""The historical chain, staged CSV loading and scraped JSON files against
plain-Python restatements, plus sink round trips."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from estateflow import jobs, schemas
from estateflow.plans import scrape
from tests import plain_rules as ref


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def _selected(folder, city="hyderabad"):
    out = []
    for r in ref.rows(folder, "listing_history"):
        r = dict(r)
        r["City_name"] = ref.strip_all(r["City_name"]).lower() if r["City_name"] is not None else None
        r["Locality_Name"] = ref.strip_all(r["Locality_Name"]).lower() if r["Locality_Name"] is not None else None
        if r["City_name"] == city or r["Locality_Name"] == city:
            out.append(r)
    return out


def test_history_filter_city(spark, folder):
    got = Counter(tuple(r) for r in jobs.history_filter_city(spark, folder).collect())
    want = Counter(tuple(r[c] for c in schemas.HISTORY_COLUMNS) for r in _selected(folder))
    assert got == want


def test_history_listings(spark, folder):
    got = Counter(tuple(r) for r in jobs.history_listings(spark, folder).collect())
    want = Counter()
    for r in _selected(folder):
        posted = ref.relative_time(r["Posted_On"]).strftime("%Y-%m-%d %H:%M:%S.000")
        want[(r["Property_id"], r["Locality_Name"], ref._float(r["Latitude"]), ref._float(r["Longitude"]),
              ref.clean_numeric(r["Price_per_unit_area"]), posted, r["Property_type"], r["Property_status"],
              ref.clean_numeric(r["Size"]), ref.clean_numeric(r["Price"]), r["Builder_name"], r["City_name"])] += 1
    assert got == want


def test_history_clean_flags(spark, folder):
    got = Counter(tuple(r[c] for c in schemas.HISTORY_FLAGS) for r in jobs.history_clean(spark, folder).collect())
    want = Counter(tuple(ref.lenient_flag(r[c]) for c in schemas.HISTORY_FLAGS) for r in _selected(folder))
    assert got == want


def test_parse_scrape_files(spark, folder):
    rows, quarantine = scrape.parse_scrape_files(spark.read.parquet(f"{folder}/scrape_files.parquet"))
    got = Counter((r["file_id"], r["doc_index"], r["id"], r["seller_name"], r["latitude"]) for r in rows.collect())
    want, bad = Counter(), set()
    for f in ref.rows(folder, "scrape_files"):
        try:
            arr = json.loads(f["payload"])
        except ValueError:
            bad.add(f["file_id"])
            continue
        if not isinstance(arr, list):
            bad.add(f["file_id"])
            continue
        for i, d in enumerate(arr):
            s = d.get("seller")
            name = ref.seller(json.dumps(s) if isinstance(s, (list, dict)) else None)[0]
            coords = d.get("coords") or []
            lat = coords[0] if coords else None
            want[(f["file_id"], i, d.get("id"), name, None if lat is None else str(lat))] += 1
    assert {r["file_id"] for r in quarantine.collect()} == bad
    assert got == want


def test_head_records_takes_first_in_file_order(spark, folder):
    df = spark.read.parquet(f"{folder}/scrape_files.parquet")
    allrows, _ = scrape.parse_scrape_files(df)
    total = allrows.count()
    n = max(1, total // 3)
    head = scrape.head_records(df, n).collect()
    assert len(head) == min(n, total)
    keys = [(r["file_name"], r["file_id"], r["doc_index"]) for r in head]
    assert keys == sorted(keys)


def test_publish_by_format(spark, small_dir):
    manifest = {r["dataset"]: r for r in jobs.publish_by_format(spark, small_dir).collect()}
    assert manifest["listing_history"]["status"] == "skipped" and manifest["listing_history"]["path"] is None
    flat = manifest["flat_listings"]
    assert flat["status"] == "written" and flat["path"].split("/")[-3:-1] == ["json", "flat_listings"]
    assert flat["rows"] == spark.read.parquet(f"{small_dir}/listing_docs.parquet").count()
    back = spark.read.schema(schemas.FLAT_LISTING).json(flat["path"])
    assert back.count() == flat["rows"]
