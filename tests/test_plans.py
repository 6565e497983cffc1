"""Physical plans: every job stays JVM-side (no Python evaluation nodes) and
scans read only the columns they need."""

from __future__ import annotations

import pytest

from estateflow import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
# Jobs with a lazy result plan; jobs that write first return a scan of what they wrote.
LAZY_JOBS = [
    "bronze_configs", "bronze_tags", "bronze_amenities", "bronze_places", "pick_media_urls", "config_wide",
    "parse_listing_values", "locality_tier_summary", "builder_portfolio", "amenity_share_by_city",
    "config_price_bands", "possession_schedule", "days_on_market_by_city", "nearby_place_mix",
    "fact_listing_measures", "history_locality_trend", "head_listing_records", "price_change_log",
    "duplicate_report", "null_profile", "row_funnel", "audit_unparsed", "column_medians",
    "filter_price_lenient", "impute_price_bounds", "possession_from_tags", "seller_type_mix",
    "locality_rate_trend", "locality_accessibility",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not [n for n in PYTHON_NODES if n in plan], plan[:2000]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.pick_media_urls(spark, small_dir))
    assert "ReadSchema: struct<id:string,details:struct<" in plan
    assert "property_tags" not in plan and "near_by_places" not in plan


def test_latest_version_limit_runs_before_the_shuffle(spark, small_dir):
    from estateflow.plans import silver

    parent = jobs.bronze_frame(spark, small_dir, jobs.LISTING_SOURCE_COLUMNS).properties
    plan = silver.dedupe_listings(parent)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2, plan[:3000]


def test_seller_text_is_parsed_once(spark, small_dir):
    plan = jobs.flat_listings(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("get_json_object") == 1, plan[:3000]
