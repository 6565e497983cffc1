"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from estateflow import jobs
from estateflow.plans import  silver
TABLES = ["listing_docs", "listing_history", "scrape_files", "history_files", "config_catalog"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_locality_rate_trend_medians_are_group_values(spark, folder):
    from estateflow.plans import silver

    con = duckdb.connect()
    con.execute(f"CREATE VIEW listing_docs AS SELECT * FROM '{folder}/listing_docs.parquet'")
    rows = con.execute(f"""
        SELECT city, locality, CAST(date_trunc('month', posted_date) AS DATE) AS month,
               count(*) AS n, list(avg_price_per_sqft ORDER BY avg_price_per_sqft) FILTER
                 (WHERE avg_price_per_sqft IS NOT NULL) AS rates
        FROM ({silver.KEPT_PROPERTIES_SQL}) WHERE posted_date IS NOT NULL GROUP BY 1, 2, 3""").fetchall()
    want = {(c, loc, m): (n, rates or []) for c, loc, m, n, rates in rows}
    got = jobs.locality_rate_trend(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        n, rates = want[(r["city"], r["locality"], r["month"])]
        assert (r["listings"], r["priced"]) == (n, len(rates))
        if rates:
            rank = rates.index(r["median_price_per_sqft"]) + 1
            assert abs(rank - (len(rates) + 1) / 2) <= 0.01 * len(rates) + 1
        else:
            assert r["median_price_per_sqft"] is None
