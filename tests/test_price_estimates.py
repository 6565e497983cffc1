"""Price estimates: accuracy on listings, and independence of a project's own price."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from estateflow import jobs, schemas
from estateflow.plans import price_estimates


def _estimates(spark, rows):
    """Estimates of made-up projects given as (id, price, size, city)."""
    names = schemas.SILVER_PROPERTIES.fieldNames()
    full = [tuple({"id": i, "min_price_val": p, "max_price_val": p, "min_size": s, "max_size": s, "city": c}.get(n) for n in names) for i, p, s, c in rows]
    frame = spark.createDataFrame(full, schemas.SILVER_PROPERTIES)
    children = [spark.createDataFrame([], s) for s in (schemas.SILVER_STATUS, schemas.SILVER_AMENITIES)]
    got = price_estimates.estimate_prices(frame, *children).collect()
    assert len(got) == len(rows)
    return {r["id"]: r["estimate"] for r in got}


def test_own_price_never_reaches_the_estimate(spark):
    rng = random.Random(3)
    rows = []
    for k in range(300):
        size, city = rng.uniform(400, 4000), rng.choice(["Pune", "Goa"])
        rows.append((str(k), size * (9000.0 if city == "Goa" else 3000.0), size, city))
    rows += [("none", None, 1000.0, "Goa"), ("odd", -5.0, math.nan, None), ("huge", 1e6, 1e300, "")]
    before = _estimates(spark, rows)
    assert before["none"] == pytest.approx(9e6, rel=0.2) and all(e > 0 for e in before.values())
    after = _estimates(spark, [(i, 1e12 if i == "7" else p, s, c) for i, p, s, c in rows])
    assert after["7"] == pytest.approx(before["7"], rel=1e-9)
    assert after != before


@pytest.mark.parametrize("prices", [[], [None], [5.0], [5.0, None], [5.0, 7.0], [0.0, 3.0, None], [4.0] * 60])
def test_few_projects(spark, prices):
    got = _estimates(spark, [(str(k), p, 900.0, "Pune") for k, p in enumerate(prices)])
    for k in range(len(prices)):
        others = [p for j, p in enumerate(prices) if j != k and p]
        assert (got[str(k)] is None) == (not others)
        assert not others or min(others) * 0.999 <= got[str(k)] <= max(others) * 1.001


def test_estimates_beat_the_median(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    rows = jobs.estimate_project_prices(spark, folder).collect()
    assert len({r["id"] for r in rows}) == len(rows) and all(r["estimate"] > 0 for r in rows)
    prices = [r["price"] for r in rows if r["price"] and r["price"] > 0]
    error = statistics.mean(abs(math.log(r["estimate"] / r["price"])) for r in rows if r["price"] and r["price"] > 0)
    assert error <= 0.7 * statistics.mean(abs(math.log(statistics.median(prices) / p)) for p in prices)
