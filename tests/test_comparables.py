"""Nearest rated projects against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from estateflow import jobs
from estateflow.plans import comparables

SCHEMA = "id string, latitude double, longitude double, avg_price_per_sqft double"


def _plain(rows, count=10):
    def metres(a, b):
        (p, l), (q, m) = [map(math.radians, r[1:3]) for r in (a, b)]
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
        return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))) + 0.5)

    kept = [r for r in rows if abs(r[1]) <= 90 and abs(r[2]) <= 180]
    out = {}
    for r in kept:
        near = sorted((metres(r, o), o[0], o[3]) for o in kept if o[3] is not None and o[0] != r[0])[:count]
        mean = sum(n[2] for n in near) / len(near) if near else None
        out[r[0]] = (r[3], len(near), near[-1][0] if near else None, pytest.approx(mean) if near else None,
                     pytest.approx(r[3] / mean) if mean and r[3] is not None else None)
    return out


def _check(spark, rows):
    got = comparables.comparable_projects(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _plain(rows) and len(got) == len({r[0] for r in got})


def test_equals_a_comparison_of_all_pairs(spark):
    # Made-up places: a dense city, a hundred projects at one address, both poles,
    # the date line, lone projects and some off the globe.
    rng = random.Random(5)
    places = [(17.4 + rng.gauss(0, 0.02), 78.4 + rng.gauss(0, 0.02)) for _ in range(300)]
    places += [(17.4, 78.4)] * 100 + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    places += [(s * (90 - rng.random() / 50), rng.uniform(-180, 180)) for s in (-1, 1) for _ in range(15)]
    places += [(rng.gauss(0, 0.01), s * (180 - rng.random() / 50)) for s in (-1, 1) for _ in range(15)]
    places += [(90.0, 0.0), (90.0, 50.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (91.0, 0.0), (0.0, 200.0), (math.nan, 0.0)]
    _check(spark, [(str(k), *p, None if rng.random() < 0.2 else float(rng.randrange(1, 9000))) for k, p in enumerate(places)])


@pytest.mark.parametrize("rates", [[], [None], [5.0], [None, 5.0], [0.0, 0.0, None], [None, None]])
def test_few_projects(spark, rates):
    _check(spark, [(str(k), 10.0 * k, 20.0, r) for k, r in enumerate(rates)])


def test_odd_listings_have_one_row_each(spark, odd_dir):
    got = jobs.comparable_projects(spark, odd_dir).collect()
    assert got and len({r["id"] for r in got}) == len(got)
