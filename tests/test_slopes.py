"""Median slopes against the slopes of all pairs."""

import math
import random
import statistics
from itertools import combinations

import pytest

from rankstats.operators import slopes
from rankstats.operators.slopes import median_slope


def brute(points):
    points = [(t, v) for t, v in points if t is not None and v is not None and math.isfinite(v)]
    found = [(v2 - v1) / (t2 - t1) for (t1, v1), (t2, v2) in combinations(points, 2) if t1 != t2]
    return len(points), len(found), statistics.median(found) if found else None


def groups():
    rng = random.Random(9)
    yield "smooth", [(rng.randrange(10**12), rng.gauss(0, 1)) for _ in range(400)]
    yield "trend", [(k * 10**6, 3.0 * k + rng.gauss(0, 20)) for k in range(300)]
    yield "ties", [(rng.randrange(40), float(rng.randrange(4))) for _ in range(300)]
    yield "flat", [(rng.randrange(10**9), 5.0 if rng.random() < 0.9 else 6.0) for _ in range(300)]
    yield "line", [(k, 2.5 * k) for k in range(250)]
    yield "repeated", [(k % 5, float(k % 3)) for k in range(300)]
    yield "odd", [(None, 1.0), (1, None), (2, math.nan), (3, math.inf), (4, 1.0), (6, 2.0), (9, -0.0)]
    yield "one", [(4, 1.0)]
    yield "same time", [(4, 1.0), (4, 2.0)]
    yield None, [(1, 1.0), (2, 5.0), (4, 2.0)]


@pytest.mark.parametrize("listed,bucket_rows", [(64, None), (4, None), (16, 90)])
def test_median_slope_equals_all_pairs(spark, monkeypatch, listed, bucket_rows):
    monkeypatch.setattr(slopes, "LISTED", listed)
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        data = dict(groups())
        df = spark.createDataFrame([(g, t, v) for g, points in data.items() for t, v in points], "g string, t long, v double")
        found = {r.g: (r.n, r.pairs, r.slope) for r in median_slope(df, "t", "v", ["g"]).collect()}
    finally:
        spark.conf.unset("rankstats.bucketRows")
    assert set(found) == set(data)
    for g, points in data.items():
        n, pairs, slope = brute(points)
        assert found[g][:2] == (n, pairs), g
        assert found[g][2] == (None if slope is None else pytest.approx(slope, rel=1e-9, abs=1e-15)), g


def test_without_groups_or_rows(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 5.0), (4, 2.0)], "t long, v double")
    assert [tuple(r) for r in median_slope(df, "t", "v").collect()] == [(3, 3, pytest.approx(1 / 3))]
    assert median_slope(df.selectExpr("1 AS g", "*").limit(0), "t", "v", ["g"]).count() == 0


def test_ordinary_groups_need_no_stored_steps(spark, monkeypatch):
    monkeypatch.setattr(slopes, "stored", lambda df: pytest.fail("an intermediate result was written"))
    df = spark.createDataFrame([(1, t, float(t * t % 97)) for t in range(200)], "g long, t long, v double")
    assert median_slope(df, "t", "v", ["g"]).first().pairs == 19900
