"""Change points against a walk through each group."""

import math
import random
import statistics

import pytest

from rankstats.operators.changes import change_point


def walk(points):
    points = [(t, v + 0.0) for t, v in points if v is not None and not math.isnan(v)]
    n = len(points)
    if not n:
        return 0, None, None, None, None, None
    values = [v for _, v in points]
    twice = {v: 2 * sum(w < v for w in values) + values.count(v) + 1 for v in set(values)}
    best, last = 0, None
    for t in sorted({t for t, _ in points}):
        seen = [v for s, v in points if s <= t]
        u = abs(sum(twice[v] for v in seen) - len(seen) * (n + 1))
        if u > best:
            best, last = u, t
    p = min(1, 2 * math.exp(-6 * best**2 / (n**3 + n**2)))
    sides = [[v for t, v in points if last is not None and (t <= last) == early] for early in (True, False)]
    return n, best, last, p, *[statistics.median(side) if side else None for side in sides]


@pytest.mark.parametrize("bucket_rows", [None, 30])
def test_change_points_equal_a_walk(spark, bucket_rows):
    rng = random.Random(10)
    data = {
        "shift": [(k, rng.gauss(5 if k > 70 else 0, 1)) for k in range(150)],
        "ties": [(rng.randrange(20), float(rng.randrange(3))) for _ in range(100)],
        "tied best": [(0, 1.0), (1, 0.0), (2, 0.0), (3, 1.0)],
        "constant": [(k, -0.0 if k % 2 else 0.0) for k in range(5)],
        "odd": [(1, None), (2, math.nan), (3, math.inf), (4, 1.0), (5, -math.inf)],
        "none": [(1, None)],
        None: [(1, 1.0), (2, 2.0)],
    }
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        df = spark.createDataFrame([(g, t, v) for g, points in data.items() for t, v in points], "g string, t long, v double")
        found = {r[0]: tuple(r)[1:] for r in change_point(df, "t", "v", ["g"]).collect()}
        assert change_point(df.limit(0), "t", "v", ["g"]).count() == 0
    finally:
        spark.conf.unset("rankstats.bucketRows")
    assert found == {g: tuple(None if x is None else pytest.approx(x) for x in walk(points)) for g, points in data.items()}
