"""Random inputs against brute force, with the split-group path forced on."""

import itertools
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankstats.operators import correlation as C
from rankstats.operators.quantiles import quantile_table

values = st.one_of(st.integers(-3, 3).map(float), st.sampled_from([float("inf"), float("-inf"), -0.0, float("nan")]))
rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), values, values), min_size=0, max_size=40)


def _brute_counts(pairs):
    out = [0, 0, 0, 0, 0]
    for (x1, y1), (x2, y2) in itertools.combinations(pairs, 2):
        sx = (x1 > x2) - (x1 < x2)
        sy = (y1 > y2) - (y1 < y2)
        if sx == 0 and sy == 0:
            out[4] += 1
        elif sx == 0:
            out[2] += 1
        elif sy == 0:
            out[3] += 1
        elif sx == sy:
            out[0] += 1
        else:
            out[1] += 1
    return tuple(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_pair_counts_and_quantiles_match_brute_force(spark, data):
    spark.conf.set("rankstats.bucketRows", "4")
    try:
        df = spark.createDataFrame(data, "g string, x double, y double")
        counts = {r["g"]: r for r in C.concordance_counts(df, "x", "y", ["g"]).collect()}
        quants = {r["g"]: r for r in quantile_table(df, "x", ["g"], {"q3": 0.3}, medians=["m"]).collect()}
    finally:
        spark.conf.unset("rankstats.bucketRows")
    for g in {r[0] for r in data}:
        complete = [(x, y) for gg, x, y in data if gg == g and not math.isnan(x) and not math.isnan(y)]
        assert tuple(counts[g][c] for c in C.PAIR_COUNTS) == _brute_counts(complete)
        xs = sorted(x for gg, x, _ in data if gg == g and not math.isnan(x))
        assert quants[g]["n"] == len(xs)
        if xs:
            lo, hi = xs[(len(xs) - 1) // 2], xs[len(xs) // 2]
            want = lo if lo == hi else (lo + hi) / 2
            got = quants[g]["m"]
            assert got == want or (math.isnan(want) and math.isnan(got))
            h = 0.3 * (len(xs) - 1)
            a, b = xs[math.floor(h)], xs[math.ceil(h)]
            q = a if a == b else a + (h - math.floor(h)) * (b - a)
            assert math.isclose(quants[g]["q3"], q, rel_tol=1e-9) or (np.isnan(q) and np.isnan(quants[g]["q3"]))
        else:
            assert quants[g]["m"] is None
