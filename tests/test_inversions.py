"""Pairs in opposite order against all pairs, and how much data rank correlations move."""

from itertools import combinations

import numpy as np
import pytest

from rankstats.operators.correlation import concordance_counts, spearman
from rankstats.operators.inversions import count_inversions, list_inversions, places
from rankstats.operators.prefix import Split


@pytest.mark.parametrize("n", [0, 1, 2, 7, 64, 100])
def test_inversions_equal_all_pairs(n):
    rng = np.random.default_rng(n)
    x, y, w = rng.integers(0, 12, n), rng.integers(0, 12, n), rng.integers(1, 5, n)
    apart = {(i, j) for i, j in combinations(range(n), 2) if (x[i] - x[j]) * (y[i] - y[j]) < 0}
    order, place = places(x, y)
    first, second = list_inversions(place)
    assert sorted(map(sorted, zip(order[first].tolist(), order[second].tolist()))) == sorted(map(list, apart))
    assert count_inversions(place) == len(apart)
    assert count_inversions(place, w[order]) == sum(int(w[i] * w[j]) for i, j in apart)


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_pair_counts_do_not_multiply_rows(spark):
    df = spark.range(20).selectExpr("id % 2 AS g", "id * 1D AS x", "id % 7 * 1D AS y")
    plan = plan_of(concordance_counts(df, "x", "y", ["g"], split=Split(["g"], None, 10)))
    assert "Generate" not in plan and "Join" not in plan


def test_ranks_come_without_joins(spark):
    df = spark.range(20).selectExpr("id % 2 AS g", "id * 1D AS x", "id % 7 * 1D AS y")
    assert "Join" not in plan_of(spearman(df, "x", "y", ["g"], split=Split(["g"], None, 10)))


def test_ranks_move_every_row_once(spark):
    df = spark.range(20).selectExpr("id % 2 AS g", "id * 1D AS x", "id % 7 * 1D AS y")
    found = spearman(df, "x", "y", ["g"], split=Split(["g"], None, 10))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
