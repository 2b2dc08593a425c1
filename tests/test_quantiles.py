import random

import numpy as np
import pytest

from rankstats.operators.quantiles import (
    median,
    median_absolute_deviation,
    quantile_table,
    values_at_positions,
)
from rankstats.operators.ranking import sorted_position
from tests.fixtures import LIST_22


def _numbers(spark, groups):
    rows = [(g, i, None if v is None else float(v)) for g, vals in groups.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "g string, i long, v double")


@pytest.mark.parametrize("split", [False, True])
def test_median_fixtures(spark, split, request):
    if split:
        request.getfixturevalue("split_groups")
    groups = {
        "odd": [1, 2, 3, 4, 5],
        "even": [1, 2, 3, 4, 5, 6],
        "list_22": LIST_22,
        "missing": [1, 2, float("nan"), None],
        "empty": [None],
        "zeros": [-0.0, 0.0, 1.0],
    }
    out = {r["g"]: (r["n"], r["median"]) for r in median(_numbers(spark, groups), "v", ["g"]).collect()}
    assert out["odd"] == (5, 3.0)
    assert out["even"] == (6, 3.5)
    assert out["list_22"] == (22, 39.5)
    assert out["missing"] == (2, 1.5)
    assert out["empty"] == (0, None)
    assert out["zeros"] == (3, 0.0)


@pytest.mark.parametrize("split", [False, True])
def test_quantiles_match_numpy(spark, split, request):
    if split:
        request.getfixturevalue("split_groups")
    rng = random.Random(5)
    groups = {f"g{k}": [rng.randint(1, 100) for _ in range(rng.choice([1, 2, 7, 100, 1000]))] for k in range(6)}
    qs = {"q1": 0.25, "q7": 0.7, "q9": 0.9}
    out = {r["g"]: r for r in quantile_table(_numbers(spark, groups), "v", ["g"], qs, medians=["m"]).collect()}
    for g, vals in groups.items():
        assert out[g]["n"] == len(vals)
        assert out[g]["m"] == pytest.approx(np.median(vals))
        for name, q in qs.items():
            assert out[g][name] == pytest.approx(np.quantile(vals, q), rel=1e-12)


def test_order_statistics_and_positions(spark, split_groups):
    rng = random.Random(9)
    vals = [rng.randint(0, 20) for _ in range(200)]
    df = _numbers(spark, {"a": vals, "b": vals[:3]})
    requests = spark.createDataFrame(
        [(1, "a", 0), (2, "a", 199), (3, "a", 200), (4, "a", -1), (5, "a", None), (6, "b", 2), (7, "c", 0), (8, "a", 77)],
        "request_id long, g string, position long",
    )
    got = {r["request_id"]: r["value"] for r in values_at_positions(df, "v", ["g"], requests).collect()}
    ordered = sorted(vals)
    assert got == {1: ordered[0], 2: ordered[199], 6: sorted(vals[:3])[2], 8: ordered[77]}
    positions = sorted_position(df.filter("g = 'a'"), "v", "i", ["g"]).collect()
    expect = {i: p for p, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(vals)))}
    assert {r["i"]: r["position"] for r in positions} == expect


def test_median_absolute_deviation(spark):
    vals = [1, 1, 2, 2, 4, 6, 9, float("inf"), None]
    out = median_absolute_deviation(_numbers(spark, {"a": vals}), "v", ["g"]).first()
    finite = [1, 1, 2, 2, 4, 6, 9]
    med = np.median(finite)
    assert (out["n"], out["median"], out["mad"]) == (7, med, np.median(np.abs(np.array(finite) - med)))


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(1)
    vals = [rng.random() for _ in range(500)]
    df = _numbers(spark, {"a": vals})
    a = median(df.repartition(1), "v", ["g"]).first()
    b = median(df.repartition(13), "v", ["g"]).first()
    assert a == b


def test_order_statistics_at_fixed_positions(spark):
    from rankstats.operators.quantiles import order_statistics

    df = _numbers(spark, {"a": [5, 1, 4, 1, 3], "b": [2]})
    got = sorted(tuple(r) for r in order_statistics(df, "v", [0, 2, 4], ["g"]).collect())
    assert got == [("a", 0, 1.0), ("a", 2, 3.0), ("a", 4, 5.0), ("b", 0, 2.0)]


def test_median_near_guess_with_misleading_rows(spark):
    """The guess comes from the highest values alone, so the median lies outside of it."""
    from rankstats.operators.quantiles import median_near_guess

    df = spark.range(90_001).selectExpr("id % 2 AS g", "id * 1D AS v").union(spark.sql("SELECT 2L, double('nan')"))
    found = median_near_guess(df, "v", ["g"], "median", df["v"] > 40_000)
    assert {r.g: (r.n, r.median) for r in found.collect()} == {0: (45_001, 45_000.0), 1: (45_000, 45_000.0), 2: (0, None)}
