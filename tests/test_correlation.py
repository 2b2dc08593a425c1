import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from rankstats.operators import correlation as C
from rankstats.operators.ranking import average_rank, rank_pairs
from tests.fixtures import PAIR_EXPECTED, PAIR_FIXTURES, RANKS


def _frame(spark, pairs_by_group):
    rows = []
    for g, pairs in pairs_by_group.items():
        for i, (x, y) in enumerate(pairs):
            rows.append((g, i, None if x is None else float(x), None if y is None else float(y)))
    return spark.createDataFrame(rows, "g string, i long, x double, y double")


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)


@pytest.mark.parametrize("split", [False, True])
def test_fixture_statistics(spark, split, request):
    if split:
        request.getfixturevalue("split_groups")
    df = _frame(spark, PAIR_FIXTURES)
    rho = {r["g"]: r for r in C.spearman(df, "x", "y", ["g"]).collect()}
    counts = {r["g"]: r for r in C.concordance_counts(df, "x", "y", ["g"]).collect()}
    taus = {
        v: {r["g"]: r["tau"] for r in C.kendall(df, "x", "y", ["g"], v).collect()} for v in ["a", "b", "ordered_pairs"]
    }
    for name, (d2, shortcut, corrected, cdt, tau_a, tau_b, ordered) in PAIR_EXPECTED.items():
        assert _close(rho[name]["rho"], shortcut), name
        assert _close(rho[name]["rho_tie_corrected"], corrected), name
        got = tuple(counts[name][c] for c in C.PAIR_COUNTS)
        assert got == cdt, name
        assert _close(taus["a"][name], tau_a), name
        assert _close(taus["b"][name], tau_b), name
        assert _close(taus["ordered_pairs"][name], ordered), name


def test_rank_differences_on_fixtures(spark):
    df = _frame(spark, {k: PAIR_FIXTURES[k] for k in RANKS})
    out = rank_pairs(df, "x", "y", ["g"]).orderBy("g", "i").collect()
    for name, (rx, ry) in RANKS.items():
        rows = [r for r in out if r["g"] == name]
        assert [r["rank_x"] for r in rows] == rx
        assert [r["rank_y"] for r in rows] == ry
        assert sum(r["d"] for r in rows) == 0


def test_small_and_missing_groups_are_null(spark):
    df = _frame(spark, {"one": [(1, 2)], "empty": [(None, 1), (float("nan"), 2)]})
    rho = {r["g"]: r for r in C.spearman(df, "x", "y", ["g"]).collect()}
    assert rho["one"]["n"] == 1 and rho["one"]["rho"] is None and rho["one"]["rho_tie_corrected"] is None
    assert rho["empty"]["n"] == 0 and rho["empty"]["rho"] is None
    taus = {r["g"]: r for r in C.kendall(df, "x", "y", ["g"], "b").collect()}
    assert taus["empty"]["tau"] is None and taus["one"]["tau"] is None


def _brute(pairs):
    c = d = tx = ty = txy = 0
    for (x1, y1), (x2, y2) in itertools.combinations(pairs, 2):
        sx = (x1 > x2) - (x1 < x2)
        sy = (y1 > y2) - (y1 < y2)
        if sx == 0 and sy == 0:
            txy += 1
        elif sx == 0:
            tx += 1
        elif sy == 0:
            ty += 1
        elif sx == sy:
            c += 1
        else:
            d += 1
    return c, d, tx, ty, txy


def _avg_ranks(values):
    order = sorted(values)
    out = []
    for v in values:
        below = sum(1 for o in order if o < v)
        eq = sum(1 for o in order if o == v)
        out.append(below + (eq + 1) / 2)
    return out


@pytest.mark.parametrize("split", [False, True])
def test_against_brute_force(spark, split, request):
    if split:
        request.getfixturevalue("split_groups")
    rng = random.Random(7)
    groups = {}
    for g in range(5):
        n = rng.choice([0, 1, 2, 9, 40])
        scale = rng.choice([3, 50])
        pairs = [(rng.randint(0, scale), rng.randint(0, scale)) for _ in range(n)]
        # Odd rows made up for the test: infinities and a negative zero.
        if n > 3:
            pairs[0] = (float("inf"), 1)
            pairs[1] = (-0.0, float("-inf"))
            pairs[2] = (0.0, 2)
        groups[f"g{g}"] = pairs
    df = _frame(spark, groups)
    counts = {r["g"]: r for r in C.concordance_counts(df, "x", "y", ["g"]).collect()}
    rho = {r["g"]: r for r in C.spearman(df, "x", "y", ["g"]).collect()}
    for g, pairs in groups.items():
        if not pairs:
            assert g not in counts and g not in rho
            continue
        assert tuple(counts[g][c] for c in C.PAIR_COUNTS) == _brute(pairs)
        n = len(pairs)
        assert rho[g]["n"] == n
        if n >= 2:
            rx, ry = _avg_ranks([p[0] for p in pairs]), _avg_ranks([p[1] for p in pairs])
            d2 = sum((a - b) ** 2 for a, b in zip(rx, ry))
            assert math.isclose(rho[g]["rho"], 1 - 6 * d2 / (n * (n * n - 1)), rel_tol=1e-9, abs_tol=1e-12)
            mx = sum(rx) / n
            sxx = sum((a - mx) ** 2 for a in rx)
            syy = sum((b - mx) ** 2 for b in ry)
            sxy = sum((a - mx) * (b - mx) for a, b in zip(rx, ry))
            want = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
            assert _close(rho[g]["rho_tie_corrected"], want)


def test_symmetry_and_monotone_invariance(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 9), rng.randint(0, 9)) for _ in range(60)]
    df = _frame(spark, {"a": pairs})
    base = C.spearman(df, "x", "y", ["g"]).first()
    swapped = C.spearman(df, "y", "x", ["g"]).first()
    moved = C.spearman(df.withColumn("x", F.exp(F.col("x")) * 3 + 1), "x", "y", ["g"]).first()
    for other in (swapped, moved):
        assert math.isclose(base["rho"], other["rho"], rel_tol=1e-12)
        assert math.isclose(base["rho_tie_corrected"], other["rho_tie_corrected"], rel_tol=1e-12)
    kb = C.kendall(df, "x", "y", ["g"], "b").first()["tau"]
    assert math.isclose(kb, C.kendall(df, "y", "x", ["g"], "b").first()["tau"], rel_tol=1e-12)


def test_no_pair_enumeration_in_plan(spark):
    df = _frame(spark, PAIR_FIXTURES)
    plan = C.concordance_counts(df, "x", "y", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_average_rank_sums(spark):
    rng = random.Random(11)
    rows = [("a", i, float(rng.randint(0, 5))) for i in range(50)] + [("a", 99, None)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    out = average_rank(df, "v", ["g"]).collect()
    ranks = [r["rank"] for r in out if r["rank"] is not None]
    assert sum(ranks) == 50 * 51 / 2
    assert [r for r in out if r["i"] == 99][0]["rank"] is None


@pytest.mark.parametrize("bucket_rows", [None, 7])
def test_agreement_of_each_cell(spark, bucket_rows):
    import random

    from rankstats.operators.correlation import cell_agreement, complete_cells

    rng = random.Random(11)
    data = {"a": [(rng.randrange(30), rng.randrange(12)) for _ in range(120)], "b": [(1, 1)] * 3, None: [(1, 2), (2, 1)]}
    df = spark.createDataFrame([(g, float(x), float(y)) for g, p in data.items() for x, y in p], "g string, x double, y double")
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        found = cell_agreement(complete_cells(df, "x", "y", ["g"]), "x", "y", ["g"]).collect()
    finally:
        spark.conf.unset("rankstats.bucketRows")
    assert len(found) == sum(len(set(points)) for points in data.values())
    for row in found:
        signs = [(x - row.x) * (y - row.y) for x, y in data[row.g]]
        assert row.w == data[row.g].count((row.x, row.y))
        assert (row.concordant, row.discordant) == (sum(s > 0 for s in signs), sum(s < 0 for s in signs))
        assert row.tied_x == sum(x == row.x and y != row.y for x, y in data[row.g])
        assert row.tied_y == sum(y == row.y and x != row.x for x, y in data[row.g])
