"""Moving medians, matches in time and partial correlations against plain versions."""

import math
import random
import statistics
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from rankstats.operators import timelines
from rankstats.operators.timelines import latest_before, latest_of_other_kinds, moving_median
from rankstats.plans import timelines as plans
from rankstats.plans import trends


def readings():
    rng = random.Random(4)
    rows = [("busy", rng.randrange(3000), rng.choice([rng.gauss(0, 1), 0.0, -0.0, 2.0])) for _ in range(500)]
    rows += [("ties", rng.randrange(30), float(rng.randrange(3))) for _ in range(90)]
    rows += [("odd", 1, None), ("odd", 2, math.nan), ("odd", 3, math.inf), ("odd", 3, 1.0), ("odd", 200, None), ("one", 5, 7.0)]
    rows += [(None, 1, 1.0), (None, 2, 5.0)]
    return [(i, *row) for i, row in enumerate(rows)]


@pytest.mark.parametrize("bucket_rows", [None, 40])
def test_moving_median_equals_sorted_windows(spark, bucket_rows):
    rows = readings()
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        df = spark.createDataFrame(rows, "id long, g string, t long, v double")
        found = {r.id: (r.n, r.median) for r in moving_median(df, "t", "v", "id", 100, ["g"]).collect()}
    finally:
        spark.conf.unset("rankstats.bucketRows")
    assert len(found) == len(rows)
    for i, g, t, _ in rows:
        window = [v for _, h, s, v in rows if h == g and t - 100 < s <= t and v is not None and not math.isnan(v)]
        assert found[i] == (len(window), pytest.approx(statistics.median(window)) if window else None), (g, t)


@pytest.mark.parametrize("bucket_rows", [None, 20])
def test_latest_event_before_each_row(spark, bucket_rows):
    rng = random.Random(5)
    events = [(i, rng.choice("ab"), rng.randrange(60), i * 1.5) for i in range(80)]
    rows = [(i, rng.choice("abc"), rng.randrange(70)) for i in range(200)]
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        left = spark.createDataFrame(rows, "id long, g string, t long")
        right = spark.createDataFrame(events, "event long, g string, t long, v double")
        found = {r.id: r.v for r in latest_before(left, right, "t", "event", ["v"], ["g"]).collect()}
    finally:
        spark.conf.unset("rankstats.bucketRows")
    want = {}
    for i, g, t in rows:
        earlier = [(s, e, v) for e, h, s, v in events if h == g and s < t]
        if earlier:
            want[i] = max(earlier)[2]
    assert found == want


def partial_correlations(readings: pd.DataFrame) -> dict:
    """The same matrix by numpy, one study at a time."""
    readings = readings.drop_duplicates("reading_id").assign(metric=lambda d: d["metric"].str.strip(" ").str.lower())
    out = {}
    for study, rows in readings.groupby("study_id"):
        levels = rows.pivot_table(index="subject_id", columns="metric", values="value", aggfunc="median")
        levels = levels.reindex(columns=sorted(rows["metric"].unique())).dropna()
        ranks = levels.rank()
        names, n = list(levels.columns), len(levels)
        partial = None
        if n >= 2 and (ranks.nunique() > 1).all():
            rho = np.atleast_2d(np.corrcoef(ranks.to_numpy().T))
            if np.linalg.det(rho) >= 1e-9:
                q = np.linalg.inv(rho)
                partial = -q / np.sqrt(np.outer(np.diag(q), np.diag(q)))
        for i, j in combinations(range(len(names)), 2):
            out[study, names[i], names[j]] = (n, None if partial is None else pytest.approx(partial[i, j], abs=1e-9))
    return out


def test_partial_correlations_equal_numpy(spark, small_data):
    found = {(r.study_id, r.metric_a, r.metric_b): (r.n, r.partial_rho) for r in trends.partial_spearman_matrix(spark, small_data).collect()}
    want = partial_correlations(pd.read_parquet(f"{small_data}/readings.parquet"))
    assert found == want
    assert any(rho is not None for _, rho in want.values())


def test_partial_correlations_of_dependent_metrics(spark, scratch_dir):
    """Study 1 has a metric that repeats another, study 2 one that never varies, study 3 no complete subject."""
    rng = random.Random(6)
    rows = []
    for subject in range(12):
        a = rng.random()
        rows += [(1, subject, "a", a), (1, subject, "b", a), (1, subject, "c", rng.random())]
        rows += [(2, subject, "a", a), (2, subject, "b", 1.0)]
        rows += [(3, subject, "ab"[subject % 2], a)]
        rows += [(4, subject, "a", a), (4, subject, " B", a + rng.random())]
    frame = pd.DataFrame([(i, *row) for i, row in enumerate(rows)], columns=["reading_id", "study_id", "subject_id", "metric", "value"])
    frame.to_parquet(f"{scratch_dir}/readings.parquet")
    found = {(r.study_id, r.metric_a, r.metric_b): (r.n, r.partial_rho) for r in trends.partial_spearman_matrix(spark, scratch_dir).collect()}
    assert found == partial_correlations(frame)
    assert [key[0] for key, (_, rho) in found.items() if rho is not None] == [4]


def test_ordinary_windows_need_no_stored_steps(spark, monkeypatch):
    monkeypatch.setattr(timelines, "stored", lambda df: pytest.fail("an intermediate result was written"))
    df = spark.createDataFrame([(i, 1, i, float(i)) for i in range(9)], "id long, g long, t long, v double")
    assert sorted(r.median for r in moving_median(df, "t", "v", "id", 3, ["g"]).collect()) == [0, 0.5, 1, 2, 3, 4, 5, 6, 7]


def test_latest_event_comes_without_joins(spark):
    df = spark.createDataFrame([(1, 1, 5)], "id long, g long, t long")
    events = spark.createDataFrame([(1, 1, 3, 2.0)], "event long, g long, t long, v double")
    found = latest_before(df, events, "t", "event", ["v"], ["g"])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().v == 2.0


@pytest.mark.parametrize("bucket_rows", [None, 20])
def test_latest_row_of_every_other_kind(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(timelines, "ROWS_TOGETHER", 60)
    rng = random.Random(7)
    rows = [(i, rng.choice([1, 2, None]), rng.randrange(4), rng.choice(["a", "b", "c", None]), rng.randrange(25), i * 1.5) for i in range(300)]
    if bucket_rows:
        spark.conf.set("rankstats.bucketRows", str(bucket_rows))
    try:
        df = spark.createDataFrame(rows, "id long, g long, s long, k string, t long, v double")
        found = latest_of_other_kinds(df, "k", "v", "t", "id", ["g", "s"], ["g"]).collect()
    finally:
        spark.conf.unset("rankstats.bucketRows")
    want = []
    for _, g, s, k, t, v in rows:
        for other in {"a", "b", "c"} - {k} if k else ():
            earlier = [(u, j, w) for j, h, r, m, u, w in rows if (h, r, m) == (g, s, other) and u < t]
            if earlier:
                want.append((g, other, k, max(earlier)[2], v))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_lagged_correlation_takes_copies_out_once(spark, small_data):
    plan = plans.lagged_metric_correlation_by_study(spark, small_data)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [reading_id") == 1
