"""Approximate statistics stay within their stated error of the exact ones."""

import math

import pandas as pd

from rankstats.plans import approx, measures


def test_approx_percentile_within_a_hundredth(spark, small_data):
    exact = measures.percentile_rank_readings(spark, small_data).select("reading_id", "percentile").toPandas()
    est = approx.approx_percentile_rank_readings(spark, small_data).toPandas()
    both = exact.merge(est, on="reading_id", suffixes=("_exact", "_approx"))
    assert len(both) == len(exact) == len(est)
    assert (both["percentile_approx"] - both["percentile_exact"]).abs().max() <= 0.01
    assert both["percentile_approx"].between(0, 1).all()
    # Equal values share a percentile and larger values never get a smaller one.
    values = measures.average_rank_readings(spark, small_data).select("reading_id", "value").toPandas()
    full = est.merge(values, on="reading_id")
    full["v"] = full["value"].where(full["value"] != 0, 0.0)
    for _, g in full.groupby(["study_id", "metric"]):
        g = g.sort_values(["v", "percentile"])
        assert g["percentile"].is_monotonic_increasing
        assert (g.groupby("v")["percentile"].nunique() == 1).all()


def _rank_window(values, q, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.floor((q - slack) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + slack) * n))]
    return lo, hi


def test_approx_quantiles_within_rank_error(spark, small_data):
    rows = measures.average_rank_readings(spark, small_data).toPandas()
    rows = rows[rows["value"].notna() & ~rows["value"].isna()]
    med = approx.approx_median_by_study_metric(spark, small_data).toPandas()
    dec = approx.approx_deciles_by_study_metric(spark, small_data).toPandas()
    for (study, metric), g in rows.groupby(["study_id", "metric"]):
        vals = [v for v in g["value"].tolist() if not math.isnan(v)]
        m = med[(med.study_id == study) & (med.metric == metric)].iloc[0]
        assert m["n"] == len(vals)
        lo, hi = _rank_window(vals, 0.5)
        assert lo <= m["median"] <= hi
        d = dec[(dec.study_id == study) & (dec.metric == metric)].sort_values("k")
        assert d["value"].is_monotonic_increasing
        for k, v in zip(d["k"], d["value"]):
            lo, hi = _rank_window(vals, k / 10)
            assert lo <= v <= hi


def test_approx_correlations_track_exact(spark, small_data):
    from rankstats.plans import pairs

    exact = pairs.spearman_by_metric_pair(spark, small_data).toPandas()
    est = approx.approx_spearman_by_metric_pair(spark, small_data).toPandas()
    both = exact.merge(est, on=["x_metric", "y_metric"], suffixes=("", "_approx"))
    both = both[both["n"] >= 30]
    assert ((both["rho_tie_corrected"] - both["rho_approx"]).abs() < 0.05).all()
    kt = approx.approx_kendall_by_metric_pair(spark, small_data).toPandas()
    kx = pairs.kendall_by_metric_pair(spark, small_data).toPandas()
    both = kx.merge(kt, on=["x_metric", "y_metric"], suffixes=("", "_approx"))
    both = both[both["n"] >= 30]
    assert ((both["tau_b"] - both["tau_b_approx"]).abs() < 0.05).all()
    assert isinstance(est, pd.DataFrame)


def test_approx_spearman_of_heavy_ties(spark):
    from rankstats.operators.approx import approx_rank_correlation
    from rankstats.operators.correlation import spearman

    # Nearly all rows share a value in each column; rare ones carry the correlation.
    df = spark.range(20_000).selectExpr(
        "1 AS g",
        "IF(hash(id) % 20 = 0, double(hash(id, 1) % 3), 0D) AS x",
        "IF(hash(id) % 20 = 0 AND hash(id, 2) % 4 <> 0, double(hash(id, 1) % 3), double(hash(id, 3) % 50 = 0)) AS y",
    )
    exact = spearman(df, "x", "y", ["g"]).first().rho_tie_corrected
    assert abs(approx_rank_correlation(df, "x", "y", ["g"]).first().rho - exact) < 1e-9
