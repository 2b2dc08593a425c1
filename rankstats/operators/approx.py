"""Sketch-based statistics for groups too large for exact order.

``percentile_approx`` keeps a bounded, mergeable quantile sketch per group (partially
aggregated before the shuffle), so these never hold a group's values in one place. The
rank error is at most n / accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.correlation import pair_counts_from_cells, rank_sums_from_cells, spearman_columns, tau_columns
from rankstats.operators.prefix import bucket_of, join_on, plan_split

DEFAULT_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``by..., n, quantiles`` (array, NULL when n = 0) over usable values."""
    by = list(by)
    v = F.when(is_usable(value), normalize_zero(value))
    return (
        df.select(*by, v.alias("_aq_v"))
        .groupBy(*by)
        .agg(
            F.count("_aq_v").alias("n"),
            F.percentile_approx("_aq_v", list(probs), accuracy).alias("quantiles"),
        )
    )


def _cdf_steps(steps: int):
    return [j / steps for j in range(1, steps)]


def approx_percentile(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    output: str = "percentile",
    steps: int = 200,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate average-rank percentile (rank / n) of each usable row; others dropped.

    Cut points at q_j = j / steps come from one sketch per group. For a value v with
    ``lo`` cut points below it and ``hi`` at or below it, the shares of values below and
    at-or-below v lie within one step of q_lo and q_hi, so the midpoint estimate
    (q_lo + q_hi + 1/steps) / 2 + 1/(2n) is within half a step plus the sketch error of
    the exact value. Equal values get equal estimates and the estimate never decreases
    with v.
    """
    by = list(by)
    key = "_ap_v"
    rows = df.filter(is_usable(value)).withColumn(key, normalize_zero(value))
    cuts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_ap_n"),
        F.percentile_approx(key, _cdf_steps(steps), accuracy).alias("_ap_cuts"),
    )
    depth = max(1, (steps - 1).bit_length())
    joined = join_on(rows, cuts, by, "inner")
    cuts_c, v = F.col("_ap_cuts"), F.col(key)
    lo = bucket_of(cuts_c, v, depth)
    hi = bucket_of(cuts_c, v, depth, inclusive=True)
    step = 1.0 / steps
    est = (lo.cast("double") * step + hi.cast("double") * step + F.lit(step)) / F.lit(2.0) + F.lit(0.5) / F.col(
        "_ap_n"
    )
    est = F.least(F.lit(1.0), F.greatest(F.lit(0.0), est))
    return joined.withColumn(output, est).drop(key, "_ap_cuts", "_ap_n")


def _bin_of(value: Column, cuts: Column, depth: int) -> Column:
    return bucket_of(cuts, value, depth)


def approx_rank_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str], bins: int = 1024, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Approximate Spearman and Kendall tau-b per group from quantile bins.

    x and y are each replaced by their quantile bin (``bins`` bins from one sketch per
    group), which keeps order up to ties inside a bin. Both correlations are then exact
    for the bins: Spearman's rho from the bins' average ranks, Kendall's tau-b from pairs
    of at most bins x bins weighted cells, so the cost no longer depends on the group size.
    Output: ``by..., n, rho, tau_b``.
    """
    by = list(by)
    rows = df.filter(is_usable(x) & is_usable(y)).select(
        *by, normalize_zero(x).alias("_rc_x"), normalize_zero(y).alias("_rc_y")
    )
    probs = [j / bins for j in range(1, bins)]
    cuts = rows.groupBy(*by).agg(
        F.percentile_approx("_rc_x", probs, accuracy).alias("_cx"),
        F.percentile_approx("_rc_y", probs, accuracy).alias("_cy"),
    )
    depth = max(1, (bins - 1).bit_length())
    binned = join_on(rows, cuts, by, "inner").select(
        *by,
        _bin_of(F.col("_rc_x"), F.col("_cx"), depth).alias("bx"),
        _bin_of(F.col("_rc_y"), F.col("_cy"), depth).alias("by_"),
    )
    cells = binned.groupBy(*by, "bx", "by_").agg(F.count(F.lit(1)).alias("w"))
    # At most bins x bins cells per group; size groups from the input rows, which bound them.
    split = plan_split(df, by)
    counts = pair_counts_from_cells(cells, "bx", "by_", by, split=split)
    _, tau_b, _ = tau_columns(F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y"))
    sums = rank_sums_from_cells(cells, "bx", "by_", by, split=split)
    _, rho = spearman_columns(F.col("n"), F.col("sum_d2"), F.col("sx"), F.col("sy"))
    return join_on(counts.select(*by, "n", tau_b.alias("tau_b")), sums.select(*by, rho.alias("rho")), by, "left").select(
        *by, "n", "rho", "tau_b"
    )
