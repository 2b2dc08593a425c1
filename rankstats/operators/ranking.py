"""Average ranks and sorted positions within groups.

Ranks come from a value histogram: rows are first reduced to (group, value, count), so
heavy ties cost one row, and the bucketed running totals of ``prefix`` give the count of
smaller values. Average rank = smaller + (equal + 1) / 2. Values that are NULL or NaN get
a NULL rank and affect no other rank; -0.0 and 0.0 are one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.prefix import Split, join_on, plan_split, running_totals


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One row per (by, usable value): ``by..., value, ties`` (summed weight or row count)."""
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    return (
        df.filter(is_usable(value))
        .select(*by, normalize_zero(value).alias(value), w.alias("_w"))
        .groupBy(*by, value)
        .agg(F.sum("_w").alias("ties"))
    )


def value_ranks(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None, split: Split | None = None
) -> DataFrame:
    """Rank table: ``by..., value, ties, below, n, rank`` with one row per distinct value.

    ``below`` counts smaller values in the group, ``n`` the group's usable rows and
    ``rank`` is the 1-based average rank shared by the ``ties`` equal values.
    """
    by = list(by)
    hist = value_histogram(df, value, by, weight)
    rt = running_totals(hist, by, value, ["ties"], split=split)
    return rt.select(
        *by,
        value,
        "ties",
        F.col("ties_before").alias("below"),
        F.col("ties_total").alias("n"),
        (F.col("ties_before") + (F.col("ties") + F.lit(1)) / F.lit(2.0)).alias("rank"),
    )


def average_rank(
    df: DataFrame, value: str, by: Sequence[str] = (), output: str = "rank", sizes: DataFrame | None = None
) -> DataFrame:
    """Add the ascending 1-based average rank of ``value`` within ``by`` groups.

    ``sizes`` (default ``df``) is any DataFrame with the ``by`` columns whose group row
    counts bound those of ``df``, such as the rows before deduplication; it is counted
    once to decide which groups to split.
    """
    by = list(by)
    key = "_ar_value"
    base = df.withColumn(key, F.when(is_usable(value), normalize_zero(value)))
    split = plan_split(df if sizes is None else sizes, by)
    ranks = value_ranks(base, key, by, split=split).select(*by, key, F.col("rank").alias(output))
    return join_on(base, ranks, by + [key], "left").drop(key)


def sorted_position(
    df: DataFrame,
    value: str,
    tiebreak: str,
    by: Sequence[str] = (),
    output: str = "position",
    sizes: DataFrame | None = None,
    split: Split | None = None,
) -> DataFrame:
    """Add the 0-based position in (value, tiebreak) ascending order within ``by`` groups.

    ``tiebreak`` must be unique within a group (for example a row id). The position is the
    number of smaller values plus the number of equal values with a smaller tiebreak; both
    parts are bucketed running counts, so neither a hot group nor a hot value lands in one
    task.
    """
    by = list(by)
    key = "_sp_value"
    base = df.withColumn(key, F.when(is_usable(value), normalize_zero(value)))
    if split is None:
        split = plan_split(df if sizes is None else sizes, by)
    usable = base.filter(F.col(key).isNotNull()).withColumn("_sp_one", F.lit(1))
    within = running_totals(usable, by + [key], tiebreak, ["_sp_one"], split=split)
    below = value_ranks(base, key, by, split=split).select(*by, key, "below")
    placed = join_on(within, below, by + [key], "inner")
    placed = placed.withColumn(output, (F.col("below") + F.col("_sp_one_before")).cast("long")).drop(
        "below", "_sp_one", "_sp_one_before", "_sp_one_total"
    )
    missing = base.filter(F.col(key).isNull()).withColumn(output, F.lit(None).cast("long"))
    return placed.unionByName(missing).drop(key)


def rank_pairs(df: DataFrame, x: str, y: str, by: Sequence[str] = (), sizes: DataFrame | None = None) -> DataFrame:
    """Add ``rank_x``, ``rank_y``, ``d`` and ``d2`` over complete rows of each group.

    A row is complete when x and y are both neither NULL nor NaN; only complete rows are
    ranked, and incomplete rows keep NULL in all four columns.
    """
    by = list(by)
    kx, ky = "_rp_x", "_rp_y"
    complete = is_usable(x) & is_usable(y)
    base = df.withColumn(kx, F.when(complete, normalize_zero(x))).withColumn(ky, F.when(complete, normalize_zero(y)))
    split = plan_split(df if sizes is None else sizes, by)
    rx = value_ranks(base, kx, by, split=split).select(*by, kx, F.col("rank").alias("rank_x"))
    ry = value_ranks(base, ky, by, split=split).select(*by, ky, F.col("rank").alias("rank_y"))
    out = join_on(join_on(base, rx, by + [kx], "left"), ry, by + [ky], "left")
    d = F.col("rank_x") - F.col("rank_y")
    return out.withColumn("d", d).withColumn("d2", d * d).drop(kx, ky)
