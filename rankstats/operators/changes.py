"""The time at which a group's values shift to another level, found by ranks.

Half-way through a shift, the ranks seen so far add up to far more or far less than their
share. That running sum is taken over time with ``prefix.running_totals``, which cuts a hot
group into ranges of time and shifts each range's sum by those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.prefix import join_on, plan_split, running_totals
from rankstats.operators.quantiles import median
from rankstats.operators.ranking import value_ranks


def change_point(df: DataFrame, time: str, value: str, by: Sequence[str] = (), sizes: DataFrame | None = None) -> DataFrame:
    """``by..., n, statistic, last_before, p_value, median_before, median_after`` per group.

    With ``U(t)`` = 2 (sum of ranks up to t) - k (n + 1) over the k values up to time t,
    ``statistic`` is the largest ``|U(t)|`` and ``last_before`` the earliest time that reaches
    it (Pettitt's test). The medians are of the values up to then and after. Values that are
    NULL or NaN don't count. Without a change only ``n``, a statistic of 0 and a p-value of 1
    are given, and without values only ``n``. ``time`` is never NULL.
    """
    by = list(by)
    split = plan_split(df if sizes is None else sizes, by)
    rows = df.select(*by, F.col(time).alias("_t"), F.when(is_usable(value), normalize_zero(value)).alias("_v"))
    usable = rows.filter("_v IS NOT NULL")
    ranks = value_ranks(usable, "_v", by, split=split).select(*by, "_v", "n", (2 * F.col("below") + F.col("ties") + 1).alias("_r"))
    per_time = join_on(usable, ranks, [*by, "_v"]).groupBy(*by, "_t").agg(
        F.sum("_r").alias("ranks"), F.count(F.lit(1)).alias("k"), F.first("n").alias("n")
    )
    running = running_totals(per_time, by, "_t", ["ranks", "k"], split=split, totals=False)
    off = F.abs(F.expr("ranks_before + ranks - (k_before + k) * (n + 1)"))
    top = running.groupBy(*by).agg(F.min(F.struct((-off).alias("off"), "_t")).alias("top"))
    top = top.select(*by, (-F.col("top.off")).alias("statistic"), F.when(F.col("top.off") < 0, F.col("top._t")).alias("last_before"))

    sides = join_on(usable, top.filter("last_before IS NOT NULL"), by).withColumn("_after", F.col("_t") > F.col("last_before"))
    medians = median(sides, "_v", [*by, "_after"], split=split).groupBy(*by).agg(
        F.max(F.when(~F.col("_after"), F.col("median"))).alias("median_before"),
        F.max(F.when(F.col("_after"), F.col("median"))).alias("median_after"),
    )
    groups = rows.groupBy(*by).agg(F.count("_v").alias("n"))
    n, u = F.col("n").cast("double"), F.col("statistic").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n)))
    out = join_on(join_on(groups, top, by, "left"), medians, by, "left")
    return out.select(
        *by, "n", "statistic", "last_before", F.when(u.isNotNull(), p_value).alias("p_value"), "median_before", "median_after"
    )
