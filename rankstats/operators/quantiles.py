"""Exact medians, interpolated quantiles and order statistics per group.

Spark's exact ``percentile``/``median`` aggregates gather every distinct value of a group
into one task. Here a group's values are reduced to a histogram, bucketed running counts
give each distinct value the range of sorted positions it covers, and only the (at most
two per quantile) covering rows reach the final aggregation.

Values that are NULL or NaN are left out and counted in no ``n``; infinities sort as usual
and -0.0 equals 0.0. Groups whose values are all unusable still get a row, with n = 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankstats.functions.values import is_finite, is_usable, normalize_zero
from rankstats.operators.prefix import Split, join_on, plan_split, running_totals
from rankstats.sources.outputs import stored

CONF_POSITION_BLOCK = "rankstats.positionBlock"
DEFAULT_POSITION_BLOCK = 1 << 16


def _covering(before: Column, ties: Column, k: Column) -> Column:
    return (before <= k) & (k < before + ties)


def _positions(q: Fraction, n: Column):
    """Exact floor and ceil of h = q (n - 1) and its fraction, in integer arithmetic.

    n - 1 is divided first, so products stay below 2^63 for denominators up to 10^9.
    """
    num, den = F.lit(q.numerator).cast("long"), F.lit(q.denominator).cast("long")
    last = F.greatest(n - F.lit(1), F.lit(0)).cast("long")
    over = last % den
    rem = (num * over) % den
    lo = num * F.call_function("div", last, den) + F.call_function("div", num * over, den)
    hi = F.when(rem == 0, lo).otherwise(lo + F.lit(1))
    frac = rem.cast("double") / F.lit(float(q.denominator))
    return lo, hi, frac


def _exact(q: float | Fraction) -> Fraction:
    """The fraction that ``q`` is written as, with up to nine decimals for a float."""
    return q if isinstance(q, Fraction) else Fraction(repr(q)).limit_denominator(10**9)


def quantile_table(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float | Fraction] | None = None,
    medians: Sequence[str] = (),
    weight: str | None = None,
    sizes: DataFrame | None = None,
    split: Split | None = None,
) -> DataFrame:
    """One row per group: ``by..., n`` plus one column per requested statistic.

    ``quantiles`` maps an output name to q in [0, 1]; the q-quantile is v(h) when
    h = q (n - 1) is whole, else v(floor h) + (h - floor h)(v(ceil h) - v(floor h)).
    ``medians`` names columns holding the median as the mean of the values at positions
    floor((n-1)/2) and floor(n/2). Every statistic is NULL when n = 0. ``sizes``
    (default ``df``) bounds the group sizes, as in ``ranking.average_rank``.
    """
    by = list(by)
    quantiles = dict(quantiles or {})
    key = "_q_value"
    w = F.col(weight) if weight else F.lit(1)
    base = df.select(*by, F.when(is_usable(value), normalize_zero(value)).alias(key), w.alias("_q_w"))
    hist = base.groupBy(*by, key).agg(F.sum("_q_w").alias("ties"))
    if split is None:
        split = plan_split(df if sizes is None else sizes, by)
    rt = running_totals(hist.filter(F.col(key).isNotNull()), by, key, ["ties"], split=split)

    n = F.col("ties_total")
    before, ties, v = F.col("ties_before"), F.col("ties"), F.col(key)
    targets = {}
    for name, q in quantiles.items():
        targets[name] = ("q",) + _positions(_exact(q), n)
    for name in medians:
        lo, hi, _ = _positions(Fraction(1, 2), n)
        targets[name] = ("m", lo, hi, None)

    cover_any = F.lit(False)
    for _, lo, hi, _f in targets.values():
        cover_any = cover_any | _covering(before, ties, lo) | _covering(before, ties, hi)
    covering = rt.filter(cover_any)

    aggs = [F.max("ties_total").alias("_q_n")]
    for name, (kind, lo, hi, frac) in targets.items():
        aggs.append(F.max(F.when(_covering(before, ties, lo), v)).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(_covering(before, ties, hi), v)).alias(f"_hi_{name}"))
        if kind == "q":
            aggs.append(F.max(frac).alias(f"_fr_{name}"))
    # Groups with no usable value contribute only their NULL-value histogram row.
    empty = hist.filter(F.col(key).isNull()).select(
        *by,
        F.lit(None).cast("double").alias(key),
        F.lit(None).cast("long").alias("ties"),
        F.lit(None).cast("long").alias("ties_before"),
        F.lit(None).cast("long").alias("ties_total"),
    )
    stats = covering.select(*by, key, "ties", "ties_before", "ties_total").unionByName(empty)
    out = stats.groupBy(*by).agg(*aggs)

    cols = [*by, F.coalesce(F.col("_q_n"), F.lit(0)).cast("long").alias("n")]
    for name, (kind, *_rest) in targets.items():
        lo_v, hi_v = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        if kind == "m":
            val = F.when(lo_v == hi_v, lo_v).otherwise((lo_v + hi_v) / F.lit(2.0))
        else:
            fr = F.col(f"_fr_{name}")
            val = F.when((fr == 0) | (lo_v == hi_v), lo_v).otherwise(lo_v + fr * (hi_v - lo_v))
        cols.append(val.alias(name))
    return out.select(*cols)


def median(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    output: str = "median",
    sizes: DataFrame | None = None,
    split: Split | None = None,
) -> DataFrame:
    """Exact median per group: ``by..., n, median``."""
    return quantile_table(df, value, by, medians=[output], sizes=sizes, split=split)


def median_near_guess(
    df: DataFrame, value: str, by: Sequence[str], output: str, some: Column, split: Split | None = None
) -> DataFrame:
    """``median`` for many rows that are cheaper to compute twice than to shuffle.

    The rows chosen by ``some`` tell between which values each median should lie. Then all rows
    are counted, those outside as below or above without their value, so few values are
    shuffled. A median found outside is taken from all values of its group.
    """
    by = list(by)
    usable = F.when(is_usable(value), F.col(value))
    marks = F.percentile_approx(usable, [k / 1000 for k in range(1001)], 10_000)
    guess = df.filter(some).groupBy(*by).agg(marks.alias("q"), F.count(usable).alias("m")).filter("m > 0")
    off = F.ceil(3000 / F.sqrt("m")).cast("int")
    # Too few rows give no bound.
    low, high = (F.when(off < 500, F.get("q", 500 + sign * off)) for sign in (-1, 1))
    ranges = stored(guess.select(*by, low.alias("_low"), high.alias("_high")))
    inf = float("inf")
    near = F.when(~is_usable(value), F.lit(None)).when(F.col(value) < F.col("_low"), -inf).when(F.col(value) > F.col("_high"), inf)
    rows = join_on(df.select(*by, value), ranges, by, "left").select(*by, near.otherwise(F.col(value)).alias(value))
    found = stored(median(rows, value, by, output, split=split))
    outside = found.filter((F.col("n") > 0) & ~is_finite(output)).select(*by, F.lit(True).alias("_outside"))
    if outside.isEmpty():
        return found
    again = median(join_on(df, outside, by).drop("_outside"), value, by, output, split=split)
    return found.filter((F.col("n") == 0) | is_finite(output)).unionByName(again)


def values_at_positions(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    requests: DataFrame,
    position: str = "position",
    output: str = "value",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Answer position requests with the value at that 0-based sorted position.

    ``requests`` holds the ``by`` columns and ``position``. Requests with a NULL, negative
    or too large position, or for a group without values, give no row. Each distinct
    value's position range is split into fixed blocks so a request meets only the
    values of its block, however many requests a group has.
    """
    by = list(by)
    key = "_op_value"
    block_conf = df.sparkSession.conf.get(CONF_POSITION_BLOCK, None)
    block = int(block_conf) if block_conf else DEFAULT_POSITION_BLOCK
    base = df.select(*by, F.when(is_usable(value), normalize_zero(value)).alias(key))
    hist = base.filter(F.col(key).isNotNull()).groupBy(*by, key).agg(F.count(F.lit(1)).alias("ties"))
    rt = running_totals(hist, by, key, ["ties"], split=plan_split(df if sizes is None else sizes, by))
    first = F.floor(F.col("ties_before") / F.lit(block)).cast("long")
    last = F.floor((F.col("ties_before") + F.col("ties") - F.lit(1)) / F.lit(block)).cast("long")
    spans = rt.select(*by, key, "ties", "ties_before", F.explode(F.sequence(first, last)).alias("_op_block"))
    asks = requests.filter(F.col(position).isNotNull() & (F.col(position) >= 0)).withColumn(
        "_op_block", F.floor(F.col(position) / F.lit(block)).cast("long")
    )
    hit = join_on(asks, spans, by + ["_op_block"], "inner").filter(
        _covering(F.col("ties_before"), F.col("ties"), F.col(position))
    )
    return hit.withColumnRenamed(key, output).drop("_op_block", "ties", "ties_before")


def order_statistics(
    df: DataFrame,
    value: str,
    positions: Sequence[int],
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """``by..., position, value``: the values at fixed 0-based sorted positions of every group.

    Each group asks for every position (an explode of the position list over the distinct
    groups, not a join); positions outside a group's range give no row.
    """
    by = list(by)
    groups = df.select(*by).distinct()
    asks = groups.select(*by, F.explode(F.array(*[F.lit(int(p)) for p in positions])).alias("position"))
    out = values_at_positions(df, value, by, asks, "position", "value", sizes=sizes)
    return out.select(*by, "position", "value")


def median_absolute_deviation(
    df: DataFrame, value: str, by: Sequence[str] = (), sizes: DataFrame | None = None
) -> DataFrame:
    """``by..., n, median, mad`` over finite values: mad = median |value - median|."""
    by = list(by)
    finite = F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(F.col(value)) != F.lit(float("inf")))
    base = df.select(*by, F.when(finite, F.col(value)).alias("_mad_v"))
    split = plan_split(df if sizes is None else sizes, by)
    med = median(base, "_mad_v", by, "median", split=split)
    dev = join_on(base, med.select(*by, "median"), by, "inner").select(
        *by, F.abs(F.col("_mad_v") - F.col("median")).alias("_mad_d")
    )
    mad = median(dev, "_mad_d", by, "mad", split=split).select(*by, "mad")
    return join_on(med, mad, by, "left").select(*by, "n", "median", "mad")
