"""Per-group running totals in value order, without a single-task group.

Every rank-based statistic here reduces to one question: for a row of a group, how much
weight lies at strictly smaller values in the same group? A window
``sum(w) OVER (PARTITION BY keys ORDER BY value)`` answers it, but it sends each group to
one task, and a hot group (a third of all rows) would then be sorted by a single core.

``running_totals`` keeps the window for ordinary groups and splits big ones:

1. A small job finds the largest group. If it has at most ``bucket_rows`` rows, no group is
   split.
2. Otherwise ``percentile_approx`` gives every big group ordered cut points (a mergeable
   sketch, partially aggregated on the map side), as many as its size asks for. A value's
   bucket is the number of cut points below it, found by binary search over the cuts.
3. Bucket totals give each bucket's offset within its group.
4. The window then runs per (group, bucket) and adds the offset.

Big groups, cut points and offsets stay in DataFrames and are joined null-safely, so their
number is not limited, a NULL key can be a big group, and the planner picks each join.
Cut points only affect balance, never results: any cut points give exact totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Session settings read at call time; a cluster can tune them without code changes.
CONF_BUCKET_ROWS = "rankstats.bucketRows"

DEFAULT_BUCKET_ROWS = 2_000_000

BUCKET = "_rt_bucket"
_CUTS = "_rt_cuts"
_ROWS = "_rt_rows"
_BIG = "_rt_big"


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def bucket_of(cuts: Column, value: Column, depth: int, inclusive: bool = False) -> Column:
    """Number of elements of the ascending array ``cuts`` below ``value`` (or at or below
    it when ``inclusive``).

    A search with power-of-two steps, folded over the levels so the expression stays
    linear in ``depth``: ``depth`` comparisons for arrays of up to 2**depth - 1 elements.
    ``F.get`` returns NULL past the end, which never advances.
    """
    levels = F.sequence(F.lit(depth - 1), F.lit(0), F.lit(-1))

    def step(pos: Column, level: Column) -> Column:
        width = F.pow(F.lit(2), level).cast("int")
        probe = F.get(cuts, pos + width - F.lit(1))
        below = probe <= value if inclusive else probe < value
        return F.when(F.coalesce(below, F.lit(False)), pos + width).otherwise(pos)

    return F.aggregate(levels, F.lit(0), step)


class Split:
    """The groups of one grouping that are big enough to be cut into value ranges.

    ``big`` holds the keys of those groups and ``largest`` the row count of the largest. An
    empty split means every group fits in one task, which also holds for any finer grouping
    of the same rows.
    """

    def __init__(self, keys: Sequence[str], big: DataFrame | None, largest: int):
        self.keys = list(keys)
        self.big = big
        self.largest = largest

    def __bool__(self) -> bool:
        return self.big is not None


def plan_split(df: DataFrame, keys: Sequence[str], bucket_rows: int | None = None) -> Split:
    """Sizing job: count rows per group of ``df`` and tell the groups above the limit.

    Only the key columns are read, so the scan is pruned to them. Any DataFrame whose
    group counts bound those of the data to rank (such as the rows before aggregation or
    deduplication) gives a valid split. Without keys the whole table is one group.
    """
    keys = list(keys)
    if bucket_rows is None:
        bucket_rows = _conf_int(df, CONF_BUCKET_ROWS, DEFAULT_BUCKET_ROWS)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_ROWS))
    largest = sizes.agg(F.max(_ROWS)).first()[0] or 0
    if largest <= bucket_rows:
        return Split(keys, None, largest)
    return Split(keys, sizes.filter(F.col(_ROWS) > bucket_rows).select(*keys, F.lit(True).alias(_BIG)), largest)


def value_buckets(df: DataFrame, order: str, split: Split, output: str = BUCKET, apart: bool = False) -> DataFrame:
    """Add the number of the value range that ``order`` falls in; NULL in groups that are not split.

    With ``apart`` ranges have even numbers, and a value that is itself a cut point has an odd
    number of its own. So a value that alone fills a range can be told.
    """
    bucket_rows = _conf_int(df, CONF_BUCKET_ROWS, DEFAULT_BUCKET_ROWS)
    depth = max(1, math.ceil(math.log2(max(2, split.largest / bucket_rows))))
    n_buckets = 1 << depth
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(10_000, 8 * n_buckets)
    cuts = (
        join_on(df, split.big, split.keys)
        .groupBy(*split.keys)
        .agg(F.array_distinct(F.percentile_approx(order, probs, accuracy)).alias(_CUTS))
    )
    number = bucket_of(F.col(_CUTS), F.col(order), depth)
    if apart:
        number = number + bucket_of(F.col(_CUTS), F.col(order), depth, inclusive=True)
    return join_on(df, cuts, split.keys, "left").withColumn(output, F.when(F.col(_CUTS).isNotNull(), number)).drop(_CUTS)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    *,
    split: Split | None = None,
    totals: bool = True,
) -> DataFrame:
    """Add ``<w>_before`` and ``<w>_total`` for every weight column ``w``.

    ``df`` must hold at most one row per (keys, order) and no NULL in ``order``.
    ``<w>_before`` is the sum of ``w`` over rows of the same group with a smaller
    ``order``; ``<w>_total`` is the group's sum. ``order`` may be numeric, date or
    timestamp. Group keys may be NULL (a NULL key is a group of its own). ``split`` says
    which groups to cut into value ranges; by default a sizing job over ``df`` decides. A
    split for coarser keys serves as it is: the cut points of a coarse group also bound
    what each of its finer groups has in a bucket. With ``totals=False`` the
    ``<w>_total`` columns are left out.
    """
    keys = list(keys)
    weights = list(weights)
    if split is None:
        split = plan_split(df, keys)

    if not split:
        win = Window.partitionBy(*keys).orderBy(order)
        before = win.rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*keys)
        cols = []
        for w in weights:
            cols.append(F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"{w}_before"))
            if totals:
                cols.append(F.sum(w).over(whole).alias(f"{w}_total"))
        return df.select("*", *cols)

    bucketed = value_buckets(df, order, split)
    in_split = bucketed.filter(F.col(BUCKET).isNotNull())
    bucket_sums = in_split.groupBy(*keys, BUCKET).agg(*[F.sum(w).alias(f"_rt_b_{w}") for w in weights])
    bwin = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    gwin = Window.partitionBy(*keys)
    offsets = bucket_sums.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(f"_rt_b_{w}").over(bwin), F.lit(0)).alias(f"_rt_off_{w}") for w in weights],
        *[F.sum(f"_rt_b_{w}").over(gwin).alias(f"_rt_all_{w}") for w in weights],
    )
    joined = join_on(bucketed, offsets, keys + [BUCKET], "left")

    win = Window.partitionBy(*keys, BUCKET).orderBy(order)
    before = win.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys, BUCKET)
    cols = []
    for w in weights:
        cols.append(
            (F.coalesce(F.col(f"_rt_off_{w}"), F.lit(0)) + F.coalesce(F.sum(w).over(before), F.lit(0))).alias(
                f"{w}_before"
            )
        )
        if totals:
            cols.append(F.coalesce(F.col(f"_rt_all_{w}"), F.sum(w).over(whole)).alias(f"{w}_total"))
    drop = [f"_rt_off_{w}" for w in weights] + [f"_rt_all_{w}" for w in weights] + [BUCKET]
    return joined.select("*", *cols).drop(*drop)


def join_on(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name, NULL matching NULL, keeping one copy of each key.

    The planner (with adaptive execution) picks broadcast or sort-merge from runtime sizes
    and splits skewed partitions of the larger side.
    """
    renamed = right
    cond = F.lit(True)
    for i, c in enumerate(on):
        alias = f"_jo_k{i}"
        renamed = renamed.withColumnRenamed(c, alias)
        cond = cond & F.col(c).eqNullSafe(F.col(alias))
    # Without columns the right side is the one row of a whole-table aggregate.
    return left.join(renamed, cond, how).drop(*[f"_jo_k{i}" for i in range(len(on))])
