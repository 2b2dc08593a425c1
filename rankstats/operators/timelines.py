"""Readings matched in time, and medians over a moving window of time.

Rows find the last event before them through a window over both, cut into ranges of time where a
group is big. Rows that look for each other, such as readings of different metrics, are dealt out by
group, many groups to a task, and each finds its matches there by binary search.

Moving medians cut time into spans as long as the window, so a task needs one span and the one
before it. Groups with spans too big for a task use a tree over their values. Values are numbered
in ascending order, and each node of the tree holds those whose numbers share their leading
digits to base RADIX, in order of time. Every row of a node knows how many rows up to it go to
each child. The rows of a window are a range of places in the root. Comparing the counts at both
ends of the range tells which child holds the middle value, and the window's range in that child.
So the median of a window costs one step per digit, however many rows the window holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.prefix import BUCKET, Split, join_on, plan_split, running_totals, value_buckets
from rankstats.operators.ranking import sorted_position, value_ranks
from rankstats.sources.outputs import stored

# Rows that look for their matches together, on average.
ROWS_TOGETHER = 50_000

# Children per node, as a power of two.
DIGIT_BITS = 3
RADIX = 1 << DIGIT_BITS


def latest_before(
    df: DataFrame, events: DataFrame, time: str, latest: str, columns: Sequence[str], by: Sequence[str], split: Split | None = None
) -> DataFrame:
    """Rows of ``df`` with ``columns`` of the last event of their group strictly before them.

    Of several events at that time, the one with the largest ``latest`` counts. Rows without an
    earlier event are left out. ``time`` is a column of both inputs and never NULL; ``columns``
    must not be in ``df``.
    """
    by = list(by)
    if split is None:
        split = plan_split(df.select(*by).union(events.select(*by)), by)
    event = F.struct(*columns)
    rows = df.withColumns({"_latest": F.lit(None).cast(events.schema[latest].dataType), "_event": F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType)})
    every = rows.withColumn("_kind", F.lit(0)).unionByName(
        events.select(*by, time, F.col(latest).alias("_latest"), event.alias("_event"), F.lit(1).alias("_kind")), allowMissingColumns=True
    )
    part = by
    if split:
        every, part = value_buckets(every, time, split), [*by, BUCKET]
    # At one time, rows come before events, so they only see earlier ones.
    before = Window.partitionBy(*part).orderBy(time, "_kind", "_latest").rowsBetween(Window.unboundedPreceding, -1)
    found = every.withColumn("_found", F.last("_event", ignorenulls=True).over(before))
    if split:
        ends = every.filter("_kind = 1").groupBy(*part).agg(F.max_by("_event", F.struct(time, "_latest")).alias("_end"))
        buckets = join_on(every.select(*part).distinct(), ends, part, "left")
        lower = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        carried = buckets.select(*part, F.last("_end", ignorenulls=True).over(lower).alias("_carried"))
        found = join_on(found, carried, part).withColumn("_found", F.coalesce("_found", "_carried"))
    found = found.filter("_kind = 0 AND _found IS NOT NULL")
    return found.select(*df.columns, *[F.col("_found")[c].alias(c) for c in columns])


def _dense(*columns: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the combinations of codes, in ascending order."""
    found = np.zeros(len(columns[0]), np.int64)
    for c in columns:
        found = np.unique(found * (c.max(initial=0) + 1) + c, return_inverse=True)[1]
    return found


def latest_of_other_kinds(
    df: DataFrame, kind: str, value: str, time: str, latest: str, by: Sequence[str], keep: Sequence[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Each row with the last row of every other kind in its group strictly before it.

    Returns ``keep..., earlier_kind, later_kind, before, after``: the kinds and values of both. Of several
    rows at that time, the one with the largest ``latest`` counts. Rows without a kind are left out.
    ``keep`` is part of ``by``. ``sizes`` (default ``df``) bounds the group sizes.
    """
    by, keep = list(by), list(keep)
    sizes = df if sizes is None else sizes
    split = plan_split(sizes, by)
    df = df.filter(F.col(kind).isNotNull())
    if split:
        events = df.select(*by, F.col(kind).alias("earlier_kind"), time, latest, F.col(value).alias("before"))
        kinds = events.select(*by, "earlier_kind").distinct()
        rows = join_on(df.select(*by, F.col(kind).alias("later_kind"), time, F.col(value).alias("after")), kinds, by)
        found = latest_before(rows.filter("earlier_kind != later_kind"), events, time, latest, ["before"], [*by, "earlier_kind"], split=split)
        return found.select(*keep, "earlier_kind", "later_kind", "before", "after")

    names = [f"_by{i}" for i in range(len(by))]
    rows = df.select(*[F.col(c).alias(k) for c, k in zip(by, names)], F.col(kind).alias("_kind"), F.col(time).alias("_t"), F.col(latest).alias("_latest"), F.col(value).alias("_v"))
    deals = math.ceil(sizes.count() / ROWS_TOGETHER) or 1
    kept = [names[by.index(c)] for c in keep]

    def match(rows: pa.Table) -> pa.Table:
        def codes(column: str) -> np.ndarray:
            return pc.rank(rows[column], null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)

        group, t = _dense(*map(codes, names)), codes("_t")
        own = _dense(group, codes("_kind"))
        width = t.max() + 1
        order = np.lexsort((codes("_latest"), own * width + t))
        moments = (own * width + t)[order]
        # The kinds of a group have neighbouring numbers, so every row can be taken with each of them.
        first = np.full(group.max() + 1, len(own))
        np.minimum.at(first, group, own)
        kinds = np.diff(first, append=own.max() + 1)[group]
        row = np.repeat(np.arange(len(own)), kinds)
        other = first[group[row]] + np.arange(len(row)) - np.repeat(np.cumsum(kinds) - kinds, kinds)
        row, other = row[other != own[row]], other[other != own[row]]
        at = np.searchsorted(moments, other * width + t[row]) - 1
        met = (at >= 0) & (moments[at] // width == other)
        after, before = rows.take(row[met]), rows.take(order[at[met]])
        return pa.Table.from_arrays(
            [*[after[k] for k in kept], before["_kind"], after["_kind"], before["_v"], after["_v"]], names=[*keep, *found]
        )

    found = ["earlier_kind", "later_kind", "before", "after"]
    types = [T.StructField(c, rows.schema[own].dataType) for c, own in zip([*keep, *found], [*kept, "_kind", "_kind", "_v", "_v"])]
    return rows.groupBy(F.pmod(F.xxhash64(*names), F.lit(deals)).alias("_deal")).applyInArrow(match, T.StructType(types))


def _windows(base: DataFrame, by: list[str], width: int, split: Split) -> DataFrame:
    """``by..., _t, lo, hi``: the window up to each time holds values ``lo + 1`` to ``hi`` in time order."""
    seen = base.groupBy(*by, "_t").agg(F.count("_v").alias("_w"))
    starts = seen.select(*by, (F.col("_t") - width).alias("_t"), F.lit(0).cast("long").alias("_w"))
    edges = seen.union(starts).groupBy(*by, "_t").agg(F.sum("_w").alias("_w"))
    upto = running_totals(edges, by, "_t", ["_w"], split=split, totals=False)
    upto = upto.select(*by, "_t", (F.col("_w_before") + F.col("_w")).alias("hi"))
    ends = join_on(seen.select(*by, "_t"), upto, [*by, "_t"])
    return join_on(ends, upto.select(*by, (F.col("_t") + width).alias("_t"), F.col("hi").alias("lo")), [*by, "_t"])


def _value_tree(usable: DataFrame, codes: DataFrame, by: list[str], split: Split) -> DataFrame:
    """``by..., _lvl, _node, at, upto``: of the first ``at`` rows of a node, ``upto[c]`` go to children 0 to c."""
    placed = join_on(sorted_position(usable, "_t", "_id", by, "_pos", split=split), codes, [*by, "_v"])
    levels = F.greatest(F.lit(1), F.ceil(F.log2(F.col("n") - F.lit(0.5)) / DIGIT_BITS)).cast("int")
    rows = placed.select(*by, "_pos", "below", F.explode(F.sequence(F.lit(0), levels - 1)).alias("_lvl"))
    child = F.expr(f"shiftright(below, _lvl * {DIGIT_BITS}) & {RADIX - 1}")
    parts = [f"_c{c}" for c in range(RADIX)]
    rows = rows.select(
        *by,
        "_lvl",
        F.expr(f"shiftright(below, (_lvl + 1) * {DIGIT_BITS})").alias("_node"),
        "_pos",
        *[(child <= c).cast("long").alias(parts[c]) for c in range(RADIX)],
    )
    ran = running_totals(rows, [*by, "_lvl", "_node"], "_pos", parts, split=split, totals=False)
    upto = [F.col(f"{p}_before") + F.col(p) for p in parts]
    return ran.select(*by, "_lvl", "_node", upto[-1].alias("at"), F.array(*upto).alias("upto"))


def _one_level_down(goals: DataFrame, nodes: DataFrame, by: list[str]) -> DataFrame:
    """Each goal, the ``k``-th value of places ``lo + 1`` to ``hi`` of its node, moved to the child that holds it."""
    key = [*by, "_node"]
    first = nodes.select(*key, F.col("at").alias("lo"), F.col("upto").alias("_lo"))
    last = nodes.select(*key, F.col("at").alias("hi"), F.col("upto").alias("_hi"))
    met = join_on(join_on(goals, last, [*key, "hi"], "left"), first, [*key, "lo"], "left")
    met = met.withColumn("_lo", F.coalesce("_lo", F.array_repeat(F.lit(0).cast("long"), RADIX)))
    met = met.withColumn("_in", F.zip_with("_hi", "_lo", lambda hi, lo: hi - lo))
    met = met.withColumn("_child", F.size(F.filter("_in", lambda c: c <= F.col("k"))))

    def own(counts: str):
        """The count of the chosen child alone."""
        return F.get(counts, F.col("_child")) - before(counts)

    def before(counts: str):
        return F.when(F.col("_child") > 0, F.get(counts, F.col("_child") - 1)).otherwise(F.lit(0))

    # Small groups have no such level: their goals wait at the root.
    deeper = F.col("_hi").isNotNull()
    moved = {"_node": F.col("_node") * RADIX + F.col("_child"), "k": F.col("k") - before("_in"), "lo": own("_lo"), "hi": own("_hi")}
    return met.select(*by, "_t", *[F.when(deeper, new).otherwise(F.col(c)).alias(c) for c, new in moved.items()])


def moving_median(
    df: DataFrame, time: str, value: str, tiebreak: str, width: int, by: Sequence[str] = (), sizes: DataFrame | None = None
) -> DataFrame:
    """``df`` with ``n`` and ``median`` of its group's values in the ``width`` before each row's time.

    ``time`` is a whole number below 2^53 and never NULL. The window holds times above
    ``time - width`` and up to ``time``, so rows at one time share one result. Only values that
    are neither NULL nor NaN count; without any the median is NULL. ``tiebreak`` is unique in
    a group. ``sizes`` (default ``df``) also has ``time`` and bounds the rows per group and time.
    """
    by = list(by)
    spans = (df if sizes is None else sizes).withColumn("_span", F.expr(f"{time} div {width}"))
    split = plan_split(spans, [*by, "_span"])
    if not split:
        return _medians_in_tasks(df, time, value, width, by)
    dense = split.big.select(*by).distinct().withColumn("_dense", F.lit(True))
    marked = join_on(df, dense, by, "left")
    few = _medians_in_tasks(marked.filter("_dense IS NULL").drop("_dense"), time, value, width, by)
    return few.unionByName(_medians_by_tree(marked.filter("_dense").drop("_dense"), time, value, tiebreak, width, by))


def _middles(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The ``k``-th smallest of ``values[lo:hi]`` for every range, by the bits of its place from the top."""
    order = np.argsort(values, kind="stable")
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values))
    found = np.zeros(len(k), np.int64)
    for bit in reversed(range(max(len(values) - 1, 0).bit_length())):
        upper = (place >> bit) & 1 == 1
        lower = np.concatenate(([0], np.cumsum(~upper)))
        first, last = lower[lo], lower[hi]
        up = k >= last - first
        found |= up.astype(np.int64) << bit
        k = np.where(up, k - (last - first), k)
        lo, hi = np.where(up, lower[-1] + lo - first, first), np.where(up, lower[-1] + hi - last, last)
        place = np.concatenate((place[~upper], place[upper]))
    return values[order][found]


def _medians_in_tasks(df: DataFrame, time: str, value: str, width: int, by: list[str]) -> DataFrame:
    """``moving_median`` with time cut into spans of ``width``: a task has one span and the one before it."""
    clean = F.when(is_usable(value), normalize_zero(F.col(value).cast("double")))
    rows = df.select("*", F.col(time).cast("long").alias("_t"), clean.alias("_v"), F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    # The next span only needs times and values.
    rest = [F.when(F.col("_later") == 0, F.col(c)).alias(c) for c in df.columns if c not in by]
    rows = rows.filter("_later = 0 OR _v IS NOT NULL")
    keys = [f"_key{i}" for i in range(len(by))]
    span = F.expr(f"(_t - pmod(_t, {width}L)) div {width}L")
    rows = rows.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], *rest, "_t", "_v", "_later", (span + F.col("_later")).alias("_span"))
    kept = [c for c in rows.columns if c not in ("_t", "_v", "_later", "_span")]

    def find(group: pa.Table) -> pa.Table:
        own = group.filter(pc.equal(group["_later"], 0))
        usable = group.select(["_t", "_v"]).drop_null()
        times, values = usable["_t"].to_numpy(), usable["_v"].to_numpy()
        order = np.argsort(times, kind="stable")
        times, values, at = times[order], values[order], own["_t"].to_numpy()
        lo, hi = np.searchsorted(times, at - width, "right"), np.searchsorted(times, at, "right")
        n = hi - lo
        some = n > 0
        median = np.zeros(len(n))
        if some.any():
            lower, upper = (_middles(values, lo[some], hi[some], k) for k in ((n[some] - 1) // 2, n[some] // 2))
            with np.errstate(invalid="ignore"):
                median[some] = np.where(lower == upper, lower, (lower + upper) / 2)
        results = [pa.array(n, pa.int64()), pa.array(median, pa.float64(), mask=~some)]
        return pa.Table.from_arrays([*[own[c] for c in kept], *results], names=[*kept, "n", "median"])

    results = [T.StructField("n", T.LongType()), T.StructField("median", T.DoubleType())]
    schema = T.StructType([*[T.StructField(c, rows.schema[c].dataType) for c in kept], *results])
    found = rows.groupBy(*keys, "_span").applyInArrow(find, schema)
    names = dict(zip(by, keys))
    return found.select(*[F.col(names.get(c, c)).alias(c) for c in df.columns], "n", "median")


def _medians_by_tree(df: DataFrame, time: str, value: str, tiebreak: str, width: int, by: list[str]) -> DataFrame:
    """``moving_median`` for groups whose windows are too big for a task."""
    split = plan_split(df, by)
    clean = F.when(is_usable(value), normalize_zero(value)).alias("_v")
    base = df.select(*by, F.col(time).cast("long").alias("_t"), F.col(tiebreak).alias("_id"), clean)
    usable = base.filter("_v IS NOT NULL")
    codes = value_ranks(usable, "_v", by, split=split).select(*by, "_v", "below", "n")
    tree = stored(_value_tree(usable, codes, by, split).sortWithinPartitions("_lvl"))
    windows = stored(_windows(base, by, width, split))

    middle = F.array_distinct(F.array(F.expr("(hi - lo - 1) div 2"), F.expr("(hi - lo) div 2")))
    goals = windows.filter("hi > lo").select(*by, "_t", F.lit(0).cast("long").alias("_node"), F.explode(middle).alias("k"), "lo", "hi")
    for level in reversed(range(max(1, math.ceil(math.log2(max(2, split.largest)) / DIGIT_BITS)))):
        goals = _one_level_down(goals, tree.filter(F.col("_lvl") == level).drop("_lvl"), by)
    found = join_on(goals, codes.select(*by, F.col("below").alias("_node"), "_v"), [*by, "_node"])
    medians = found.groupBy(*by, "_t").agg(F.avg("_v").alias("median"))
    results = join_on(windows.select(*by, "_t", (F.col("hi") - F.col("lo")).alias("n")), medians, [*by, "_t"], "left")
    return join_on(df.withColumn("_t", F.col(time).cast("long")), results, [*by, "_t"]).drop("_t")
