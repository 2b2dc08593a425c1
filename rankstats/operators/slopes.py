"""The exact median slope over all pairs of points, without forming all pairs.

With u = value - s * time, a later point lies below an earlier one in u exactly if the slope
between them is below s. So counting pairs in which time and u disagree tells how many slopes
are below any s, in the time of a sort. The search for the middle slope uses that:

1. Points are dealt into small random buckets. The slopes inside them estimate the middle.
2. Slopes are counted below a few values around the estimate, which leaves an interval that
   holds the middle one and few others. Large groups repeat this on the interval.
3. The slopes inside the interval are listed and the middle one is picked by its rank. Their
   points change order between both ends of the interval.

A group that fits one task is searched there, after a single shuffle. The steps of bigger groups
are jobs of their own; points that change order can only be as far apart as the farthest move,
so a join over short stretches of that order finds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.functions.values import is_finite, normalize_zero
from rankstats.operators.correlation import pair_counts_from_cells
from rankstats.operators.inversions import count_inversions, list_inversions, places, tied_pairs
from rankstats.operators.prefix import Split, join_on, plan_split
from rankstats.operators.ranking import sorted_position, value_ranks
from rankstats.sources.outputs import stored

# Slopes per point that may be listed, and slopes that a task may list at once.
LISTED = 8
LISTED_IN_TASK = 4_000_000

# Points in a random bucket, on average.
BUCKET_POINTS = 16

# Slopes this close, relative to their size, count as one.
SAME = 1e-12

_INF = float("inf")


def _estimates(cells: DataFrame, by: list[str]) -> DataFrame:
    """``by..., s``: slopes below and above which the middle slope is likely to lie, and zero."""
    dealt = cells.withColumn("bucket", F.pmod(F.xxhash64("t", "v"), F.ceil(F.col("n") / BUCKET_POINTS)))
    later = dealt.select(*by, "bucket", F.col("t").alias("t2"), F.col("v").alias("v2"))
    slopes = join_on(dealt, later, [*by, "bucket"]).filter("t < t2").withColumn("slope", F.expr("(v2 - v) / (t2 - t)"))
    # Every point is in one bucket, so the estimate is about as good as for independent pairs.
    quantiles = F.percentile_approx("slope", [k / 1000 for k in range(1001)], 10_000)
    found = slopes.groupBy(*by).agg(quantiles.alias("q"), F.count(F.lit(1)).alias("m"))
    off = F.least(F.lit(500), F.ceil(F.lit(2000) / F.sqrt("m"))).cast("int")
    middle = F.get("q", F.lit(500))
    tried = F.array(F.lit(0.0), F.get("q", 500 - off), middle - F.abs(middle) * SAME, middle + F.abs(middle) * SAME, F.get("q", 500 + off))
    return found.select(*by, F.explode(F.array_distinct(tried)).alias("s"))


def _between(goals: DataFrame, by: list[str]) -> DataFrame:
    """``by..., s``: slopes that cut the interval of each goal, around where the goal should lie."""
    share = (F.col("goal") - F.col("below") + 0.5) / (F.col("within") - F.col("below"))
    inside = [F.col("low") + (F.col("high") - F.col("low")) * f for f in (0.9 * share, F.lit(0.5), 0.1 + 0.9 * share)]
    # An interval without a bound first looks for one.
    tried = (
        F.when(F.col("low") == -_INF, F.array(F.col("high") - 3 * F.abs("high") - SAME))
        .when(F.col("high") == _INF, F.array(F.col("low") + 3 * F.abs("low") + SAME))
        .otherwise(F.array(*inside))
    )
    return goals.select(*by, F.explode(tried).alias("s")).distinct()


def _narrowed(cells: DataFrame, goals: DataFrame, tried: DataFrame, by: list[str], split: Split) -> DataFrame:
    """``goals`` with the interval cut at the slopes ``tried``, or with the ``slope`` if one is hit."""
    points = join_on(cells, tried, by)
    u = points.select(*by, "s", "t", normalize_zero(F.expr("v - s * t")).alias("u"), "w")
    counts = pair_counts_from_cells(u, "t", "u", [*by, "s"], split=split)
    cuts = counts.select(*by, "s", F.col("discordant").alias("under"), (F.col("discordant") + F.col("tied_y")).alias("upto"))
    cuts = cuts.groupBy(*by).agg(F.collect_list(F.struct("s", "under", "upto")).alias("cuts"))  # a few per group
    both = join_on(goals, cuts, by, "left").withColumn("cuts", F.coalesce("cuts", F.array().cast("array<struct<s:double,under:bigint,upto:bigint>>")))
    hit = F.filter("cuts", lambda c: (c.under <= F.col("goal")) & (F.col("goal") < c.upto))
    low = F.array_max(F.transform(F.filter("cuts", lambda c: c.upto <= F.col("goal")), lambda c: F.struct(c.s, c.upto)))
    high = F.array_min(F.transform(F.filter("cuts", lambda c: c.under > F.col("goal")), lambda c: F.struct(c.s, c.under)))
    both = both.withColumns({"hit": F.get(hit, F.lit(0)).s, "l": low, "h": high})
    higher, lower = F.col("l.s") > F.col("low"), F.col("h.s") < F.col("high")
    cut = both.select(
        *by,
        "n",
        "goal",
        F.when(higher, F.col("l.s")).otherwise(F.col("low")).alias("low"),
        F.when(higher, F.col("l.upto")).otherwise(F.col("below")).alias("below"),
        F.when(lower, F.col("h.s")).otherwise(F.col("high")).alias("high"),
        F.when(lower, F.col("h.under")).otherwise(F.col("within")).alias("within"),
        F.coalesce("slope", "hit").alias("slope"),
    )
    width = F.col("high") - F.col("low")
    near = (width < _INF) & (width <= 4 * SAME * F.greatest(F.abs("low"), F.abs("high")))
    return cut.withColumn("slope", F.coalesce("slope", F.when(near, (F.col("low") + F.col("high")) / 2)))


def _listed(cells: DataFrame, ranges: DataFrame, by: list[str], split: Split) -> DataFrame:
    """``by..., low, high, slope, w``: all slopes between ``low`` and ``high`` of each range."""
    key = [*by, "low", "high"]
    points = join_on(cells.drop("n"), ranges, by)
    # Without a bound, order is by time alone, forwards or backwards.
    points = points.withColumn("ul", F.when(F.col("low") == -_INF, F.col("t")).otherwise(normalize_zero(F.expr("v - low * t"))))
    points = points.withColumn("uh", F.when(F.col("high") == _INF, -F.col("t")).otherwise(normalize_zero(F.expr("v - high * t"))))
    placed = stored(sorted_position(points, "ul", "uh", key, "a", split=split))
    placed = stored(sorted_position(placed, "uh", "ul", key, "b", split=split))
    moves = placed.groupBy(*key).agg((F.max(F.expr("b - a")) - F.min(F.expr("b - a")) + 1).alias("width"))
    placed = join_on(placed, moves, key).withColumn("stretch", F.expr("a div width"))
    others = placed.select(*key, F.explode(F.array("stretch", F.col("stretch") - 1)).alias("stretch"), *[F.col(c).alias(f"{c}2") for c in ("t", "v", "w", "ul", "uh")])
    met = join_on(placed, others, [*key, "stretch"]).filter("t < t2 AND ul < ul2 AND uh > uh2")
    return met.select(*key, F.expr("(v2 - v) / (t2 - t)").alias("slope"), F.expr("w * w2").alias("w"))


class _Slopes:
    """The slopes between all pairs of points in memory, found by their rank without listing them all."""

    def __init__(self, t: np.ndarray, v: np.ndarray):
        order = np.lexsort((v, t))
        self.t, self.v, self.one = t[order], v[order], np.ones(len(t), np.int64)
        self.n = len(t)
        self.pairs = self.n * (self.n - 1) // 2 - tied_pairs(self.t, self.one)
        # Slopes counted so far: how many are below each, and how many are not above it.
        self.cuts = {-_INF: (0, 0), _INF: (self.pairs, self.pairs)}
        self.listed: dict[tuple[float, float], np.ndarray] = {}
        rng = np.random.default_rng(0)
        i, j = rng.integers(0, max(self.n, 1), (2, min(1_000_000, 20 * self.n)))
        i, j = np.minimum(i, j), np.maximum(i, j)
        apart = self.t[i] < self.t[j]
        self.guesses = np.unique((self.v[j] - self.v[i])[apart] / (self.t[j] - self.t[i])[apart])

    def _count(self, s: float) -> None:
        u = self.v - s * self.t + 0.0
        order, place = places(self.t, u)
        u, t = u[order][np.argsort(place)], self.t[order][np.argsort(place)]
        under = count_inversions(place)
        self.cuts[s] = (under, under + tied_pairs(u, self.one) - tied_pairs(u, self.one, t))

    def _between(self, low: float, high: float) -> np.ndarray:
        """All slopes above ``low`` and below ``high``, ascending."""
        if (low, high) not in self.listed:
            ul = self.t if low == -_INF else self.v - low * self.t + 0.0
            uh = -self.t if high == _INF else self.v - high * self.t + 0.0
            order, place = places(ul, uh)
            i, j = (order[k] for k in list_inversions(place))
            self.listed = {(low, high): np.sort((self.v[j] - self.v[i]) / (self.t[j] - self.t[i]))}
        return self.listed[low, high]

    def _tries(self, low: float, high: float, share: float, rounds: int) -> list[float]:
        """Slopes inside the interval, on both sides of where ``share`` of its slopes should end."""
        near = self.guesses[np.searchsorted(self.guesses, low, "right") : np.searchsorted(self.guesses, high)]
        if len(near) >= 100:
            off = 2 * (len(near) * share * (1 - share)) ** 0.5 + 1
            return [float(near[int(np.clip(share * len(near) + d, 0, len(near) - 1))]) for d in (-off, off)]
        if low == -_INF and high == _INF:
            return [0.0]
        if low == -_INF or high == _INF:
            return [high - 3 * abs(high) - SAME if low == -_INF else low + 3 * abs(low) + SAME]
        shares = [0.5] if rounds % 4 == 3 else [np.clip(share + d, 0.001, 0.999) for d in (-0.02, 0.02)]
        return [float(low + (high - low) * f) for f in shares]

    def at(self, goal: int) -> float:
        """The slope at the 0-based ascending position ``goal``."""
        rounds = 0
        while True:
            for s, (under, upto) in self.cuts.items():
                if under <= goal < upto:
                    return s
            low = max(s for s, (_, upto) in self.cuts.items() if upto <= goal)
            high = min(s for s, (under, _) in self.cuts.items() if under > goal)
            below, within = self.cuts[low][1], self.cuts[high][0]
            if within - below <= min(LISTED * self.n, LISTED_IN_TASK):
                slopes = self._between(low, high)
                # Rounding may part a few slopes from the count at the ends.
                return float(slopes[min(goal - below, len(slopes) - 1)]) if len(slopes) else (low + high) / 2
            if high - low <= 4 * SAME * max(abs(low), abs(high)) < _INF:
                return (low + high) / 2
            for s in [0.0] * (not rounds and 0.0 not in self.cuts) + self._tries(low, high, (goal - below + 0.5) / (within - below), rounds):
                if s not in self.cuts:
                    self._count(s)
            rounds += 1

    def middle(self) -> float | None:
        return (self.at((self.pairs - 1) // 2) + self.at(self.pairs // 2)) / 2 if self.pairs else None


def _median_in_task(rows: DataFrame, by: list[str]) -> DataFrame:
    """``median_slope`` of points ``t, v`` whose groups each fit one task."""
    keys = [f"_key{i}" for i in range(len(by))]
    rows = rows.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], "t", "v")

    def find(group: pa.Table) -> pa.Table:
        points = group.select(["t", "v"]).drop_null()
        t, v = points["t"].to_numpy(), points["v"].to_numpy()
        slopes = _Slopes((t - t.min()).astype(float) if len(t) else t.astype(float), v)
        own = [group[k].slice(0, 1).combine_chunks() for k in keys]
        found = [pa.array([slopes.n], pa.int64()), pa.array([slopes.pairs], pa.int64()), pa.array([slopes.middle()], pa.float64())]
        return pa.Table.from_arrays([*own, *found], names=[*keys, "n", "pairs", "slope"])

    results = [T.StructField("n", T.LongType()), T.StructField("pairs", T.LongType()), T.StructField("slope", T.DoubleType())]
    found = rows.groupBy(*keys).applyInArrow(find, T.StructType([*[rows.schema[k] for k in keys], *results]))
    return found.select(*[F.col(k).alias(c) for c, k in zip(by, keys)], "n", "pairs", "slope")


def median_slope(df: DataFrame, time: str, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, pairs, slope``: the median slope of ``value`` over ``time`` of every group.

    ``time`` is a whole number. Only rows with a time and a finite value count, ``n`` of them,
    and only their ``pairs`` at different times. An even number of pairs averages the two
    middle slopes; without pairs the slope is NULL. Every group present gets a row.
    """
    by = list(by)
    split = plan_split(df, by)
    usable = is_finite(value) & F.col(time).isNotNull()
    rows = df.select(*by, F.when(usable, F.col(time)).alias("t"), F.when(usable, normalize_zero(F.col(value).cast("double"))).alias("v"))
    if not split:
        return _median_in_task(rows, by)
    big = join_on(rows, split.big, by).select(*rows.columns)
    marked = join_on(rows, split.big.withColumnRenamed(split.big.columns[-1], "_big"), by, "left")
    return _median_in_jobs(big, by, split).unionByName(_median_in_task(marked.filter("_big IS NULL"), by))


def _median_in_jobs(rows: DataFrame, by: list[str], split: Split) -> DataFrame:
    """``median_slope`` of points ``t, v`` whose groups are too big for a task."""
    start = rows.groupBy(*by).agg(F.min("t").alias("start"), F.count("t").alias("n"))
    cells = rows.groupBy(*by, "t", "v").agg(F.count(F.lit(1)).alias("w"))
    cells = stored(join_on(cells, start, by).withColumn("t", (F.col("t") - F.col("start")).cast("double")).drop("start"))
    per_time = cells.groupBy(*by, "t").agg(F.first("n").alias("n"), F.sum(F.when(F.col("t").isNotNull(), F.col("w"))).alias("w"))
    at_once = F.coalesce(F.sum(F.expr("w * (w - 1) div 2")), F.lit(0))
    groups = stored(per_time.groupBy(*by).agg(F.first("n").alias("n"), (F.expr("first(n) * (first(n) - 1) div 2") - at_once).alias("pairs")))
    cells = cells.filter("t IS NOT NULL")

    middle = F.array_distinct(F.array(F.expr("(pairs - 1) div 2"), F.expr("pairs div 2")))
    goals = groups.filter("pairs > 0").select(
        *by,
        "n",
        F.explode(middle).alias("goal"),
        F.lit(-_INF).alias("low"),
        F.lit(0).cast("long").alias("below"),
        F.lit(_INF).alias("high"),
        F.col("pairs").alias("within"),
        F.lit(None).cast("double").alias("slope"),
    )
    first = True
    while True:
        goals = stored(goals)
        wide = goals.filter(F.col("slope").isNull() & (F.col("within") - F.col("below") > LISTED * F.col("n")))
        if wide.isEmpty():
            break
        tried = _estimates(join_on(cells, wide.select(*by).distinct(), by), by) if first else _between(wide, by)
        goals = _narrowed(cells, goals, stored(tried), by, split)
        first = False

    open_goals = goals.filter("slope IS NULL").withColumn("place", F.col("goal") - F.col("below")).drop("n", "below", "slope")
    key = [*by, "low", "high"]
    slopes = stored(_listed(cells, open_goals.select(*key).distinct(), by, split))
    ranks = value_ranks(slopes, "slope", key, weight="w", split=split)
    picked = join_on(open_goals, ranks, key).filter("below <= place AND place < below + ties")
    found = goals.filter("slope IS NOT NULL").select(*by, "slope").union(picked.select(*by, "slope"))
    return join_on(groups, found.groupBy(*by).agg(F.avg("slope").alias("slope")), by, "left").select(*by, "n", "pairs", "slope")
