"""Spearman's rho and Kendall's pair counts per group, at any group size.

Spearman: a group that fits in a task is ranked there. Bigger ones are collapsed to weighted
cells (x, y, w), and each column's average ranks come from running sums of the weights. Then
    rho          = 1 - 6 * sum(w d^2) / (n (n^2 - 1))             (no tie correction)
    rho_corrected = (Sx + Sy - sum(w d^2)) / (2 sqrt(Sx Sy))      (Pearson of the ranks)
with Sx = ((n^3 - n) - sum over x-tie groups (t^3 - t)) / 12, the sum of squared rank
deviations. The second is exactly Pearson's correlation of average ranks because both
rank columns have mean (n + 1) / 2.

Kendall: discordant pairs are counted by a merge sort inside the tasks, without forming
pairs. Groups too big for a task are cut into ranges of x and ranges of y. A discordant pair lies
in one range of x, or else in one range of y, or else in different ranges of both, which the
weights of the range pairs tell. Ties come from the weights of equal values; all other pairs
are concordant.

What each single cell agrees with comes from a tree: distinct x values of a group get dense
indexes 0..K-1. Two cells with different x indexes sit in different children of exactly one
node of the implicit tree of fan-out RADIX over the indexes (the level of their highest
differing digit). Per (node, y), running sums of every child's weight over smaller y give the
cells below and above.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.inversions import average_ranks, count_inversions, places, tied_pairs
from rankstats.operators.prefix import BUCKET, Split, join_on, plan_split, running_totals, value_buckets

PAIR_COUNTS = ["concordant", "discordant", "tied_x", "tied_y", "tied_xy"]

# What a group counted in a task can give: for Kendall's tau and for Spearman's rho.
PAIR_SUMS = ["discordant", "x_all", "y_all", "tied_xy"]
RANK_SUMS = ["sum_d2", "sx", "sy"]

# Fan-out of the index tree used to count pairs: a power of two. Wider trees have fewer
# levels (fewer exploded rows) and more weight columns per row.
RADIX = 8


def complete_cells(df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Weighted cells ``by..., x, y, w`` over rows whose x and y are neither NULL nor NaN."""
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    return (
        df.filter(is_usable(x) & is_usable(y))
        .select(*by, normalize_zero(x).alias(x), normalize_zero(y).alias(y), w.alias("_w"))
        .groupBy(*by, x, y)
        .agg(F.sum("_w").alias("w"))
    )


def _every_cell(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Weighted cells of complete rows, and one NULL cell without weight per group that has other rows.

    So groups without a complete row still appear.
    """
    complete = is_usable(x) & is_usable(y)
    cells = df.select(*by, F.when(complete, normalize_zero(x)).alias(x), F.when(complete, normalize_zero(y)).alias(y))
    return cells.groupBy(*by, x, y).agg(F.count(x).alias("w"))


def _every_row(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Complete rows as cells of weight 1, the others as NULL cells without weight."""
    complete = is_usable(x) & is_usable(y)
    return df.select(
        *by, F.when(complete, normalize_zero(x)).alias(x), F.when(complete, normalize_zero(y)).alias(y), complete.cast("int").alias("w")
    )


def _pairs(c: Column) -> Column:
    # Halving the even one of c and c - 1 first keeps every count that fits in 64 bits exact.
    c = c.cast("long")
    return F.when(c % 2 == 0, F.shiftright(c, 1) * (c - 1)).otherwise(c * F.shiftright(c - 1, 1))


def _ranked(cells: DataFrame, x: str, other: str, by: list[str], split: Split, rank: str, ties: str) -> DataFrame:
    """``cells`` with the average rank of ``x`` in its group and the weight of equal values, big groups cut into ranges.

    Both come from windows over the cells themselves, without a join back.
    """
    cut = value_buckets(cells, x, split, apart=True)
    sums = cut.filter(F.col(BUCKET).isNotNull()).groupBy(*by, BUCKET).agg(F.sum("w").alias("_all"))
    lower = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_lower", F.coalesce(F.sum("_all").over(lower), F.lit(0)))
    # A range of one value has its rank from the sums alone, so its cells may be dealt to many tasks.
    single = F.coalesce(F.col(BUCKET) % 2 == 1, F.lit(False))
    cut = join_on(cut, sums, [*by, BUCKET], "left").withColumn("_deal", F.when(single, F.pmod(F.hash(other), F.lit(64))))
    part = [*by, BUCKET, "_deal"]
    own = {ties: F.sum("w").over(Window.partitionBy(*part, x)), rank: F.sum("w").over(Window.partitionBy(*part).orderBy(x))}
    placed = cut.withColumns(own).withColumns(
        {
            ties: F.when(single, F.col("_all")).otherwise(F.col(ties)),
            rank: F.coalesce("_lower", F.lit(0)) + F.when(single, F.col("_all")).otherwise(F.col(rank)),
        }
    ).drop(BUCKET, "_deal", "_all", "_lower")
    return placed.withColumn(rank, F.col(rank) - (F.col(ties) - 1) / F.lit(2.0))


def rank_sums_from_cells(
    cells: DataFrame, x: str, y: str, by: Sequence[str], split: Split | None = None
) -> DataFrame:
    """``by..., n, sum_d2, sx, sy`` from weighted cells (see the module docstring)."""
    by = list(by)
    if split is None:
        split = plan_split(cells, by)
    if not split:
        return _counted(cells, x, y, by, RANK_SUMS)
    cells = cells.select(*by, x, y, "w")
    ranked = _ranked(_ranked(cells, x, y, by, split, "_rx", "_tx"), y, x, by, split, "_ry", "_ty")
    d = F.col("_rx") - F.col("_ry")

    def tie_term(ties: str) -> Column:
        # The sum of t^3 - t over ties of t rows, row by row.
        t = F.col(ties).cast("double")
        return F.sum(F.col("w") * (t * t - 1))

    sums = ranked.groupBy(*by).agg(
        F.sum("w").alias("n"), F.sum(F.col("w") * d * d).alias("sum_d2"), tie_term("_tx").alias("_tx"), tie_term("_ty").alias("_ty")
    )
    n = F.col("n").cast("double")
    cube = n * n * n - n
    return sums.select(
        *by,
        "n",
        "sum_d2",
        ((cube - F.col("_tx")) / F.lit(12.0)).alias("sx"),
        ((cube - F.col("_ty")) / F.lit(12.0)).alias("sy"),
    )


def spearman_columns(n: Column, sum_d2: Column, sx: Column, sy: Column):
    """(rho, rho_tie_corrected) columns from the rank sums; NULL when undefined."""
    nd = n.cast("double")
    rho = F.when(n >= 2, F.lit(1.0) - F.lit(6.0) * sum_d2 / (nd * (nd * nd - F.lit(1.0))))
    raw = (sx + sy - sum_d2) / (F.lit(2.0) * F.sqrt(sx * sy))
    # Clamp rounding noise so the tie-corrected value never leaves [-1, 1].
    corrected = F.when((n >= 2) & (sx > 0) & (sy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return rho, corrected


def spearman(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
    split: Split | None = None,
) -> DataFrame:
    """``by..., n, rho, rho_tie_corrected`` per group (every group present gets a row).

    ``sizes`` (default ``df``) bounds the group sizes, as in ``ranking.average_rank``.
    """
    by = list(by)
    if split is None:
        split = plan_split(df if sizes is None else sizes, by)
    cells = _every_cell(df, x, y, by) if split else _every_row(df, x, y, by)
    out = rank_sums_from_cells(cells, x, y, by, split=split)
    if not by:  # the whole table is a group also without rows
        out = out.groupBy().agg(*[F.sum(c).alias(c) for c in out.columns])
    rho, corrected = spearman_columns(F.col("n"), F.col("sum_d2"), F.col("sx"), F.col("sy"))
    return out.select(*by, F.coalesce("n", F.lit(0)).cast("long").alias("n"), rho.alias("rho"), corrected.alias("rho_tie_corrected"))


def _counting_tree(
    cells: DataFrame, x: str, y: str, by: list[str], split: Split
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tree of fan-out RADIX over the distinct x values (see the module docstring).

    Returns the x values with their weight ``_tx``; every cell once per level, with its
    ``_node`` and ``_child`` there; and per node and y the weight ``_c0, _c1...`` of each
    child, with running sums over smaller y.
    """
    # Dense 0-based index of each distinct x within its group.
    xs = cells.groupBy(*by, x).agg(F.sum("w").alias("_tx")).withColumn("_one", F.lit(1))
    xs = running_totals(xs, by, x, ["_one"], split=split).select(
        *by, x, "_tx", F.col("_one_before").alias("_ix"), F.col("_one_total").alias("_k")
    )
    indexed = join_on(cells, xs.select(*by, x, "_ix", "_k"), by + [x])
    # ceil(log_RADIX K) levels (at least 1).
    bits = RADIX.bit_length() - 1
    levels = F.greatest(F.lit(1), F.ceil(F.log2(F.col("_k") - F.lit(0.5)) / F.lit(bits))).cast("int")
    exploded = indexed.select(
        *by, x, y, "w", "_ix", F.explode(F.sequence(F.lit(0), levels - F.lit(1))).alias("_lvl")
    )
    node = F.expr(f"shiftright(_ix, (_lvl + 1) * {bits})")
    child = F.expr(f"shiftright(_ix, _lvl * {bits}) & {RADIX - 1}")
    places = exploded.select(*by, "_lvl", node.alias("_node"), x, y, "w", child.alias("_child"))
    parts = [f"_c{c}" for c in range(RADIX)]
    per_node = places.groupBy(*by, "_lvl", "_node", y).agg(
        *[F.sum(F.when(F.col("_child") == c, F.col("w")).otherwise(F.lit(0))).alias(parts[c]) for c in range(RADIX)]
    )
    return xs, places, running_totals(per_node, by + ["_lvl", "_node"], y, parts, split=split)


def cell_agreement(cells: DataFrame, x: str, y: str, by: Sequence[str] = (), split: Split | None = None) -> DataFrame:
    """``cells`` with the weight of the other cells that each agrees and disagrees with.

    Adds ``concordant`` (higher in both x and y, or lower in both), ``discordant``, ``tied_x``
    and ``tied_y`` (equal in that column alone). The same tree as for whole groups gives them;
    its counts are carried back to the cells.
    """
    by = list(by)
    if split is None:
        split = plan_split(cells, by)
    xs, places, nodes = _counting_tree(cells, x, y, by, split)
    below = [F.col(f"_c{c}_before") for c in range(RADIX)]
    above = [F.col(f"_c{c}_total") - F.col(f"_c{c}_before") - F.col(f"_c{c}") for c in range(RADIX)]

    def beside(left: list[Column], right: list[Column]) -> Column:
        """Per child, ``left`` of the children before it and ``right`` of those after it."""
        return F.array(*[sum(left[:c] + right[c + 1 :], F.lit(0)).cast("long") for c in range(RADIX)])

    sums = nodes.select(*by, "_lvl", "_node", y, beside(below, above).alias("_agree"), beside(above, below).alias("_differ"))
    met = join_on(places, sums, [*by, "_lvl", "_node", y])
    found = met.groupBy(*by, x, y).agg(
        F.first("w").alias("w"),
        F.sum(F.get("_agree", F.col("_child").cast("int"))).alias("concordant"),
        F.sum(F.get("_differ", F.col("_child").cast("int"))).alias("discordant"),
    )
    ys = cells.groupBy(*by, y).agg(F.sum("w").alias("_ty"))
    found = join_on(join_on(found, xs.select(*by, x, "_tx"), [*by, x]), ys, [*by, y])
    ties = [(F.col("_tx") - F.col("w")).alias("tied_x"), (F.col("_ty") - F.col("w")).alias("tied_y")]
    return found.select(*by, x, y, "w", "concordant", "discordant", *ties)


def tau_without_each(cells: DataFrame, x: str, y: str, by: Sequence[str] = (), split: Split | None = None) -> DataFrame:
    """``cell_agreement`` with its group's ``n`` and ``tau_b``, and ``tau_b_without`` one of the cell's rows."""
    by = list(by)
    agreement = cell_agreement(cells, x, y, by, split)
    counts = ["concordant", "discordant", "tied_x", "tied_y"]
    # Every pair is seen from both of its ends.
    whole = agreement.groupBy(*by).agg(
        F.sum("w").alias("n"), *[F.expr(f"sum(w * {c}) div 2").alias(f"_all_{c}") for c in counts]
    )
    both = join_on(agreement, whole, by)
    _, tau_b, _ = tau_columns(F.col("n"), *[F.col(f"_all_{c}") for c in counts])
    _, without, _ = tau_columns(F.col("n") - 1, *[F.col(f"_all_{c}") - F.col(c) for c in counts])
    return both.select(*agreement.columns, "n", tau_b.alias("tau_b"), without.alias("tau_b_without"))


def _counted(cells: DataFrame, x: str, y: str, by: list[str], wanted: Sequence[str] = PAIR_SUMS) -> DataFrame:
    """``by..., n`` and the ``wanted`` of PAIR_SUMS and RANK_SUMS, with each group counted in a task.

    ``x_all`` and ``y_all`` are the pairs tied in that column, whether or not in the other.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    rows = cells.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(x).alias("_x"), F.col(y).alias("_y"), F.col("w").cast("long").alias("_w"))

    def count(group: pa.Table) -> pa.Table:
        xs, ys, w = (group[c].to_numpy() for c in ("_x", "_y", "_w"))
        xs, ys, w = xs[w > 0], ys[w > 0], w[w > 0]
        order, place = places(xs, ys)
        xs, ys, w = xs[order], ys[order], w[order]
        up = np.empty_like(place)
        up[place] = np.arange(len(place))
        found = {"n": int(w.sum())}
        if "discordant" in wanted:
            found["discordant"] = count_inversions(place, None if (w == 1).all() else w)
            found |= {"x_all": tied_pairs(xs, w), "y_all": tied_pairs(ys[up], w[up]), "tied_xy": tied_pairs(xs, w, ys)}
        if "sum_d2" in wanted:
            (rx, sx), (ry, sy) = average_ranks(xs, w), average_ranks(ys[up], w[up])
            found |= {"sum_d2": float((w * (rx - ry[place]) ** 2).sum()), "sx": sx, "sy": sy}
        own = [group[k].slice(0, 1).combine_chunks() for k in keys]
        return pa.Table.from_arrays([*own, *[pa.array([found[c]]) for c in names]], names=[*keys, *names])

    names = ["n", *wanted]
    types = [T.StructField(c, T.DoubleType() if c in RANK_SUMS else T.LongType()) for c in names]
    schema = T.StructType([*[rows.schema[k] for k in keys], *types])
    return rows.groupBy(*keys).applyInArrow(count, schema).select(*[F.col(k).alias(c) for c, k in zip(by, keys)], *names)


def _counted_in_ranges(cells: DataFrame, x: str, y: str, by: list[str], split: Split) -> DataFrame:
    """``_counted`` with big groups cut into ranges of x and of y, so that no task holds one of them."""
    cut = value_buckets(value_buckets(cells, x, split, "_bx", apart=True), y, split, "_by", apart=True)
    # A discordant pair lies in one range of x, else in one range of y, else in neither. Ranges of one value hold none.
    far = cut.filter("_bx IS NOT NULL")
    both = far.groupBy(*by, "_bx", "_by").agg(F.sum("w").alias("w"))
    found = (
        _counted(cut.filter("_bx IS NULL OR _bx % 2 = 0"), x, y, [*by, "_bx"]).select(*by, "discordant")
        .union(_counted(far.filter("_by % 2 = 0"), "_bx", y, [*by, "_by"]).select(*by, "discordant"))
        .union(_counted(both, "_bx", "_by", by).select(*by, "discordant"))
    )
    found = found.groupBy(*by).agg(F.sum("discordant").alias("discordant"))
    ties = cells.groupBy(*by).agg(F.sum("w").alias("n"), F.sum(_pairs(F.col("w"))).alias("tied_xy"))
    for column, name in ((x, "x_all"), (y, "y_all")):
        values = cells.groupBy(*by, column).agg(F.sum("w").alias("_t"))
        ties = join_on(ties, values.groupBy(*by).agg(F.sum(_pairs(F.col("_t"))).alias(name)), by)
    return join_on(ties, found, by, "left")


def pair_counts_from_cells(
    cells: DataFrame, x: str, y: str, by: Sequence[str], split: Split | None = None
) -> DataFrame:
    """``by..., n, concordant, discordant, tied_x, tied_y, tied_xy`` from weighted cells."""
    by = list(by)
    if split is None:
        split = plan_split(cells, by)
    counts = _counted_in_ranges(cells, x, y, by, split) if split else _counted(cells, x, y, by)
    counts = counts.withColumn("discordant", F.coalesce("discordant", F.lit(0)))
    return counts.select(*by, F.col("n").cast("long").alias("n"), *_pair_counts())


def _pair_counts() -> list[Column]:
    """PAIR_COUNTS from ``n`` and PAIR_SUMS."""
    ordered = _pairs(F.col("n")) - F.col("x_all") - (F.col("y_all") - F.col("tied_xy"))
    return [
        (ordered - F.col("discordant")).cast("long").alias("concordant"),
        F.col("discordant").cast("long").alias("discordant"),
        (F.col("x_all") - F.col("tied_xy")).cast("long").alias("tied_x"),
        (F.col("y_all") - F.col("tied_xy")).cast("long").alias("tied_y"),
        F.col("tied_xy").cast("long").alias("tied_xy"),
    ]


def concordance_counts(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    sizes: DataFrame | None = None,
    split: Split | None = None,
) -> DataFrame:
    """Pair counts per group over complete rows; every group present gets a row.

    ``sizes`` (default ``df``) bounds the group sizes, as in ``ranking.average_rank``.
    """
    by = list(by)
    if split is None:
        split = plan_split(df if sizes is None else sizes, by)
    cells = _every_cell(df, x, y, by) if split else _every_row(df, x, y, by)
    counts = pair_counts_from_cells(cells, x, y, by, split=split)
    if not by:  # the whole table is a group also without rows
        counts = counts.groupBy().agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])
    return counts.select(*by, "n", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in PAIR_COUNTS])


def tau_columns(n: Column, c: Column, d: Column, tx: Column, ty: Column):
    """(tau_a, tau_b, tau_ordered) from pair counts; NULL when undefined.

    tau_ordered is 2 (C - D - Tx - Ty) / n0: ordered pairs counted with one-sided ties as
    discordant, the historical variant kept for comparison (range [-2, 2]).
    """
    nd = n.cast("double")
    n0 = nd * (nd - F.lit(1.0)) / F.lit(2.0)
    cd = c.cast("double") - d.cast("double")
    tau_a = F.when(n >= 2, cd / n0)
    den = (c + d + tx).cast("double") * (c + d + ty).cast("double")
    tau_b = F.when((n >= 2) & (den > 0), cd / F.sqrt(den))
    ordered = F.when(n >= 2, F.lit(2.0) * (cd - tx.cast("double") - ty.cast("double")) / n0)
    return tau_a, tau_b, ordered


def rho_and_tau(df: DataFrame, x: str, y: str, by: Sequence[str], split: Split) -> DataFrame:
    """``by..., n, rho, tau_b``, both corrected for ties; a group that fits in a task is read once for both."""
    by = list(by)
    if split:
        rho = spearman(df, x, y, by, split=split).select(*by, F.col("rho_tie_corrected").alias("rho"))
        both = join_on(concordance_counts(df, x, y, by, split=split), rho, by)
    else:
        sums = _counted(_every_row(df, x, y, by), x, y, by, [*PAIR_SUMS, *RANK_SUMS])
        _, rho = spearman_columns(F.col("n"), F.col("sum_d2"), F.col("sx"), F.col("sy"))
        both = sums.select(*by, "n", rho.alias("rho"), *_pair_counts())
    _, tau_b, _ = tau_columns(F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y"))
    return both.select(*by, "n", "rho", tau_b.alias("tau_b"))


def kendall(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), variant: str = "a", sizes: DataFrame | None = None
) -> DataFrame:
    """``by..., n, tau`` with variant 'a', 'b' or 'ordered_pairs'."""
    counts = concordance_counts(df, x, y, by, sizes=sizes)
    tau_a, tau_b, ordered = tau_columns(
        F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y")
    )
    pick = {"a": tau_a, "b": tau_b, "ordered_pairs": ordered}
    if variant not in pick:
        raise ValueError(f"variant must be one of {sorted(pick)}, got {variant!r}")
    return counts.select(*list(by), "n", pick[variant].alias("tau"))
