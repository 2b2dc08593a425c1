"""Shards cut from a Hilbert curve over several metadata columns.

Files that hold neighbours in every metadata column at once can be skipped by a filter on
any of them. Each column is quantised into equally filled levels, a row's levels give its
cell, cells are ordered along a Hilbert curve, and that order is cut into runs of rows
whose numbers differ by at most one.

Rows never meet in one place to be numbered: they are counted per cell (and per slice of a
cell, so a hot cell spreads over many tasks), running totals of the counts give each slice
its first position, and rows are numbered inside slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Each column has 2^BITS levels.
BITS = 4

# Rows that one slice of a cell holds on average if all rows share a cell.
SLICE_ROWS = 200_000


def hilbert_index(levels: Sequence[int], bits: int) -> int:
    """Position of a cell on the Hilbert curve (Skilling's transposition method, 2004)."""
    x = list(levels)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            if x[i] >> bit & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for bit in range(1, bits):
        if x[-1] >> bit & 1:
            flip ^= (1 << bit) - 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value ^ flip) >> bit & 1
    return index


def _ordinal(df: DataFrame, column: str) -> Column:
    """A number that sorts as the column does; for strings, that of their first seven bytes."""
    if dict(df.dtypes)[column] != "string":
        return F.col(column).cast("double")
    lead = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(lead, 16, 10).cast("double")


def hilbert_shards(df: DataFrame, by: Sequence[str], key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 inside its shard).

    ``by`` names the metadata columns (numbers, dates as numbers, or strings; up to four),
    ``key`` a column that tells rows of one cell apart; rows equal in it are numbered in no
    particular order. A NULL counts as the lowest level. Columns of ``df`` named ``shard``
    or ``slot`` are replaced. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    cuts = [F.percentile_approx(_ordinal(df, c), [i / 2**BITS for i in range(1, 2**BITS)], 2000) for c in by]
    total, *cuts = df.agg(F.count(F.lit(1)), *cuts).first()
    curve = ",".join(str(hilbert_index(cell, BITS)) for cell in product(range(2**BITS), repeat=len(by)))
    cell = F.lit(0)
    for column, bounds in zip(by, cuts):
        value = _ordinal(df, column)
        level = sum((F.coalesce((value > b).cast("int"), F.lit(0)) for b in bounds or []), F.lit(0))
        cell = cell * 2**BITS + level
    slices = 1 + total // SLICE_ROWS
    placed = df.withColumns({"_curve": F.get(F.expr(f"array({curve})"), cell), "_slice": F.pmod(F.xxhash64(key), F.lit(slices))})

    sizes = placed.groupBy("_curve", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_curve").rowsBetween(Window.unboundedPreceding, -1)  # one row per cell
    cells = sizes.groupBy("_curve").agg(F.sum("_rows").alias("_all")).select("_curve", F.sum("_all").over(before).alias("_base"))
    inside = Window.partitionBy("_curve").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(cells, "_curve").select(
        "_curve",
        "_slice",
        (F.coalesce("_base", F.lit(0)) + F.coalesce(F.sum("_rows").over(inside), F.lit(0))).alias("_start"),
    )
    number = F.row_number().over(Window.partitionBy("_curve", "_slice").orderBy(key)) - 1
    numbered = placed.withColumn("_number", number).join(starts, ["_curve", "_slice"])
    position = numbered.withColumn("_position", F.col("_start") + F.col("_number"))
    sharded = position.withColumn("shard", F.expr(f"cast(_position * {shards} div {max(total, 1)} as int)"))
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return sharded.withColumn("slot", F.col("_position") - first).select(*df.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in order of ``slot``, so file statistics prune by any column."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def shards_of_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of the text that went there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    return hilbert_shards(docs, ["lang", "source", "n_chars"], "doc_id", shards).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
