"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of five-word shingles, linked if their sets are similar enough. Tables
of four minhashes each would need hundreds of minhashes per document. Instead two small
collections of ``SIDE`` pairs are computed, and every pair of the first joined with every
pair of the second keys one of ``SIDE``^2 tables: 100 tables from 40 minhashes. Two
documents of similarity 0.85 share no table once in about 200,000 cases, and of similarity
0.8 once in about 14,000.

Candidates are confirmed on their full sets without comparing everything in a bucket:

* Documents with equal sets are one class and take part once.
* Shingles that no other candidate has bound a document's similarity to anything. Pairs
  that cannot reach the threshold by these bounds are never formed.
* Each bucket first compares its members with the one that shares most, which links a group
  of copies to its original. Only pairs that are still apart are compared after that, each
  in the first table it shares. In a group whose copies each lack a different part, these
  can be many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.llm.tables import small_side, written
from rankstats.llm.textblocks import mix, text_blocks

WORDS = 5
SIDE = 10

# Least similarity, in hundredths, unless the caller names another.
SIMILAR = 85

_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_HASHES = mix(np.arange(101, 101 + 4 * SIDE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.

    Words are runs without ASCII white space, ASCII case aside. A text of fewer than
    ``WORDS`` words has its whole sequence as one shingle; a wordless text has none.
    """
    for _, block in text_blocks(texts, fold_case=True):
        begin, end, of_text = block.words()
        words = np.append(block.span_hashes(begin, end), np.zeros(WORDS, np.uint64))
        full = mix(sum((words[k : len(begin) + k] * f for k, f in enumerate(_FACTORS)), np.zeros(len(begin), np.uint64)))
        for a, b in zip(of_text, of_text[1:]):
            if b - a >= WORDS:
                yield np.unique(full[a : b - WORDS + 1])
            else:
                yield mix((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True, dtype=np.uint64))[: b - a]


def signatures(text: Column | str) -> Column:
    """``n`` (set size), ``mark`` (two numbers that equal sets share), and the collections ``left`` and ``right``."""

    @F.arrow_udf("struct<n:bigint,mark:array<bigint>,left:array<bigint>,right:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, marks, lefts, rights = [], [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            marks.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).view(np.int64))
            least = np.zeros(0, np.int64)
            if len(shingles):
                hashes = np.array([(shingles * h).min() for h in _HASHES])
                least = mix(hashes[::2] * _FACTORS[0] + hashes[1::2]).view(np.int64)
            lefts.append(least[:SIDE])
            rights.append(least[SIDE:])
        numbers = pa.list_(pa.int64())
        columns = [pa.array(sizes, pa.int64()), *(pa.array(c, numbers) for c in (marks, lefts, rights))]
        return pa.StructArray.from_arrays(columns, ["n", "mark", "left", "right"])

    return sign(text)


def _full_sets(text: Column | str) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))

    return sets(text)


def _similar(common: Column, n: Column, m: Column, similar: int) -> Column:
    """common / (n + m - common) >= similar / 100, in whole numbers."""
    return (100 + similar) * common >= similar * (n + m)


def _buckets(classes: DataFrame) -> DataFrame:
    """``key, table, id``: members of every table bucket that holds at least two classes."""
    tables = F.flatten(
        F.transform("left", lambda a, i: F.transform("right", lambda b, j: F.xxhash64(i, a, j, b)))
    )
    keyed = classes.select("id", F.posexplode(tables).alias("table", "key"))
    return keyed.withColumn("together", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("together > 1").drop("together")


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose full sets are similar."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(a, "a").join(b, "b")
    return both.filter(_similar(common, F.size("of_a"), F.size("of_b"), similar)).select("a", "b")


def _first_meeting(x: str, y: str) -> Column:
    """Whether this table is the first that two members share, so each pair is formed once."""

    def first(side: str, index: Column) -> Column:
        agree = F.zip_with(f"{x}.{side}", f"{y}.{side}", lambda a, b: a == b)
        return F.array_position(agree, F.lit(True)) - 1 == index

    table = F.col(f"{x}.table")
    return first("left", F.floor(table / SIDE)) & first("right", table % SIDE)


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every end of ``links`` (``a, b``): the smallest id it is connected with.

    Alternates two steps: every id points its larger neighbours, then its smaller ones and
    itself, to the smallest id it knows. Links stop changing once they all lead to a root.
    """
    edges = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    least = F.min("b").over(Window.partitionBy("a"))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        known = edges.union(edges.select("b", "a")).withColumn("low", F.least("a", least))
        edges = known.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        known = edges.withColumn("low", least)
        edges = known.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(edges.union(known.select("a", "low")).distinct())


def _links(documents: DataFrame, classes: DataFrame, similar: int) -> DataFrame:
    """``a, b``: enough confirmed links to connect all similar classes."""
    members = written(_buckets(classes))
    candidates = written(members.select("id").distinct())
    own = documents.select(F.col("doc_id").alias("id"), "text").join(small_side(candidates, 48), "id")
    sets = written(own.select("id", _full_sets("text").alias("shingles")))

    lone = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    lone = lone.agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("id")).filter("times = 1").groupBy("id").count()
    sizes = sets.select("id", F.size("shingles").alias("n")).join(lone, "id", "left")
    shared = F.col("n") - F.coalesce("count", F.lit(0))
    sizes = written(sizes.select("id", "n", shared.alias("shared")).filter(100 * shared >= similar * F.col("n")))

    def possible(x: str, y: str) -> Column:
        common = F.least(F.col(f"{x}.shared"), F.col(f"{y}.shared"))
        return _similar(common, F.col(f"{x}.n"), F.col(f"{y}.n"), similar)

    hub = F.max(F.struct(F.col("shared") / F.col("n"), -F.col("id"), "id", "n", "shared")).over(Window.partitionBy("key"))
    able = written(members.join(small_side(sizes, 64), "id").withColumn("hub", hub))
    me = able.withColumn("me", F.struct("id", "n", "shared"))
    first = me.filter((F.col("id") != F.col("hub.id")) & possible("me", "hub"))
    links = written(_confirmed(first.select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct(), sets, similar))

    roots = small_side(written(components(links)), 48)
    apart = able.select("key", "table", "id", "n", "shared").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    several = F.min("root").over(Window.partitionBy("key")) < F.max("root").over(Window.partitionBy("key"))
    apart = written(apart.withColumn("several", several).filter("several").drop("several"))
    signs = small_side(classes.select("id", "left", "right"), 300)
    apart = apart.join(signs, "id")
    x, y = apart.alias("x"), apart.alias("y")
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
    rest = x.join(y, met & possible("x", "y") & _first_meeting("x", "y")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return links.union(written(_confirmed(rest, sets, similar)))


def near_duplicates(documents: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked from a similarity of ``similar`` hundredths on.
    ``component_id`` is the smallest ``doc_id`` that a document reaches over links, itself
    included. ``doc_id`` is unique and not NULL; documents without words stay alone.
    """
    signed = documents.select(F.col("doc_id").cast("long"), signatures("text").alias("s")).select("doc_id", "s.*")
    signed = written(signed)
    classes = signed.filter("n > 0").groupBy("n", "mark").agg(
        F.min("doc_id").alias("id"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    classes = written(classes)
    roots = components(_links(documents, classes, similar))
    named = classes.select("n", "mark", "id").join(roots, "id", "left")
    named = named.select("n", "mark", F.coalesce("root", "id").alias("root"))
    found = signed.select("doc_id", "n", "mark").join(named, ["n", "mark"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates; the one with the smallest id is ``kept``."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), SIMILAR)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
