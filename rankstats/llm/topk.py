"""Exact highest inner products by a uniform threshold in two scans.

A score is the sum of partial scores over ``LISTS`` groups of dimensions.

1. Every partition ranks each group's partial scores and returns, for the entries that lead
   a list, their full scores. The k-th best of all is a safe cutoff: at least k entries
   reach it.
2. The cutoffs are broadcast. An entry that reaches the cutoff must reach a ``LISTS``-th of
   it in some group. Only entries whose full score reaches it are collected.

Both scans compute the full score of every pair; the cutoff saves transfer, not computation.

Queries are a stated set. They are taken in blocks of bounded size, each compared with all
vectors by matrix products inside the scan's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTS = 4

# Queries broadcast at a time, and vectors multiplied at a time.
QUERY_BLOCK = 4096
VECTOR_BLOCK = 512


def whole_vectors(df: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id, values array<bigint>``: floor(scale * x) of each component.

    Rows whose vector is NULL or holds a NULL, NaN or infinite component are left out.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return df.filter(x.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("values")
    )


def _matrix(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and matrix of the vectors of each length; only equal lengths are comparable."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = vectors.flatten().to_numpy()
    return {
        int(n): (rows, values[starts[rows][:, None] + np.arange(n)])
        for n in np.unique(lengths)
        for rows in [np.flatnonzero(lengths == n)]
    }


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``[list, query, vector]`` partial products, exact in 64-bit integers."""
    parts = zip(np.array_split(queries, LISTS, axis=1), np.array_split(vectors, LISTS, axis=1))
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * max(queries.shape[1], 1)
    kind = np.float64 if largest < 2**53 else np.int64  # floating products of such integers are exact
    return np.stack([(q.astype(kind) @ v.astype(kind).T).astype(np.int64) for q, v in parts])


class _Best:
    """The k best ``(query, vector, score)`` entries of each query so far, ties to smaller ids."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.zeros((0, 3), np.int64)

    def add(self, query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, vector, score], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        self.rows = rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < self.k]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self.rows.T.copy()], ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, queries: dict, k: int, cutoffs: dict[int, int] | None) -> DataFrame:
    """Entries that lead a list, or with ``cutoffs`` all that can reach them; k per query and partition."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(k)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for length, (rows, matrix) in _matrix(batch.column(1)).items():
                query_ids, wanted = queries.get(length, (np.zeros(0, np.int64), None))
                for a in range(0, len(query_ids), VECTOR_BLOCK):
                    asked = query_ids[a : a + VECTOR_BLOCK]
                    for b in range(0, len(rows), VECTOR_BLOCK):
                        own = ids[rows[b : b + VECTOR_BLOCK]]
                        partial = _partial_scores(wanted[a : a + VECTOR_BLOCK], matrix[b : b + VECTOR_BLOCK])
                        score = partial.sum(axis=0)
                        if cutoffs is None:
                            lead = min(k + 1, len(own))  # one more, as a query may lead its own list
                            top = np.argpartition(-partial, lead - 1, axis=2)[:, :, :lead]
                            chosen = np.zeros(score.shape, bool)
                            np.put_along_axis(chosen, np.moveaxis(top, 0, 1).reshape(len(asked), -1), True, axis=1)
                        else:
                            cutoff = np.array([cutoffs.get(int(q), -(2**62)) for q in asked])[:, None]
                            chosen = (partial.max(axis=0) * LISTS >= cutoff) & (score >= cutoff)
                        chosen &= asked[:, None] != own
                        q, v = np.nonzero(chosen)
                        best.add(asked[q], own[v], score[q, v])
        yield best.batch()

    return vectors.mapInArrow(scan, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query, without itself.

    Both tables are as ``whole_vectors`` gives them. Equal scores go to the smaller id; a
    query with fewer than k comparable vectors returns them all.
    """
    blocks = 1 + queries.count() // QUERY_BLOCK
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    out = None
    for b in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").toArrow()
        ids = block["vec_id"].to_numpy()
        wanted = {n: (ids[rows], matrix) for n, (rows, matrix) in _matrix(block["values"]).items()}
        leaders = _search(vectors, wanted, k, None).withColumn("rank", F.row_number().over(best))
        cutoffs = dict(leaders.filter(F.col("rank") == k).select("query_id", "score").collect())
        found = _search(vectors, wanted, k, cutoffs)
        out = found if out is None else out.union(found)
    return out.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners of each embedding whose id ``every`` divides, among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
