"""How filters interact: what each one removes in every order they could be applied in.

A document is removed by the first filter in line that it fails. Over a mask matrix (0 where a
set of failures includes a filter, else infinity) and the matrix of each filter's position in
every order (its inverse permutations), that step is a matrix product with minimum for sum and
sum for product. Weights scattered to these steps give all counts at once.

Documents with the same failures behave alike, so they are counted before anything else: the
product sees at most one row per set of failures and part of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm.tables import written

# More filters have too many orders to list.
MOST_FILTERS = 7

_SPACES = r"[\x20\x09-\x0D]+"


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step that removes each set of failures in each order.

    Orders have one row each. Steps count from 0, with a row per set (bit k: fails filter k)
    and a column per order; ``filters`` stands for never.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    failed = np.arange(2**filters)[:, None] >> np.arange(filters) & 1
    mask = np.where(failed, 0, filters)
    return orders, np.minimum((mask[:, None] + position[None]).min(axis=2), filters)


def audit_removals(failures: DataFrame, filters: str, losses: Sequence[str] = ()) -> DataFrame:
    """What every filter does at every step of every order, for each ``part`` of the data.

    ``failures`` has ``part``, ``failed`` (bit k set: fails the k-th of ``filters``, which are
    named by one letter each), ``weight`` (how many documents the row stands for) and, for
    each of ``losses``, how many of these are such documents. Parts may be NULL. Returns
    ``part, filter_order, step`` (from 1) and counts: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail its filter but were removed earlier), ``unique_fails`` (fail its
    filter alone), ``<loss>_lost`` among the removed, and ``shapley``, what its filter removes
    over all orders. An empty table gives an empty result.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"takes 1 to {MOST_FILTERS} filters, got {len(filters)}")
    columns = ["weight", *losses]
    counted = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in columns])
    size = len(filters)
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{loss}_lost" for loss in losses], "shapley"]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        orders, steps = removal_steps(size)
        failed = rows["failed"].to_numpy()
        step = steps[failed]
        removed = np.zeros((len(columns), len(orders), size + 1), np.int64)
        for counts, column in zip(removed, columns):
            np.add.at(counts, (np.arange(len(orders)), step), rows[column].to_numpy()[:, None])
        removed = removed[:, :, :size]
        weight = rows["weight"].to_numpy()
        fails = np.array([weight[failed >> k & 1 > 0].sum() for k in range(size)])
        alone = np.array([weight[failed == 1 << k].sum() for k in range(size)])
        shares = np.zeros(size, np.int64)
        np.add.at(shares, orders, removed[0])
        kept = weight.sum() - removed[0].cumsum(axis=1)
        counts = [kept, removed[0], fails[orders] - removed[0], alone[orders], *removed[1:], shares[orders]]
        out = {
            "part": [rows["part"].iloc[0]] * orders.size,
            "filter_order": np.repeat(["".join(filters[k] for k in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
        }
        return pd.DataFrame(out | {name: c.ravel() for name, c in zip(names, counts)})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in names)
    return counted.groupBy("part").applyInPandas(audit, schema)


def text_failures(text: Column) -> Column:
    """Which of four conditions a text fails, as bits.

    1: under 200 words; 2: less than half of the words differ; 4: over 2 % of the characters
    are capitals A to Z; 8: holds one of ``#$%&*|``. Words are runs without ASCII white space.
    """
    words = F.array_remove(F.split(text, _SPACES), "")
    few = F.size(words) < 200
    repetitive = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
    loud = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text)
    signs = text.rlike(r"[#$%&*|]")
    return sum((c.cast("int") * 2**k for k, c in enumerate([few, repetitive, loud, signs])), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, weight, good, toxic`` for ``audit_removals``, by the documents' ``source``.

    Bit 16 joins those of ``text_failures``: the text equals that of a smaller ``doc_id``. Of
    rows that repeat a ``doc_id`` and its text, one counts as the original. A NULL text or
    source counts as empty, and a document without a label as neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        text_failures(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = facts.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    # Equal texts are counted before they meet, so a text that a third of all documents share
    # is a few rows. All but the original fail.
    equal = written(known.groupBy("digest", *kind).agg(F.count(F.lit(1)).alias("weight"), F.min("doc_id").alias("doc_id")))
    first = equal.groupBy("digest").agg(F.min(F.struct("doc_id", *kind)).alias("first")).select("first.*")
    repeated = (F.col("failed") + 16).alias("failed")
    rows = equal.select("part", repeated, "good", "toxic", "weight")
    rows = rows.union(first.select("part", repeated, "good", "toxic", F.lit(-1)))
    rows = rows.union(first.select(*kind, F.lit(1)))
    return rows.select("part", "failed", "weight", *[(F.col(c).cast("int") * F.col("weight")).alias(c) for c in ("good", "toxic")])


def filter_audit_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five document filters in all 120 orders, per source: what each step removes, and at what cost.

    A: few words; B: repetitive; C: many capitals; D: holds code-like signs; E: copy of an
    earlier document. ``good_lost`` and ``toxic_lost`` count removed documents so labelled.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit_removals(document_failures(docs, labels), "ABCDE", ["good", "toxic"])
