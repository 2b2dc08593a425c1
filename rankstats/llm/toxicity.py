"""Toxicity categories predicted by a classifier chain.

The chain has one linear model per category. Each reads a text's hashed words and n-grams
and the probabilities of all earlier categories, so a later category can lean on an earlier
one. In training those earlier probabilities are out-of-fold predictions: a document's own
label never shaped them, just as at scoring time.

Each model keeps the ``SELECTED`` features that differ most between its two classes and
fits them by ridge-penalised Newton steps, so fitting stays a matter of small matrices.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm.features import BUCKETS, feature_shares, mean_weights, scored, sigmoid

# Toxic documents that a chain is fitted on at most, with up to four times as many clean ones.
TRAINING_ROWS = 1200

SELECTED = 400
FOLDS = 3

# Toxic examples that a language needs before it becomes a category of its own.
LEAST_EXAMPLES = 30


@dataclass
class ToxicityChain:
    """``weights[f, c]`` is feature f's weight for category c, ``earlier[b, c]`` that of category b."""

    categories: list[str]
    weights: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """``map<category, probability>`` for any text; a NULL counts as empty."""

        def probabilities(texts: pa.Array) -> pa.Array:
            found = mean_weights(texts, self.weights, True) + self.bias
            for c in range(found.shape[1]):
                found[:, c] = sigmoid(found[:, c] + found[:, :c] @ self.earlier[:c, c])
            steps = np.arange(0, found.size + 1, len(self.categories), dtype=np.int32)
            return pa.ListArray.from_arrays(steps, pa.array(found.ravel()))

        return F.map_from_arrays(F.array(*map(F.lit, self.categories)), scored(text, "array<double>", probabilities))


class _Link:
    """One category's linear model over selected features and earlier probabilities."""

    def __init__(self, rows: list, earlier: np.ndarray, labels: np.ndarray):
        present = np.zeros((2, BUCKETS))
        for (features, _), label in zip(rows, labels):
            present[int(label), features] += 1
        rates = (present + 0.5) / (np.bincount(labels.astype(int), minlength=2)[:, None] + 1)
        spread = np.abs(rates[1] - rates[0]) / np.sqrt(rates.mean(axis=0))
        self.chosen = np.sort(np.argsort(-spread, kind="stable")[:SELECTED])
        x = self._inputs(rows, earlier)
        self.scale = np.append(np.maximum(x[:, :-1].std(axis=0), 1e-9), 1)
        x = x / self.scale
        penalty = np.append(np.full(x.shape[1] - 1, 1.0), 1e-6)
        w = np.zeros(x.shape[1])
        for _ in range(12):
            p = sigmoid(x @ w)
            slope = x.T @ (p - labels) + penalty * w
            w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
        self.w = w / self.scale

    def _inputs(self, rows: list, earlier: np.ndarray) -> np.ndarray:
        column = np.full(BUCKETS, -1)
        column[self.chosen] = np.arange(len(self.chosen))
        x = np.zeros((len(rows), len(self.chosen)))
        for i, (features, shares) in enumerate(rows):
            at = column[features]
            x[i, at[at >= 0]] = shares[at >= 0]
        return np.column_stack([x, earlier, np.ones(len(rows))])

    def predict(self, rows: list, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(self._inputs(rows, earlier) @ self.w)


def train_chain(texts: pa.Array, labels: Mapping[str, np.ndarray]) -> ToxicityChain:
    """Fit one model per entry of ``labels`` (category to 0/1 per text), in their order."""
    rows = list(feature_shares(texts, True))
    fold = np.arange(len(rows)) % FOLDS
    count = len(labels)
    chain = ToxicityChain(list(labels), np.zeros((BUCKETS, count), np.float32), np.zeros((count, count)), np.zeros(count))
    if not rows:
        return chain
    earlier = np.zeros((len(rows), 0))
    for c, y in enumerate(labels.values()):
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            learn, ask = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            part = _Link([rows[i] for i in learn], earlier[learn], y[learn])
            unseen[ask] = part.predict([rows[i] for i in ask], earlier[ask])
        link = _Link(rows, earlier, y)
        chain.weights[link.chosen, c] = link.w[: len(link.chosen)]
        chain.earlier[:c, c] = link.w[len(link.chosen) : -1]
        chain.bias[c] = link.w[-1]
        earlier = np.column_stack([earlier, unseen])
    return chain


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityChain:
    """Fit a chain whose categories are toxicity in each language, then toxicity as such.

    At most ``rows`` toxic and four times as many clean labelled documents are used, those whose
    ids hash lowest. NULL labels are left out. A language counts as a category once it has
    ``LEAST_EXAMPLES`` toxic examples. Without labelled documents every text scores 0.5.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    lowest = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.filter("toxic = 1").orderBy(*lowest).limit(rows).union(
        known.filter("toxic = 0").orderBy(*lowest).limit(4 * rows)
    )
    sample = documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").toArrow()
    toxic = sample["toxic"].to_numpy()
    lang = np.array(sample["lang"].fill_null("").to_pylist(), dtype=object)
    kinds = {f"toxic_{k}": (toxic == 1) & (lang == k) for k in sorted(set(lang)) if k}
    kinds = {k: y.astype(float) for k, y in kinds.items() if y.sum() >= LEAST_EXAMPLES}
    return train_chain(sample["text"], {**kinds, "toxic": toxic.astype(float)})


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its overall toxicity, the decision at 0.5, and each category's probability."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    chain = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", chain.score("text").alias("categories")).select(
        "doc_id",
        F.col("categories")["toxic"].alias("toxicity"),
        (F.col("categories")["toxic"] >= 0.5).alias("is_toxic"),
        "categories",
    )
