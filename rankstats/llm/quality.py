"""A text quality classifier: supervised subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is the mean of its
features' vectors, and a softmax layer on that mean tells good text from bad. Vectors and
layer are trained together by stochastic gradient descent, one document at a time.

The layer is linear, so once training ends each feature is worth one number and a document
scores the mean of those numbers: workers receive that table, not the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm.features import BUCKETS, feature_shares, mean_weights, scored, sigmoid

# Labelled documents that a model is fitted on at most; all others are only scored.
TRAINING_ROWS = 3000

# Score from which a document counts as good.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """``weights[f]`` is feature f's share of the log-odds that a text is good."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Probability of label 1 for any text; a NULL or wordless text gets the bias alone."""
        weights, bias = self.weights[:, None], self.bias
        return scored(text, "double", lambda texts: pa.array(sigmoid(mean_weights(texts, weights, False)[:, 0] + bias)))


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 5, rate: float = 2.0) -> QualityModel:
    """Fit vectors of ``size`` numbers and the softmax layer to 0/1 ``labels``."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = rng.uniform(-1, 1, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    documents = list(feature_shares(texts, False))
    steps = epochs * len(documents)
    order = np.concatenate([rng.permutation(len(documents)) for _ in range(epochs)]) if documents else []
    for step, i in enumerate(order):
        features, shares = documents[i]
        shares = shares.astype(np.float32)
        rows = vectors[features]
        mean = shares @ rows
        logits = mean @ layer + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[labels[i]] -= 1
        now = np.float32(rate * (1 - step / steps))
        # Dividing by the squared length of the shares makes a step count alike for short and long texts.
        vectors[features] = rows - (now / max(shares @ shares, 1e-3)) * 0.02 * np.outer(shares, layer @ wrong)
        layer -= 0.1 * now * np.outer(mean, wrong)
        bias -= 0.01 * now * wrong
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth.

    They are those whose ids hash lowest, so the choice is the same on every run. Labels or
    ids that are NULL are left out; without any labelled document every text scores 0.5.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "quality")
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    return train(sample["text"], sample["quality"].to_numpy())


def score_documents(documents: DataFrame, labels: DataFrame, output: str = "quality_score") -> DataFrame:
    """``documents`` with the quality score of each whole text added (or replaced) as ``output``."""
    return documents.withColumn(output, fit(documents, labels).score("text"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_documents(docs, labels, "score").select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
