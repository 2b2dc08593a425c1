"""Hashed word and character n-gram features of texts, computed for whole blocks at once.

A text's features are its words, its pairs of neighbouring words and the character n-grams
inside words, each hashed to one of ``BUCKETS`` numbers. Both classifiers use them: as rows of an embedding table, or as
columns of linear models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankstats.llm.textblocks import mix, text_blocks

BUCKETS = 1 << 18

# Lengths of the character n-grams taken inside each word.
GRAM_LENGTHS = (3, 4)


def feature_blocks(texts: pa.Array, fold_case: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(number of texts, text of each feature, feature)`` for block after block of texts.

    Repeated words and n-grams repeat their feature. A text without words has none.
    """
    for _, block in text_blocks(texts, fold_case):
        begin, end, of_text = block.words()
        text = np.repeat(np.arange(len(block)), np.diff(of_text))
        characters = np.append(block.characters(), len(block.data))
        first, stop = np.searchsorted(characters, begin), np.searchsorted(characters, end)
        words = block.span_hashes(begin, end)
        hashes, owners = [words], [text]
        # A pair hashes the difference of its words, so every immediate repetition is one feature.
        pairs = np.flatnonzero(text[1:] == text[:-1])
        hashes.append(mix(words[pairs + 1] - words[pairs]))
        owners.append(text[pairs])
        for length in GRAM_LENGTHS:
            # An n-gram starts at each character of a word but its last length - 1.
            counts = np.maximum(stop - first - length + 1, 0)
            starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            hashes.append(block.span_hashes(characters[starts], characters[starts + length]))
            owners.append(np.repeat(text, counts))
        yield len(block), np.concatenate(owners), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int32)


def feature_shares(texts: pa.Array, fold_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features and their shares of all its features."""
    for count, owner, feature in feature_blocks(texts, fold_case):
        key, times = np.unique(owner.astype(np.int64) * BUCKETS + feature, return_counts=True)
        cuts = np.searchsorted(key, np.arange(count + 1) * BUCKETS)
        for a, b in zip(cuts, cuts[1:]):
            yield key[a:b] % BUCKETS, times[a:b] / max(times[a:b].sum(), 1)


def mean_weights(texts: pa.Array, weights: np.ndarray, fold_case: bool) -> np.ndarray:
    """The mean of ``weights`` over each text's features, one column per column of ``weights``."""
    parts = []
    for count, owner, feature in feature_blocks(texts, fold_case):
        total = np.maximum(np.bincount(owner, minlength=count), 1)
        parts.append(np.stack([np.bincount(owner, w[feature], count) / total for w in weights.T], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, weights.shape[1]))


def scored(text: Column | str, kind: str, score: Callable[[pa.Array], pa.Array]) -> Column:
    """A column of type ``kind`` that ``score`` computes from Arrow batches of ``text``."""

    @F.arrow_udf(kind)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(score, batches)

    return column(text)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
