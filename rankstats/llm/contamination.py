"""Find benchmark items inside training documents, copied or edited.

1. Every three-word sequence of every item is a seed, common or rare: the sequences that
   survive in an edited copy can be any of them.
2. Where a seed occurs in a document, the words around it are searched for the item's words.
   If too few occur to reach the threshold, as around phrases of ordinary prose, nothing
   more is done.
3. Otherwise the item is aligned with these words by Smith-Waterman, which scores changed,
   missing and added words.

A copy without three of the item's words in a row has no seed and is not found.

Items are a stated query set. They are taken in blocks of bounded size, and each block is
compared with all documents in one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm.textblocks import PUNCTUATION, TextBlock, mix, text_blocks

SEED_WORDS = 3

# Least alignment score, as a share of the score of an exact copy.
THRESHOLD = 0.5

# What a changed, missing or added word costs; a matching word scores 1.
PENALTY = 0.5

# Text of one block of items, in bytes.
ITEM_BLOCK = 16 << 20

_FACTORS = mix(np.arange(1, SEED_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

# The words of a text, as ``PUNCTUATION`` parts them.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _folded(text: Column | str) -> Column:
    """``text`` in lower case, with ss for ß as capitals have it. The number of words stays."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _sequences(words: np.ndarray) -> np.ndarray:
    count = max(len(words) - SEED_WORDS + 1, 0)
    parts = (words[k : k + count] * f for k, f in enumerate(_FACTORS))
    return mix(sum(parts, np.zeros(count, np.uint64)))


def _word_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    begin, end, of_text = block.words(PUNCTUATION)
    return of_text, block.span_hashes(begin, end)


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of ``item`` inside ``words``, and the word it ends before."""
    slope = PENALTY * np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1)
    best, stop = 0.0, 0
    for word in item:
        new = np.maximum(row - PENALTY, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -PENALTY), out=new[1:])
        # Added words: the best earlier score in this row, less their number's cost.
        row = np.maximum.accumulate(new + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, stop = float(row[top]), top
    return best, stop


class SeedIndex:
    """The word sequences of one block of items, sorted for lookup."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.items = ids, []
        for _, block in text_blocks(texts):
            of_text, words = _word_hashes(block)
            self.items += [words[a:b] for a, b in zip(of_text, of_text[1:])]
        found = [_sequences(words) for words in self.items]
        key = np.concatenate(found) if found else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(found)), [len(f) for f in found])
        place = np.concatenate([np.arange(len(f)) for f in found]) if found else np.zeros(0, int)
        order = np.argsort(key, kind="stable")
        self.key, self.item, self.place = key[order], item[order], place[order]

    def hits(self, words: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which a sequence of the index begins inside one text, and its key's first row."""
        keys = _sequences(words)
        row = np.searchsorted(self.key, keys)
        found = np.flatnonzero((row < len(self.key)) & (self.key[np.minimum(row, len(self.key) - 1)] == keys))
        text_end = of_text[np.searchsorted(of_text, found, side="right")]
        found = found[found + SEED_WORDS <= text_end]
        return found, row[found]


def _matches(block: TextBlock, index: SeedIndex) -> Iterator[tuple[int, int, float, int, int]]:
    """``(text, item, score, first, last)`` for each item that aligns well with a text of the block.

    The item lies in the text's words ``first`` to ``last``, without the latter.
    """
    of_text, words = _word_hashes(block)
    at, row = index.hits(words, of_text)
    if not len(at):
        return
    stop = np.searchsorted(index.key, index.key[row], side="right")
    entry = np.concatenate([np.arange(a, b) for a, b in zip(row, stop)])
    at = np.repeat(at, stop - row)
    text = np.searchsorted(of_text, at, side="right") - 1
    item, start = index.item[entry], at - index.place[entry]
    order = np.lexsort((start, item, text))
    groups = np.flatnonzero(np.diff(text[order] * len(index.items) + item[order])) + 1
    for group in np.split(order, groups):
        t, i = text[group[0]], item[group[0]]
        wanted = index.items[i]
        slack = len(wanted) // 2 + 2
        best = (0.0, 0, 0)
        # Seeds whose windows overlap are aligned together.
        for near in np.split(start[group], np.flatnonzero(np.diff(start[group]) > len(wanted) + 2 * slack) + 1):
            low = max(near[0] - slack, of_text[t])
            part = words[low : min(near[-1] + len(wanted) + slack, of_text[t + 1])]
            # Each word of the item matches once at most.
            if np.isin(wanted, part).sum() < THRESHOLD * len(wanted):
                continue
            score, last = align(wanted, part)
            if score > best[0]:
                best = (score, low, low + last)
        score, low, last = best
        if score >= THRESHOLD * len(wanted):
            first = last - align(wanted[::-1], words[low:last][::-1])[1]
            yield t, i, score / len(wanted), int(first - of_text[t]), int(last - of_text[t])


def _passage(text: str, first: int, last: int) -> str:
    spans = [word.span() for word in islice(_WORD.finditer(text), first, last)]
    return text[spans[0][0] : spans[-1][1]]


def contaminated_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, passage`` for every document that holds an item.

    ``score`` is 1 for an exact copy, case and punctuation aside, and at least ``THRESHOLD``;
    ``passage`` is the best-aligned part of the document. Items with fewer than
    ``SEED_WORDS`` words and NULL texts match nothing.
    """
    schema = "doc_id long, item_id long, score double, passage string"
    items = items.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + volume // ITEM_BLOCK
    out = documents.sparkSession.createDataFrame([], schema)
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text")
        rows = rows.select("item_id", _folded("text").alias("folded")).toArrow()
        index = SeedIndex(rows["item_id"].to_pylist(), rows["folded"])
        if not len(index.key):
            continue

        def find(batches: Iterator[pa.RecordBatch], index: SeedIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts, folded = batch.columns
                found = [
                    (ids[row + t].as_py(), index.ids[i], score, _passage(texts[row + t].as_py(), first, last))
                    for row, block in text_blocks(folded)
                    for t, i, score, first, last in _matches(block, index)
                ]
                columns = zip(*found) if found else [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "passage"])

        out = out.union(documents.select(F.col("doc_id").cast("long"), "text", _folded("text").alias("folded")).mapInArrow(find, schema))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return contaminated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
