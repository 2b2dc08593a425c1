"""Documents packed into token sequences of one fixed capacity, by patterns of lengths.

Packing needs only the number of pieces of each length, a histogram as small for a billion
pieces as for a thousand. From it a plan is made:

1. Patterns of one to three lengths that fill a sequence exactly are enumerated.
2. Non-negative least squares fits how often to repeat each pattern, so that all patterns
   together use up the histogram.
3. Repeats are rounded to what the histogram holds, and the pieces left over are packed
   best fit first, again a pattern at a time.

Every place of a pattern takes a run of the pieces of its length. Pieces are therefore only
numbered within their length, and look up their place by that number. Numbering splits a
common length into slices, so no length is ever in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankstats.llm.tables import limit_batches, written

CAPACITY = 4096

# The id that ends every document.
END_ID = 1

# Pieces of one length that are numbered together, on average.
SLICE_ROWS = 200_000

# Second lengths tried with each first length of a pattern.
_TRIED = 64

# Distinct words that a worker remembers the ids of.
_REMEMBERED = 500_000

_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_WORDS_AT_ONCE = 300


class WordEncoder:
    """Encodes with a vocabulary that drops white space, lower-cases, and marks word ends.

    Text between white space has the same ids everywhere, so each distinct such part of a
    batch is encoded once. ``tokenizer`` holds the JSON of the ``tokenizers`` library.
    """

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        vocabulary = self.library.get_vocab()
        self.special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for found in self.library.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, np.int32)

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of ``parts``; plain words are encoded many at a time."""
        if len(self.known) > _REMEMBERED:
            self.known = {}
        plain, other = [], []
        for part in parts:
            if part not in self.known:
                (plain if _PLAIN_WORD.fullmatch(part) else other).append(part)
        groups = [plain[k : k + _WORDS_AT_ONCE] for k in range(0, len(plain), _WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._ids([" ".join(group) for group in groups])):
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            self.known.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        self.known.update((part, ids.tobytes()) for part, ids in zip(other, self._ids(other)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text's ids end. NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        # Lower-casing must not turn capitals into a special token.
        if not any(pc.any(pc.match_substring(lower, token)).as_py() for token in self.special):
            texts = lower
        # A letter and the sign behind it never share a token; apart, words repeat more often.
        texts = pc.replace_substring_regex(texts, "([a-zA-ZÀ-ÖØ-öø-ÿ])([.,;:!?])", r"\1 \2")
        parts = pc.ascii_split_whitespace(texts)
        ends = parts.offsets.to_numpy()
        coded = parts.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[part] for part in distinct]
        pool = np.frombuffer(b"".join(ids), np.int32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        code = coded.indices.to_numpy()
        size = sizes[code]
        after = np.concatenate([[0], np.cumsum(size)])
        shift = (np.cumsum(sizes) - sizes)[code] - after[:-1]
        return pool[np.arange(after[-1]) + np.repeat(shift, size)], after[ends[1:]]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process, so what it remembers serves all of its tasks."""
    return WordEncoder(tokenizer)


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """A tokenizer's JSON; by default of the 49k vocabulary with word ends in ``TOKENIZER_DIR``."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_words(text: Column | str, tokenizer: str, end_id: int = END_ID) -> Column:
    """``array<int>`` of a text's ids, closed by ``end_id``; a NULL text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer)
        for texts in batches:
            ids, ends = encoder.encode(texts)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.insert(ids, ends, np.int32(end_id))))

    return encode(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids, cut where ``capacity`` is full.

    ``piece`` counts from 0 and ``start`` is the number of the document's ids before it. A
    document without text is one piece that holds the end id.
    """
    coded = docs.select("doc_id", encode_words("text", tokenizer).alias("ids"))
    cuts = F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / capacity).cast("int"))
    parts = F.when(F.size("ids") <= capacity, F.array("ids")).otherwise(
        F.transform(cuts, lambda k: F.slice("ids", k * capacity + 1, F.lit(capacity)))
    )
    pieces = coded.select("doc_id", F.posexplode(parts).alias("piece", "ids"))
    start = (F.col("piece") * F.lit(capacity).cast("long")).alias("start")
    return pieces.select("doc_id", "piece", start, F.size("ids").cast("long").alias("length"), "ids")


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of one to three occurring lengths that add up to the capacity, padded with 0.

    ``counts`` has the number of pieces of each length from 0 to the capacity. Every length is
    tried with the one that completes it, and with up to ``_TRIED`` others and the one that
    completes both. These others are evenly spread, and differ from length to length.
    """
    capacity = len(counts) - 1
    occurs = counts > 0
    occurs[0] = True  # a place left out
    lengths = np.flatnonzero(occurs)
    tried = min(_TRIED, len(lengths))
    spread = np.arange(tried) * len(lengths) // tried
    second = lengths[(np.arange(len(lengths))[:, None] + spread) % len(lengths)]
    first = np.repeat(lengths, tried + 1)
    second = np.column_stack([capacity - lengths, second]).ravel()
    third = capacity - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.column_stack([first, second, third])[fits]
    return np.unique(patterns[occurs[patterns].all(axis=1)], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeats of ``patterns`` that come closest to ``counts`` in least squares.

    Accelerated projected gradient descent (FISTA); no matrix is ever built, as each pattern
    touches at most three lengths.
    """
    used = counts.astype(float)
    used[0] = 0
    touched = np.bincount(patterns.ravel(), minlength=len(counts))
    touched[0] = 0
    rate = 1 / (patterns.shape[1] * max(touched.max(), 1))
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        made = np.zeros(len(counts))
        for place in patterns.T:
            made += np.bincount(place, ahead, len(counts))
        off = made - used
        off[0] = 0
        before, repeats = repeats, np.maximum(ahead - rate * off[patterns].sum(1), 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = repeats + (pace - 1) / faster * (repeats - before)
        pace = faster
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns with their repeats that use up ``counts`` exactly: ``(lengths, repeats)``.

    ``counts`` has the number of pieces of each length from 0 (never used) to the capacity.
    The plan grows with the number of lengths, not with the number of pieces.
    """
    left = counts.astype(np.int64)
    plan: list[tuple[list[int], int]] = []

    def use(pattern: list[int], wanted: int | None = None) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = int((left[lengths] // times).min())
        repeats = repeats if wanted is None else min(repeats, wanted)
        if repeats:
            left[lengths] -= repeats * times
            plan.append((pattern, repeats))

    patterns = full_patterns(left)
    repeats = fit_repeats(patterns, left).astype(np.int64)  # rounded down, so the rest keeps its mix
    for k in np.flatnonzero(repeats)[::-1]:
        use([int(length) for length in patterns[k] if length], int(repeats[k]))

    while left.any():
        rest, room, pattern = left.copy(), len(counts) - 1, []
        while len(fitting := np.flatnonzero(rest[: room + 1])):
            pattern.append(int(fitting[-1]))
            rest[pattern[-1]] -= 1
            room -= pattern[-1]
        use(pattern)
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Where each run of equally long pieces goes, sorted by length and first number.

    Returns the runs' lengths, first numbers, first sequences and offsets. A run's pieces go
    to consecutive sequences.
    """
    runs, sequence, taken = [], 0, {}
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            taken[length] = first + repeats
            runs.append((length, first, sequence, offset))
            offset += length
        sequence += repeats
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` is a stored table with a ``length`` from 1 to ``capacity``; ``key`` names
    columns that tell pieces apart. Rows equal in them get places of their own. Columns named
    ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # one row per length
        counts[length] = count
    lengths, firsts, sequences, offsets = _places(plan_sequences(counts))

    slices = F.split(F.lit(",".join(map(str, 1 + counts // SLICE_ROWS))), ",").cast("array<bigint>")
    slice_of = F.pmod(F.xxhash64(*key), F.get(slices, F.col("length").cast("int")))
    sliced = pieces.withColumn("_slice", slice_of)
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("length", "_slice").count()
    starts = sizes.select("length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("length", "_slice").orderBy(*key)
    numbered = sliced.withColumn("_number", F.row_number().over(inside) - 1).join(starts, ["length", "_slice"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        run = np.zeros(len(length), np.int64)
        for size in np.unique(length):
            a, b = np.searchsorted(lengths, [size, size + 1])
            own = length == size
            run[own] = a + np.searchsorted(firsts[a:b], number[own], "right") - 1
        found = [sequences[run] + number - firsts[run], offsets[run]]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found], ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place(F.col("length"), F.col("_start") + F.col("_number")))
    return placed.select(*pieces.columns, "_place.*")


def token_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, starts``: whole sequences, and where in each a new piece starts.

    ``packed`` comes from ``pack`` and still has the ``ids`` of its pieces.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most the capacity in ids
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts")
    )


def checksums(ids: Column | str) -> Column:
    """Unsigned CRC-32 of ids as little-endian 32-bit numbers."""

    @F.arrow_udf("bigint")
    def checksum(rows: pa.Array) -> pa.Array:
        numbers, ends = rows.values.to_numpy().astype("<u4"), rows.offsets.to_numpy()
        return pa.array([zlib.crc32(numbers[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return checksum(ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document goes, in as few sequences of 4096 tokens as found.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Token ids stay in the
    stored pieces; only their checksums travel.
    """
    limit_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = written(token_pieces(docs, read_tokenizer(tokenizer_file)))
    summary = written(pieces.select("doc_id", "piece", "start", "length", checksums("ids").alias("ids_crc32")))
    return pack(summary, ["doc_id", "piece"])
