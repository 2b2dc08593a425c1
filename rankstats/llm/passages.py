"""Remove passages of 100 bytes or more that already occurred in the corpus.

Texts are UTF-8 bytes. A byte goes if some 100-byte string that covers it also starts
earlier: in a document with a smaller id, or earlier in its own. A full suffix array of a
corpus would not fit its cluster, so suffixes are sorted only where repetition begins or ends:

1. Every 100-byte string is filed under the smallest hash among its 24-byte strings.
   Consecutive strings mostly share it, so a text falls into runs of about 35 bytes, and
   equal strings are always filed alike.
2. Runs equal in all their bytes repeat each other as a whole; the earliest stays. (They
   are compared by two independent hashes of 104 bits together.)
3. Different runs under one hash may share some strings. Their suffixes are sorted from the
   seed rightwards, and, mirrored, leftwards. Common extensions in both orders tell which
   100-byte strings are equal, and the earliest of equals stays.

The sort is a merge sort over all groups at once. It compares two suffixes by binary search
for their common extension on prefix hashes, then by the next byte; extensions found are
verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.llm.tables import small_side, written
from rankstats.llm.textblocks import TextBlock, text_blocks

LENGTH = 100
SEED = 24

# Different runs under one hash that are sorted in one task; beyond, single strings are counted.
GROUP_RUNS = 20_000

# Runs handled at a time by a task.
CHUNK_RUNS = 50_000

# A run's start, length and seed offset share one number: start << 16 | length << 8 | seed.
_START, _SIZE = 1 << 16, 1 << 8

_POSITION = np.uint64((1 << 24) - 1)


def find_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, place, file hash, content hash)`` of each run in a block of texts."""
    count = len(block.data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(block.data) - SEED + 1)
    # Leftmost smallest hash: its upper 40 bits, then the position.
    least = block.span_hashes(at, at + SEED) & ~_POSITION | at.astype(np.uint64) & _POSITION
    width, reach = LENGTH - SEED + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[width - reach : width - reach + count])
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:count]
    inside = np.arange(count) + LENGTH <= block.offsets[text + 1]
    fresh = np.ones(count, bool)
    fresh[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(fresh & inside)
    borders = np.append(np.flatnonzero(fresh | ~inside), count)
    end = borders[np.searchsorted(borders, begin, side="right")] + LENGTH - 1
    seed = (least[begin] - begin.astype(np.uint64) & _POSITION).astype(np.int64)
    place = (begin - block.offsets[text[begin]]) * _START + (end - begin) * _SIZE + seed
    return text[begin], place, least[begin] >> np.uint64(24), block.span_hashes(begin, end)


def _runs(documents: DataFrame) -> DataFrame:
    """``file, content, doc_id, place, known``: all runs, those already repeated in their batch as ``known``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            parts = [(ids[row + text], *rest) for row, block in text_blocks(batch.column(1)) for text, *rest in [find_runs(block)]]
            if not parts:
                continue
            doc, place, file, content = map(np.concatenate, zip(*parts))
            order = np.lexsort((place, doc, content, file))
            doc, place, file, content = doc[order], place[order], file[order], content[order]
            known = np.zeros(len(doc), bool)
            known[1:] = (file[1:] == file[:-1]) & (content[1:] == content[:-1])
            # What is known to repeat need not meet its equals again: it is spread by its content and place.
            file = np.where(known, content ^ doc.astype(np.uint64) ^ place.astype(np.uint64), file)
            columns = (file.view(np.int64), content.view(np.int64), doc, place, known)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "content", "doc_id", "place", "known"])

    return documents.mapInArrow(runs, "file long, content long, doc_id long, place long, known boolean")


def common_extension(block: TextBlock, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``limit``, agree from positions ``a`` and ``b`` on."""
    size = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step := step // 2:
        try_ = np.flatnonzero(size + step <= limit)
        x, y = a[try_] + size[try_], b[try_] + size[try_]
        same = block.span_hashes(x, x + step) == block.span_hashes(y, y + step)
        size[try_[same]] += step
    return size


def sort_suffixes(block: TextBlock, begin: np.ndarray, end: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings ``[begin, end)`` inside each group, and each one's agreement with the one before.

    ``group`` ascends; the first of a group agrees in -1 bytes.
    """

    def precedes(i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        left, right = end[i] - begin[i], end[j] - begin[j]
        limit = np.minimum(left, right)
        size = common_extension(block, begin[i], begin[j], limit)
        done = size == limit
        last = len(block.data) - 1
        byte = block.data[np.minimum(begin[i] + size, last)] < block.data[np.minimum(begin[j] + size, last)]
        return np.where(done, (left < right) | (left == right) & or_equal, byte)

    count = len(begin)
    order = np.arange(count)
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, side="right") - first
    place = np.arange(count) - first
    width = 1
    while width < size.max(initial=0):
        run = place // width
        other = (run ^ 1) * width
        room = np.clip(size - other, 0, width)
        moving = np.flatnonzero((room > 0) | (run % 2 == 1))
        # How many of the neighbouring run come before each element; equals of the left run do.
        low, high = np.zeros(len(moving), np.int64), room[moving]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            at = moving[open_]
            middle = (low[open_] + high[open_]) // 2
            before = precedes(order[first[at] + other[at] + middle], order[at], run[at] % 2 == 1)
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        target = np.arange(count)
        target[moving] = first[moving] + (run[moving] // 2) * 2 * width + place[moving] % width + low
        merged = np.empty_like(order)
        merged[target] = order
        order = merged
        width *= 2
    agree = np.full(count, -1, np.int64)
    near = np.flatnonzero(place > 0)
    a, b = order[near - 1], order[near]
    agree[near] = common_extension(block, begin[a], begin[b], np.minimum(end[a] - begin[a], end[b] - begin[b]))
    for k in range(int(agree.max(initial=0))):
        check = agree[near] > k
        if (block.data[begin[a[check]] + k] != block.data[begin[b[check]] + k]).any():
            raise ArithmeticError("two different strings have equal hashes")
    return order, agree


def repeated_parts(pieces: pa.Array, seed: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end, inside each run, of the strings that an earlier run of its group holds too.

    Runs come sorted by group and, inside a group, from the earliest on. A run without such
    strings gets an empty part.
    """
    pieces = pieces.cast(pa.large_binary())
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    begin, end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    ends = np.array([0, len(data)])
    right, right_agree = sort_suffixes(TextBlock(data, ends), begin + seed, end, group)
    left, left_agree = sort_suffixes(TextBlock(data[::-1], ends), len(data) - begin - seed, len(data) - begin, group)
    count = len(begin)
    first, last = np.full(count, LENGTH), np.full(count, -1)
    right_class, left_class = np.empty(count, np.int64), np.empty(count, np.int64)
    for before in range(LENGTH - SEED + 1):
        # Strings with ``before`` bytes in front of the seed are equal if both sides agree far enough.
        right_class[right] = np.cumsum(right_agree < LENGTH - before)
        left_class[left] = np.cumsum(left_agree < before)
        there = np.flatnonzero((seed >= before) & (end - begin - seed >= LENGTH - before))
        if not len(there):
            continue
        key = right_class[there] * (count + 1) + left_class[there]
        repeated = np.ones(len(there), bool)
        repeated[np.unique(key, return_index=True)[1]] = False
        again = there[repeated]
        first[again] = np.minimum(first[again], before)
        last[again] = np.maximum(last[again], before)
    found = last >= 0
    return np.where(found, seed - last, 0), np.where(found, seed - first + LENGTH, 0)


def _with_pieces(documents: DataFrame, edges: DataFrame) -> DataFrame:
    """``file, doc_id, place, piece``: the bytes of each run in ``edges``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for doc, text, files, places in zip(*batch.columns):
                text, places = memoryview(text.as_buffer()), places.values.to_pylist()
                out[0] += files.values.to_pylist()
                out[1] += [doc.as_py()] * len(places)
                out[2] += places
                out[3] += [bytes(text[p // _START : p // _START + p // _SIZE % 256]) for p in places]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["file", "doc_id", "place", "piece"])

    wanted = written(edges.groupBy("doc_id").agg(F.collect_list("file").alias("files"), F.collect_list("place").alias("places")))
    joined = documents.join(small_side(wanted, 160), "doc_id").select("doc_id", F.col("text").cast("binary"), "files", "places")
    return joined.mapInArrow(cut, "file long, doc_id long, place long, piece binary")


def _edge_spans(pieces: DataFrame) -> DataFrame:
    """Repeated parts of runs that share a file hash but not all bytes."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_RUNS:
                table = pa.Table.from_batches(held).combine_chunks()
                file = table["file"].to_numpy()
                whole = int(np.searchsorted(file, file[-1]))  # the last group may go on
                if whole:
                    yield _resolved(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield _resolved(pa.Table.from_batches(held))

    ordered = pieces.repartition("file").sortWithinPartitions("file", "doc_id", "place")
    return ordered.mapInArrow(resolve, "doc_id long, begin long, end long")


def _resolved(runs: pa.Table) -> pa.RecordBatch:
    runs = runs.combine_chunks()
    if runs.num_rows:
        place, doc = runs["place"].to_numpy(), runs["doc_id"].to_numpy()
        begin, end = repeated_parts(runs["piece"].chunk(0), place % _SIZE, runs["file"].to_numpy())
        found = np.flatnonzero(end)
        start = place[found] // _START
        columns = (doc[found], start + begin[found], start + end[found])
    else:
        columns = (np.zeros(0, np.int64),) * 3
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "begin", "end"])


def _counted_spans(pieces: DataFrame) -> DataFrame:
    """The same for very large groups: every string is a row, and the earliest of equals stays."""
    size = F.length("piece") - LENGTH
    strings = pieces.select("doc_id", "place", F.explode(F.sequence(F.lit(0), size)).alias("skip"), "piece").select(
        "doc_id",
        (F.floor(F.col("place") / _START) + F.col("skip")).alias("begin"),
        F.sha2(F.substring("piece", F.col("skip") + 1, F.lit(LENGTH)), 256).alias("string"),
    )
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "begin")).alias("kept"))
    again = strings.join(earliest, "string").filter(F.struct("doc_id", "begin") != F.col("kept"))
    return again.select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end"))


def _merged(begins: Column, ends: Column) -> Column:
    """Sorted ``array<long>`` of the begins and ends of maximal spans, in turn."""

    @F.arrow_udf("array<long>")
    def merge(begins: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for b, e in zip(begins, ends):
            b, e = b.values.to_numpy(), e.values.to_numpy()
            order = np.argsort(b, kind="stable")
            b, e = b[order], np.maximum.accumulate(e[order])
            gap = np.flatnonzero(b[1:] > e[:-1])
            out.append(np.stack([b[np.append(0, gap + 1)], e[np.append(gap, len(e) - 1)]], axis=1).ravel())
        return pa.array(out, pa.list_(pa.int64()))

    return merge(begins, ends)


def repeated_spans(documents: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """``doc_id, spans``: begins and ends, in bytes, of what repeats in each document that repeats anything.

    ``documents`` has a unique ``doc_id`` and ``text``; NULL texts are empty, and texts
    under ``LENGTH`` bytes repeat nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    equal = Window.partitionBy("file", "content").orderBy("doc_id", "place")
    runs = _runs(documents).repartition("file").withColumn("repeats", F.col("known") | (F.row_number().over(equal) > 1))
    different = F.sum((~F.col("repeats")).cast("int")).over(Window.partitionBy("file"))
    found = runs.withColumn("different", different).filter("repeats or different > 1")
    found = written(found.select("file", "doc_id", "place", F.when(~F.col("repeats"), F.col("different")).alias("different")))
    start = F.floor(F.col("place") / _START)
    whole = found.filter("different is null").select(
        "doc_id", start.alias("begin"), (start + F.floor(F.col("place") / _SIZE) % 256).alias("end")
    )
    spans = whole.union(_edge_spans(_with_pieces(documents, found.filter(F.col("different") <= group_runs))))
    large = found.filter(F.col("different") > group_runs)
    if not large.isEmpty():
        spans = spans.union(_counted_spans(_with_pieces(documents, large)))
    by_document = spans.groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return by_document.select("doc_id", _merged(F.col("begins"), F.col("ends")).alias("spans"))


def without_repeated_passages(documents: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """``doc_id, spans, kept``: what repeats in each document, and its remaining bytes in order.

    A cut may fall inside a character, so ``kept`` is binary. Documents that repeat nothing
    have no spans.
    """

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, removed in zip(texts, spans):
            text = text.as_py()
            edges = [0, *removed.as_py(), len(text)]
            out.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.array(out, pa.binary())

    spans = written(repeated_spans(documents, group_runs))
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    joined = documents.select(F.col("doc_id").cast("long"), text).join(small_side(spans, 80), "doc_id", "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array().cast("array<bigint>")))
    return joined.select("doc_id", "text", "spans", F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text")).alias("kept"))


def passages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of what remains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size, left = F.octet_length("text"), F.octet_length("kept")
    return without_repeated_passages(docs).select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        (size - left).cast("long").alias("n_removed"),
        F.floor(F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
