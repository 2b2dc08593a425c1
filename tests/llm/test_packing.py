"""Packed token sequences: every id once, in place, and in as few sequences as possible."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankstats.llm import packing
from rankstats.llm.packing import WordEncoder, checksums, pack, plan_sequences, read_tokenizer, token_pieces, token_sequences
from rankstats.llm.tables import written

# Made-up texts: none, none but space, a special token's string, odd spaces and letters, a very long one.
TEXTS = [None, "", " \n", "<|endoftext|> <|ENDOFTEXT|>", "It's 5's 'tis ''s.", "a b\x1cc d", "naïve café, 漢字!?", "ÜST İİ", "same", "same", "long words " * 900]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_equal_the_library(library):
    import pyarrow as pa

    rng = random.Random(3)
    parts = [*"aB'’.,;!?é́ßÉ漢 \n\t\r\x0b\x1c <|>59-", "the", "'s", "'LL", "endoftext", "<|endoftext|>", "  "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(6000)] + TEXTS
    encoder = WordEncoder(read_tokenizer())
    for at in range(0, len(texts), 500):
        ids, ends = encoder.encode(pa.array(texts[at : at + 500], pa.string()))
        for text, a, b in zip(texts[at:], [0, *ends], ends):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def check_places(rows, capacity):
    """Pieces fill their sequences from 0 on without gap or overlap."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_come_back_from_their_sequences(spark, library):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    pieces = written(token_pieces(df, read_tokenizer(), 64))
    packed = written(pack(pieces.withColumn("sequence_id", F.lit("clash")), ["doc_id", "piece"], 64))
    rows = packed.orderBy("doc_id", "piece").collect()
    whole = {r.sequence_id: r for r in token_sequences(packed).collect()}
    found = {}
    for row in rows:
        assert row.start == len(found.setdefault(row.doc_id, []))
        sequence = whole[row.sequence_id]
        assert row.offset in sequence.starts
        found[row.doc_id] += sequence.ids[row.offset : row.offset + row.length]
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    assert check_places(rows, 64) == -(-sum(r.length for r in rows) // 64)
    sums = packed.select("ids", checksums("ids").alias("sum")).collect()
    assert all(r["sum"] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in sums)
    none = token_pieces(df.limit(0), read_tokenizer())
    assert pack(written(none), ["doc_id", "piece"]).count() == 0


def test_common_lengths_are_numbered_in_slices(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_ROWS", 10)
    # A third of all pieces share a length, and some rows repeat.
    rows = [(k // 2, 7 if k % 3 == 0 else 1 + k * 17 % 50) for k in range(900)]
    packed = pack(written(spark.createDataFrame(rows, "doc_id long, length long")), ["doc_id"], 50).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows)
    counts = np.bincount([length for _, length in rows], minlength=51)
    assert check_places(packed, 50) == sum(repeats for _, repeats in plan_sequences(counts))


def test_plan_uses_every_piece_and_wastes_little():
    rng = np.random.default_rng(4)
    # Lengths as of documents, then evenly spread ones (hard, as half of them exclude each other), then a few.
    cases = [(rng.lognormal(5, 1, 50_000), 1.0001), (rng.integers(1, 1000, 3000), 1.02), (np.arange(1, 1001), 1), ([700], 1), ([600] * 10, 1)]
    for lengths, waste in cases:
        counts = np.bincount(np.clip(np.array(lengths).astype(int), 1, 1000), minlength=1001)
        plan = plan_sequences(counts)
        used = np.zeros(1001, int)
        for pattern, repeats in plan:
            assert sum(pattern) <= 1000
            np.add.at(used, pattern, repeats)
        assert (used == counts).all()
        least = max(-(-counts @ np.arange(1001) // 1000), counts[501:].sum())
        assert sum(repeats for _, repeats in plan) <= waste * least
    # A billion times the pieces need no longer plan.
    many = np.bincount(rng.integers(1, 1000, 3000), minlength=1001)
    assert len(plan_sequences(many * 10**9)) < 5000
