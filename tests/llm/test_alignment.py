"""Aligned tokens against every pair of tokens that overlap."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankstats.llm import alignment
from rankstats.llm.alignment import ByteEncoder, aligned_documents, open_tokens, read_byte_tokenizer

# Made-up texts: none, special tokens' strings, odd spaces, letters without a piece, a very long word and text.
TEXTS = [None, "", " ", "<|endoftext|></s><s>", "naïve café, 漢字 ☃!", "a▁b", "\n\tif x:\n\t\ty", "same text", "same text", "x" * 30_000, "words of a long text. " * 2000]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_letters():
    plain = [b for b in range(256) if chr(b).isprintable() and b > 32 and b != 173]
    table = {chr(b): b for b in plain}
    table.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)})
    return table


def spans(tokens):
    at, out = 0, []
    for i, token in tokens:
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def aligned(text, libraries, letters):
    """Groups as text and all linked pairs of ids, by comparing every token with every other nearby."""
    a_library, b_library = libraries
    if not text:
        return None
    a = [(i, bytes(letters[c] for c in a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in b_library.encode(text):
        piece = b_library.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if b_library.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return None
    a, b = spans(a), spans(b)
    ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
    side = [{e: [] for e in ends} for _ in range(2)]
    for found, tokens in zip(side, (a, b)):
        k = 0
        for i, _, end in tokens:
            k += end > ends[k]
            found[ends[k]].append(i)
    groups = ";".join(",".join(map(str, side[0][e])) + "|" + ",".join(map(str, side[1][e])) for e in ends)
    links, first = [], 0
    for i, start, end in a:
        while b[first][2] <= start:
            first += 1
        k = first
        while k < len(b) and b[k][1] < end:
            links.append((i, b[k][0]))
            k += 1
    return len(a), len(b), len(ends), groups, links


@pytest.mark.parametrize("common_share", [alignment.COMMON_SHARE, 0.01, 2])
def test_alignment_equals_all_overlaps(spark, scratch_dir, libraries, monkeypatch, common_share):
    monkeypatch.setattr(alignment, "COMMON_SHARE", common_share)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("pairs", F.lit("clash"))
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    letters = byte_letters()
    want = {i: aligned(text, libraries, letters) for i, text in enumerate(TEXTS)}
    counts = Counter(link for found in want.values() if found for link in found[4])
    most = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    for row in aligned_documents(spark, scratch_dir).collect():
        found = want.pop(row.doc_id)
        if found is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, n_groups, groups, links = found
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        assert tuple(row)[1:] == (n_a, n_b, n_groups, len(links), best, sum(counts[link] for link in links), digest)
    assert not want


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert aligned_documents(spark, scratch_dir).count() == 0


def test_open_tokens_of_random_ends():
    rng = random.Random(7)
    for _ in range(3000):
        end = rng.randint(1, 60)
        a, b = (sorted({end, *rng.sample(range(1, end + 1), rng.randint(0, end))}) for _ in range(2))
        around = lambda ends, e: next(k for k, other in enumerate(ends) if other > e)
        a_open = [k for k, e in enumerate(a) if e not in b]
        b_open = [k for k, e in enumerate(b) if e not in a]
        assert open_tokens(a, b) == (a_open, [around(b, a[k]) for k in a_open], b_open, [around(a, b[k]) for k in b_open])


def test_byte_ids_equal_the_library(libraries):
    rng = random.Random(8)
    parts = [*"aB'’.,;!?é́ßÉ漢 \n\t\r\x0b\x1c\x85\xa0<|>59-☃", "the", "'s", "'LL", "endoftext", "<|endoftext|>", "  "]
    encoder = ByteEncoder(read_byte_tokenizer())
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        assert encoder.encode(text).tolist() == libraries[0].encode(text, add_special_tokens=False).ids
