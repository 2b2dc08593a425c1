"""Tokens of two vocabularies aligned over the same text.

Two token sequences cut a text at different places. Where both end a token, the text falls
into groups that correspond: one token to one, or several to several. Groups are found by
running along both lists of ends at once:

* As long as tokens pair up one to one, both lists are equal at the current shift between
  them. Stretches of doubling length are compared whole and skipped.
* Where a stretch differs, it is halved, and the last few tokens are looked at one by one, to
  find the first difference. From there the list that is behind moves on until both ends meet
  again, which closes an irregular group and gives the new shift.

Tokens whose bytes overlap are linked. How often two ids are linked in the whole corpus tells
reliable translations of a token from chance ones. Links are counted by pair of ids. The
most frequent pairs, of which there can only be so many, are sent to every task; only links
of the others are shuffled, so no pair is a hot key.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankstats.llm.pieces import SPACE, PrefixTableEncoder, read_model
from rankstats.llm.tables import limit_batches, written

# Pairs of ids with at least this share of all links are common: there are at most 2^19.
COMMON_SHARE = 2**-19

# Tokens in the shortest stretch that is compared whole.
_STRETCH = 8

# The byte-level vocabulary's own rule for cutting a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer runs without a cut take the fast encoder too long.
_LONG_RUN = 10_000
_RUNS = re.compile(r"\s+|\S+")

_COLUMNS = {
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "groups": pa.string(),
    "pairs": pa.list_(pa.int64()),
    "times": pa.list_(pa.int32()),
}


def open_tokens(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """The tokens of two lists that end inside a token of the other, and that token.

    Both lists hold ascending ends and close with the same one. Returns positions in A, the
    tokens of B around them, positions in B, and the tokens of A around them. All other
    tokens close a group, in the same order in both lists.
    """
    at, shift, size = 0, 0, len(a_ends)
    a_open, around_a, b_open, around_b = [], [], [], []
    while True:
        width = _STRETCH
        while at < size and a_ends[at : at + width] == b_ends[at + shift : at + shift + width]:
            at += width
            width *= 2
        if at >= size:
            return a_open, around_a, b_open, around_b
        while width > _STRETCH:
            width //= 2
            if a_ends[at : at + width] == b_ends[at + shift : at + shift + width]:
                at += width
        while a_ends[at] == b_ends[at + shift]:
            at += 1
        other = at + shift
        a, b = a_ends[at], b_ends[other]
        while a != b:
            if a < b:
                a_open.append(at)
                around_a.append(other)
                at += 1
                a = a_ends[at]
            else:
                b_open.append(other)
                around_b.append(at)
                other += 1
                b = b_ends[other]
        at += 1
        shift = other + 1 - at


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteEncoder:
    """Encodes with a byte-level vocabulary; special tokens' strings are plain text.

    ``tokenizer`` holds the JSON of the ``tokenizers`` library, whose ids follow the order of
    merges. ``sizes`` has each id's length in bytes.
    """

    def __init__(self, tokenizer: str):
        letters = _byte_of_letter()
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        special = {token["content"] for token in json.loads(tokenizer)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(tokenizer)
        self.steady.encode_special_tokens = True
        self.sizes = [0] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > _LONG_RUN and max(map(len, _RUNS.findall(text))) > _LONG_RUN:
            return np.array(self.steady.encode(text, add_special_tokens=False).ids)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceEncoder(PrefixTableEncoder):
    """Keeps each unit's ids as bytes. New words behind a space go to the library, a text's at once."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.new: dict[str, list[int]] = {}

    def compute(self, unit: str) -> bytes:
        return np.array(self.new.get(unit) or super().compute(unit), np.int32).tobytes()

    def encode_normal(self, normal: str) -> np.ndarray:
        """The ids of a normalised text."""
        units = self.units.findall(normal)
        new = [u for u in set(units) if u not in self and u not in self.aside and u[0] == SPACE and u[1:2] not in ("", SPACE)]
        self.new = dict(zip(new, self.processor.encode([u[1:] for u in new], num_threads=1)))
        return np.frombuffer(b"".join(map(self.__getitem__, units)), np.int32).astype(np.int64)


class TokenAligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = ByteEncoder(tokenizer)
        self.b = PieceEncoder(model)
        pieces = self.b.processor
        whole = [pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(pieces.get_piece_size())]
        self.a_sizes = np.array(self.a.sizes)
        self.b_sizes = np.array([1 if pieces.is_byte(i) else len(piece) for i, piece in enumerate(whole)])
        # Each id as it is written inside a group and at the end of its side.
        self.names = [f"{i}{sign}" for i in range(len(self.a_sizes)) for sign in ",|"]
        self.names += [f"{i}{sign}" for i in range(len(self.b_sizes)) for sign in ",;"]

    def align(self, text: str | None) -> tuple:
        """One row of ``_COLUMNS``."""
        none = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, "", none, none
        # Tokens of A always give the text back, and those of B the normalised text.
        normal = self.b.processor.normalize(text)
        if normal.replace(SPACE, " ") != " " + text:
            return 0, 0, 0, "", none, none
        a, b = self.a.encode(" " + text), self.b.encode_normal(normal)
        ends = self.a_sizes[a].cumsum().tolist(), self.b_sizes[b].cumsum().tolist()
        a_open, around_a, b_open, around_b = (np.array(c, np.int64) for c in open_tokens(*ends))
        a_closes, b_closes = np.ones(len(a), bool), np.ones(len(b), bool)
        a_closes[a_open] = b_closes[b_open] = False
        a_last, b_last = np.flatnonzero(a_closes), np.flatnonzero(b_closes)

        linked = a[np.concatenate([a_last, a_open, around_b])], b[np.concatenate([b_last, around_a, b_open])]
        pairs, times = np.unique(linked[0] * len(self.b_sizes) + linked[1], return_counts=True)

        # A group is written as its tokens of A, then those of B.
        names = np.empty(len(a) + len(b), np.int64)
        b_before = np.concatenate([[0], b_last[:-1] + 1])
        names[np.arange(len(a)) + np.repeat(b_before, np.diff(a_last, prepend=-1))] = 2 * a + a_closes
        names[np.arange(len(b)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))] = 2 * (len(self.a_sizes) + b) + b_closes
        groups = "".join(map(self.names.__getitem__, names.tolist()))[:-1]
        return len(a), len(b), len(a_last), groups, pairs, times


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> TokenAligner:
    """One aligner per worker process, so what its encoders remember serves all tasks."""
    return TokenAligner(tokenizer, model)


def read_byte_tokenizer(tokenizer_file: str | None = None) -> str:
    """A byte-level tokenizer's JSON; by default of the 50k vocabulary in ``TOKENIZER_DIR``."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def align_tokens(text: Column | str, tokenizer: str, model: bytes) -> Column:
    """A struct of how both vocabularies' tokens of a text correspond.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups. ``groups`` lists their ids as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids once, as the id in A times
    the size of B's vocabulary plus the id in B, and ``times`` how many links it has. A space
    comes before the text. A text that is NULL, empty, or not given back by either
    vocabulary has no tokens.
    """
    kinds = "n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,pairs:array<bigint>,times:array<int>"

    @F.arrow_udf(f"struct<{kinds}>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(tokenizer, model)
        for texts in batches:
            rows = [aligner.align(text.as_py()) for text in texts]
            columns = zip(*rows) if rows else [[]] * len(_COLUMNS)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, _COLUMNS.values())], list(_COLUMNS))

    return align(text)


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best``: links of each pair of ids in all texts, and whether B's id has none more frequent.

    ``aligned`` has the ``pairs`` and ``times`` of ``align_tokens``, ``b_size`` is the size of
    B's vocabulary.
    """
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")))
    counts = written(links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")))
    b = F.col("pair") % b_size
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, n_best, count_sum`` of every document with links.

    ``n_best`` counts links whose pair is ``best``, ``count_sum`` adds up the ``count`` of all
    links. ``aligned`` and ``counts`` are stored tables.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") >= total * COMMON_SHARE
    links = aligned.select("doc_id", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    def sums(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return found.groupBy("doc_id").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    often = F.broadcast(counts.filter(common))  # at most 1 / COMMON_SHARE rows
    rest = links.join(often, "pair", "left_anti").join(counts.filter(~common), "pair")
    both = sums(links.join(often, "pair")).union(sums(rest))
    return both.groupBy("doc_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, model_file: str | None = None
) -> DataFrame:
    """Every document's tokens in two vocabularies: groups, links, and how typical its links are.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    """
    limit_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer, model = read_byte_tokenizer(tokenizer_file), read_model(model_file)
    coded = docs.select("doc_id", align_tokens("text", tokenizer, model).alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = written(coded.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"))
    b_size = PrefixTableEncoder(model).processor.get_piece_size()
    scores = score_links(aligned, written(link_counts(aligned, b_size)))
    counts = ["n_best", "count_sum"]
    return aligned.join(scores, "doc_id", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        "groups_sha256",
    )
