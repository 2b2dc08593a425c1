"""Encode texts into the ids of a merge-type SentencePiece model, and decode them again.

Merging symbols one pair at a time costs a priority queue per word. Instead, every prefix
of a word has exactly one possible last token, so a table of last tokens is filled from
left to right and read backwards:

1. An automaton over all pieces reports each piece that ends at each position.
2. A piece is the last token there if the last token of what precedes it is compatible
   with it: merging the two strings together yields exactly these two pieces.
3. From the end of the word, the table gives the tokens in reverse.

No piece of a model reaches from a letter into punctuation or over a word's start, so a
text is cut into such units and each distinct unit is encoded once per worker. Characters
without a piece become their UTF-8 byte tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"

# Leading word marks with a run of letters, or with a run of anything else but marks.
_FINE = re.compile(f"{SPACE}*(?:[^\\W\\d_]+|(?:[\\d_]|[^\\w{SPACE}])+)|{SPACE}+")
# Only word marks begin a unit: right for any model that splits at white space.
_COARSE = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

# Units, and pairs, that a worker used last and remembers; as many older ones may stay.
_REMEMBERED = 250_000

_NEVER = float("-inf")


class Recent(dict):
    """Computes an entry when it is first asked for, and keeps those in use.

    Full, it sets its entries aside and starts afresh. Entries asked for again return; the
    others are forgotten the next time.
    """

    def __init__(self) -> None:
        super().__init__()
        self.aside: dict = {}

    def compute(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        found = self.aside.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= _REMEMBERED:
            self.aside = dict(self)
            self.clear()
        self[key] = found
        return found


class PairCompatibility(Recent):
    """Maps two pieces to whether the second can follow the first in an encoding."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        # Neighbouring characters inside some piece; other neighbours never merge.
        self.inner = {piece[k : k + 2] for piece in scores for k in range(len(piece) - 1)}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are merged until none can be."""
        parts, score = list(text), self.scores.get
        gains = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > _NEVER:
            k = gains.index(best)  # the leftmost of equals
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del gains[k]
            if k:
                gains[k - 1] = score(parts[k - 1] + parts[k], _NEVER)
            if k < len(gains):
                gains[k] = score(parts[k] + parts[k + 1], _NEVER)
        return parts

    def compute(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        return left[-1] + right[0] not in self.inner or self.merged(left + right) == [left, right]


class PrefixTableEncoder(Recent):
    """Maps a unit of normalised text to its ids.

    Ids are kept as tuples, which Python's garbage collector soon stops looking at.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        special = [i for i in range(p.get_piece_size()) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i)]
        self.ids = {p.id_to_piece(i): i for i in range(p.get_piece_size())}
        self.byte_ids = [self.ids.get(f"<0x{b:02X}>", p.unk_id()) for b in range(256)]
        for i in special:
            del self.ids[p.id_to_piece(i)]
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.compatible = PairCompatibility(self.scores)
        whole = all(len(_FINE.findall(piece)) == 1 for piece in self.ids)
        self.units = _FINE if whole else _COARSE

    def compute(self, unit: str) -> tuple[int, ...]:
        last: list[str | None] = [None] * (len(unit) + 1)
        compatible = self.compatible
        for end, (piece, size) in self.automaton.iter(unit):
            end += 1
            if last[end] is None:
                # A position without a last token follows a character that has no piece.
                before = last[end - size] if end > size else None
                if before is None or compatible[before, piece]:
                    last[end] = piece
        ids: list[int] = []
        at = len(unit)
        while at:
            piece = last[at]
            if piece is None:
                ids += [self.byte_ids[b] for b in reversed(unit[at - 1].encode())]
                at -= 1
            else:
                ids.append(self.ids[piece])
                at -= len(piece)
        return tuple(reversed(ids))

    def __missing__(self, unit: str) -> tuple[int, ...]:
        # Long units hardly repeat, and would fill the memory.
        return super().__missing__(unit) if len(unit) < 64 else self.compute(unit)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for ids in map(self.__getitem__, self.units.findall(self.processor.normalize(text))):
            out += ids
        return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PrefixTableEncoder:
    """One encoder per worker process, so the units it remembers serve all of its tasks."""
    return PrefixTableEncoder(model)


def read_model(model_file: str | None = None) -> bytes:
    """The model's bytes; by default of the 32k merge-type model in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_pieces(text: Column | str, model: bytes, end_id: bool = True) -> Column:
    """``array<int>`` of a text's ids, by default closed by the model's end id.

    A NULL text counts as empty; an empty text has no ids but the end id.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        end = [encoder.processor.eos_id()] if end_id else []
        for texts in batches:
            ids = [np.array(encoder.encode(t.as_py() or "") + end, np.int32) for t in texts]
            yield pa.array(ids, pa.list_(pa.int32()))

    return encode(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """The text that the model's own decoder gives for ``ids`` (NULL counts as no ids)."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield pa.array([processor.decode(r.as_py()) if r.is_valid and len(r) else "" for r in rows], pa.string())

    return decode(ids)


def round_trip(text: Column | str, model: bytes) -> Column:
    """``struct<ids, decoded>``: a text's ids with the end id, and what the model's decoder gives for them.

    Both come from one pass, so a task keeps one worker process and ids travel once.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        end = [encoder.processor.eos_id()]
        for texts in batches:
            ids, decoded = [], []
            for text in texts:
                found = encoder.encode(text.as_py() or "") + end
                ids.append(np.array(found, np.int32))
                decoded.append(encoder.processor.decode(found))
            columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return code(text)


def piece_ids_of_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document as digests, with the digest of the text decoded from them.

    ``doc_id, n_tokens`` (end id included), ``ids_sha256`` of the decimal ids joined by one
    space and ``decoded_sha256`` of the decoded text, both lower-case hexadecimal.
    """
    model = read_model(model_file)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", round_trip("text", model).alias("coded")).select("doc_id", "coded.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
