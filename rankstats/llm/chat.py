"""Conversations as token sequences with a loss mask, assembled at token level.

A turn is written as ``[INST]role[TEXT]text[/INST]``, or as ``text</s>`` if the assistant
speaks; ``<s>`` opens a conversation. Roles and texts are encoded apart from each other and
the marks are spliced in as reserved ids that no text can encode to. The loss mask is the
running sum of +1 where an assistant's answer begins and -1 behind its end mark.

A text may itself contain a mark's string. It is escaped with a backslash after the first
character (``[\\INST]``), which reading back takes away again, so the written-out form of a
conversation is unambiguous too.

Output has one row per turn: a conversation's sequence is its rows in order of ``part``.
No conversation is ever held whole, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, END, TURN, TEXT, CLOSE = MARKS = ("<s>", "</s>", "[INST]", "[TEXT]", "[/INST]")
SPEAKER = "assistant"

_MARK = r"(/?s>|/?INST\]|TEXT\])"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _MARK)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _MARK)

# The vocabulary's own rule for cutting a text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in pieces of this many characters.
_PIECE = 1 << 16


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def read_ranks(ranks_file: str | None = None) -> bytes:
    """A byte-level vocabulary's rank file; by default the 50k one in ``TOKENIZER_DIR``."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class ChatCodec:
    """Encodes turns to ids with a loss mask, and reads them back."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("chat", pat_str=_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.first_mark = max(vocabulary.values()) + 1
        self.mark_ids = {mark: self.first_mark + k for k, mark in enumerate(MARKS)}

    def _text_ids(self, text: str) -> list[int]:
        text = escape(text)
        return [i for k in range(0, len(text), _PIECE) for i in self.encoding.encode_ordinary(text[k : k + _PIECE])]

    def turn(self, role: str, text: str, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and loss mask of one turn; ``first`` opens the conversation."""
        mark = self.mark_ids
        head = [mark[OPEN]] if first else []
        if role == SPEAKER:
            body = [*self._text_ids(text), mark[END]]
        else:
            head += [mark[TURN], *self._text_ids(role), mark[TEXT], *self._text_ids(text), mark[CLOSE]]
            body = []
        steps = np.zeros(len(head) + len(body) + 1, np.int8)
        if body:
            steps[len(head)] += 1
            steps[len(head) + len(body)] -= 1
        return np.array(head + body, np.int32), np.cumsum(steps[:-1], dtype=np.int8)

    def text(self, ids: np.ndarray) -> str:
        """The written-out form of any run of ids, marks and escapes included."""
        cuts = np.flatnonzero(ids >= self.first_mark)
        out, at = [], 0
        for cut in cuts:
            out += [self.encoding.decode_bytes(ids[at:cut].tolist()).decode(), MARKS[ids[cut] - self.first_mark]]
            at = cut + 1
        return "".join([*out, self.encoding.decode_bytes(ids[at:].tolist()).decode()])

    def read(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of one encoded turn."""
        mark = self.mark_ids
        ids = ids[1:] if len(ids) and ids[0] == mark[OPEN] else ids
        if ids[0] != mark[TURN]:
            return SPEAKER, unescape(self.text(ids[:-1]))
        cut = int(np.flatnonzero(ids == mark[TEXT])[0])
        return unescape(self.text(ids[1:cut])), unescape(self.text(ids[cut + 1 : -1]))


def encode_turns(role: Column, text: Column, first: Column, ranks: bytes) -> Column:
    """``struct<ids array<int>, loss array<tinyint>>`` per turn; NULL role or text counts as empty."""

    @F.arrow_udf("struct<ids:array<int>,loss:array<tinyint>>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = ChatCodec(ranks)
        for roles, texts, firsts in batches:
            turns = [codec.turn(r or "", t or "", f) for r, t, f in zip(*(c.to_pylist() for c in (roles, texts, firsts)))]
            ids = pa.array([i for i, _ in turns], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([ids, pa.array([m for _, m in turns], pa.list_(pa.int8()))], ["ids", "loss"])

    return encode(role, text, first)


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """``conv_id, part, ids, loss``: every turn of every conversation, in order of ``turn``.

    Turns that share a number are ordered by role, then text; a NULL number comes first.
    Repeated turns stay. Other columns of ``turns`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "role", "text", (F.row_number().over(order) - 1).cast("long").alias("part"))
    coded = encode_turns(F.col("role"), F.col("text"), F.col("part") == 0, ranks)
    return placed.select("conv_id", "part", coded.alias("coded")).select("conv_id", "part", "coded.*")


def read_conversations(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of what formatted conversations say, read back from their ids and masks.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text under the loss mask, ``formatted_chars`` the written-out form.
    Each partition streams through its sorted conversations part by part.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(ranks)
        conversation = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c) for c in ("conv_id", "part", "ids", "loss"))):
                if row[1].as_py() == 0:
                    if conversation:
                        done.append(conversation)
                    conversation = [row[0].as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, loss = row[2].values.to_numpy(), row[3].values.to_numpy()
                role, text = codec.read(ids)
                learned = unescape(codec.text(ids[(loss > 0) & (ids < codec.first_mark)]))
                conversation[1] += 1
                conversation[2].update(f"{role}\n{text}\n".encode())
                conversation[3] += len(learned)
                conversation[4].update(learned.encode())
                conversation[5] += len(codec.text(ids))
            yield _digest_rows(done)
        yield _digest_rows([conversation] if conversation else [])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _digest_rows(done: list) -> pa.RecordBatch:
    rows = [(c, n, turns.hexdigest(), size, loss.hexdigest(), chars) for c, n, turns, size, loss, chars in done]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def digest_conversations(turns: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Format conversations and report, per conversation, what their token sequences hold."""
    ranks = read_ranks(ranks_file)
    return read_conversations(format_conversations(turns, ranks), ranks)
