r"""Conversations as token sequences for supervised training.

Each turn is written as ``### role: text</turn>`` and a line break. The three
marks are reserved token ids, spliced between the separately encoded
segments, so no text can produce them. In the readable form, marks that occur
inside a role or a text are escaped with a backslash, which can be undone.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

RANKS = "byte_bpe_50k.tiktoken"
#: How the tokenizer of the rank file splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once: the split pattern fails on very long runs of white space.
PIECE = 100_000
TURN, SAYS, END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"

_MARK = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|: |</turn>)")


def escape(text: str) -> str:
    """``text`` with a backslash before every mark and backslash."""
    return _MARK.sub(lambda m: "\\" + m[0], text)


def escape_role(role: str) -> str:
    """``role`` escaped like a text, and its ``: `` as well, since that mark ends a role."""
    return escape(role).replace(SAYS, "\\" + SAYS)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatCodec:
    """Encodes turns and reads token sequences back. Ids from ``turn`` on are reserved for the marks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.turn = max(ranks.values()) + 1
        self.says, self.end = self.turn + 1, self.turn + 2

    def encode(self, text: str) -> list[int]:
        """Tokens of a text. Texts longer than a piece are encoded piece by piece and read back the same."""
        return [token for at in range(0, len(text), PIECE) for token in self.encoding.encode_ordinary(text[at:at + PIECE])]

    def encode_turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Tokens of one turn, and where its text begins and ends."""
        head = [self.turn, *self.encode(escape_role(role)), self.says]
        body = self.encode(escape(text))
        return [*head, *body, self.end], len(head), len(head) + len(body)

    def _text(self, ids: np.ndarray) -> str:
        return unescape(self.encoding.decode_bytes(ids.tolist()).decode())

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Role and text of each turn of a token sequence."""
        marks = [np.flatnonzero(ids == m) for m in (self.turn, self.says, self.end)]
        return [(self._text(ids[a + 1:b]), self._text(ids[b + 1:c])) for a, b, c in zip(*marks, strict=True)]

    def read_trained(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """The text under the loss mask."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
        return "".join(self._text(ids[a:b]) for a, b in edges.reshape(-1, 2))


def load_ranks(path: str) -> dict[bytes, int]:
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def format_conversations(turns: DataFrame, ranks: str, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its id, ``n_turns``, ``input_ids``, ``loss_mask`` and ``formatted``.

    ``input_ids`` holds the tokens, ``loss_mask`` is true for those of
    assistant texts, and ``formatted`` is the readable form. ``ranks`` is the
    path of a tiktoken rank file. Turns are ordered by number (null first),
    then role and text, so repeated numbers and rows each stay a turn. Null
    roles and texts count as empty; a null id is a conversation like any
    other. Turns are encoded where they are read; a conversation is one row,
    so its tokens meet in one task.
    """
    shared = turns.sparkSession.sparkContext.broadcast(load_ranks(ranks))

    @arrow_udf("struct<ids:array<int>,begin:int,end:int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = ChatCodec(shared.value)
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("begin", pa.int32()), ("end", pa.int32())])
        for roles, texts in batches:
            rows = [codec.encode_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
            yield pa.array([dict(zip(("ids", "begin", "end"), r, strict=True)) for r in rows], kind)

    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    shown_role, shown_text = (F.regexp_replace(c, _MARK.pattern, r"\\$0") for c in (role, text))
    shown = F.concat(F.lit(TURN), F.replace(shown_role, F.lit(SAYS), F.lit("\\" + SAYS)), F.lit(SAYS), shown_text, F.lit(END))
    encoded = turns.select(F.col(conversation_col).alias("_conversation"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), encode(role, text).alias("code"), shown.alias("shown")).alias("_turn"))
    whole = encoded.groupBy("_conversation").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))

    @arrow_udf("array<boolean>")
    def loss_mask(lengths: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        # +1 where a trained text begins and -1 where it ends: the running sum is the mask.
        out = []
        for n, begin, end in zip(lengths.to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
            at = np.cumsum([0, *n])
            steps = np.bincount(at[:-1] + begin, minlength=at[-1] + 1) - np.bincount(at[:-1] + end, minlength=at[-1] + 1)
            out.append(np.cumsum(steps)[:-1] > 0)
        return pa.array(out, pa.list_(pa.bool_()))

    def trained(edge: str):
        return F.transform("turns", lambda t: F.when(t["role"] == TRAINED_ROLE, t["code"][edge]).otherwise(0))

    return whole.select(
        F.col("_conversation").alias(conversation_col),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.flatten(F.col("turns.code.ids")).alias("input_ids"),
        loss_mask(F.transform("turns", lambda t: F.size(t["code"]["ids"])), trained("begin"), trained("end")).alias("loss_mask"),
        F.array_join("turns.shown", "").alias("formatted"))


def conversation_digests(turns: DataFrame, ranks: str | None = None) -> DataFrame:
    """Formats the conversations and reads the result back: counts and digests of all turns and of the trained text.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn; ``loss_chars`` and ``loss_sha256`` cover the text under the loss
    mask. Without ``ranks``, the rank file lies in the folder that
    TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    shared = turns.sparkSession.sparkContext.broadcast(load_ranks(ranks))
    fields = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"]

    @arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    def read_back(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = ChatCodec(shared.value)
        kind = pa.struct([(f, pa.string() if f.endswith("256") else pa.int64()) for f in fields])
        for ids, masks in batches:
            out = []
            for i, m in zip(ids, masks, strict=True):
                sequence = i.values.to_numpy()
                said = codec.read_turns(sequence)
                trained = codec.read_trained(sequence, m.values.to_numpy(zero_copy_only=False))
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
                out.append((len(said), digest, len(trained), hashlib.sha256(trained.encode()).hexdigest()))
            yield pa.array([dict(zip(fields, row, strict=True)) for row in out], kind)

    return format_conversations(turns, ranks).select(
        "conv_id", read_back("input_ids", "loss_mask").alias("read"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    ).select("conv_id", *[f"read.{f}" for f in fields], "formatted_chars")
