"""Token counts of whole texts without encoding them.

Most words are one token of the vocabulary. Which vocabulary strings encode
alone as a single token is proved once, before the texts are read; such words
then count one each, and only the rest go through the tokenizer's merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from estateflow.llm.inputs import read_table

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Pieces of text whose counts a task remembers, and the longest that it remembers.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64

# str.split() also splits at these, which Unicode doesn't count as white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Byte-level vocabularies write bytes that aren't printable in Latin-1 as the characters from 256 on, in order.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}


def encoded_length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that, as a text of their own, are split into one piece and encode as one token."""
    strings = (s.removesuffix("</w>") for s in tokenizer.get_vocab(with_added_tokens=False))
    plain = [s for s in strings if s.isascii() and s.isalpha() and s.islower()]
    encoded = tokenizer.encode_batch(plain, add_special_tokens=False)
    return frozenset(s for s, e in zip(plain, encoded, strict=True) if len(e.ids) == 1)


class PieceCosts(dict):
    """Tokens of each piece of text between white space, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        super().__init__()
        self.tokenizer, self.whole = tokenizer, whole

    def word(self, word: str) -> int | None:
        """Tokens of one run of Latin letters; None for anything else."""
        if not word.isalpha():
            return None
        if (small := word.lower()) in self.whole:
            return 1
        try:
            small.encode("latin-1")
        except UnicodeEncodeError:
            return None
        return len(self.tokenizer.model.tokenize(small.encode().decode("latin-1").translate(_BYTE_LETTERS)))

    def __missing__(self, piece: str) -> int:
        # A comma or full stop after a word is a piece of its own to the tokenizer.
        ended = piece[-1] in ",." and len(piece) > 1
        n = self.word(piece[:-1] if ended else piece)
        if n is None:
            n = encoded_length(self.tokenizer, piece)
        elif ended:
            n += self[piece[-1]]
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts the tokens of texts. White space separates the pieces, so a text costs what its pieces cost."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.costs = tokenizer, PieceCosts(tokenizer, whole)
        if encoded_length(tokenizer, " a \n b\u3000a ") != 2 * encoded_length(tokenizer, "a") + encoded_length(tokenizer, "b"):
            raise ValueError("this tokenizer encodes white space; texts can't be counted by their pieces")

    def count(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return encoded_length(self.tokenizer, text)
        return sum(map(self.costs.__getitem__, text.split()))


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each text.

    ``vocabulary`` is the path of a tokenizer file of the ``tokenizers``
    library whose splitter drops white space; others raise a ValueError. Counts equal those of the
    library for the whole text, without begin, end or padding tokens; special
    strings inside a text count as it treats them. A null text counts as
    empty. Repeated rows each keep their row; columns of the added names are
    replaced.
    """
    spec = Path(vocabulary).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(spec)
    counter = TokenCounter(tokenizer, whole_tokens(tokenizer))
    shared = docs.sparkSession.sparkContext.broadcast((spec, counter.costs.whole))

    @arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        definition, whole = shared.value
        counter = TokenCounter(Tokenizer.from_str(definition), whole)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint"),
        "n_tokens": tokens(text_col),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary lies in the folder that TOKENIZER_DIR names, unless given."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
