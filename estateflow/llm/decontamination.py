"""Benchmark decontamination with suffix arrays over the training text.

Tasks build a suffix array over the words of each shard of documents and
look up every suffix of every benchmark item in it by binary search. Suffixes
that share at least a window of words give the verbatim matches and their
places; documents with such matches can then be removed.

The benchmark is read in blocks of bounded size, which are broadcast; the
documents are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table, utf8

WINDOW = 10
#: Words of benchmark text in one broadcast block, and of documents in one suffix array.
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000
#: Matches held in memory at once.
CHUNK_MATCHES = 4_000_000

MATCH_FIELDS = ("n_words", "n_hit", "n_items", "items_sha256", "longest_match", "longest_match_at")
MATCH_TYPE = ("struct<n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
              "longest_match:bigint,longest_match_at:bigint>")

# Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits, lower-cased, and of all non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class ItemBlock:
    """Benchmark items as word numbers. ``starts`` are the suffixes to look up, each with the words that must match."""

    vocabulary: dict[bytes, int]
    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def build(cls, items: list[tuple[object, list[bytes]]], window: int) -> ItemBlock:
        vocabulary: dict[bytes, int] = {}
        tokens, starts, lengths, owners, at = [0], [], [], [], 1
        for k, (_, item) in enumerate(items):
            tokens += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in item] + [0]
            n = max(1, len(item) - window + 1)
            starts.append(np.arange(at, at + n))
            lengths.append(np.full(n, min(window, len(item))))
            owners.append(np.full(n, k))
            at += len(item) + 1
        return cls(vocabulary, np.array(tokens, np.int64), np.concatenate(starts), np.concatenate(lengths),
                   np.concatenate(owners), [None if i is None else str(i) for i, _ in items])


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks of about ``block_words`` words; items without words are left out."""
    items, size = [], 0
    for item_id, text in benchmark.select(id_col, text_col).toLocalIterator():
        if item := words((text or "").encode()):
            items.append((item_id, item))
            size += len(item)
        if size >= block_words:
            yield ItemBlock.build(items, window)
            items, size = [], 0
    if items:
        yield ItemBlock.build(items, window)


def _packed(tokens: np.ndarray, starts: np.ndarray, depth: int, bits: int) -> list[np.ndarray]:
    """The first ``depth`` words of each suffix as sort keys, several words to a key."""
    per = 62 // bits
    keys = []
    for first in range(0, depth, per):
        key = np.zeros(len(starts), np.int64)
        for k in range(first, min(first + per, depth)):
            key = key << bits | tokens[starts + k]
        keys.append(key)
    return keys


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], right: bool) -> np.ndarray:
    """For each wanted suffix the first place in the sorted keys that isn't below it (or is above it, if ``right``)."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
    while (low < high).any():
        middle = (low + high) // 2
        at = np.minimum(middle, len(keys[0]) - 1)
        below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted, strict=True):
            below |= equal & (key[at] < want)
            equal &= key[at] == want
        up = (below | equal if right else below) & (low < high)
        low, high = np.where(up, middle + 1, low), np.where(up, high, np.minimum(high, middle))
    return low


def _matches(block: ItemBlock, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every (item suffix, place in ``tokens``) at which the suffix's window occurs, in chunks.

    ``tokens`` holds word numbers of the block's vocabulary, 0 for other
    words and between documents. Only places followed by enough known words
    can match, so only they enter the suffix array.
    """
    depth, bits = int(block.lengths.max()), len(block.vocabulary).bit_length()
    padded = np.concatenate([tokens, np.zeros(depth, np.int64)])
    unknown = np.flatnonzero(padded == 0)
    places = np.flatnonzero(tokens)
    places = places[unknown[np.searchsorted(unknown, places)] - places >= block.lengths.min()]
    if not len(places):
        return
    keys = _packed(padded, places, depth, bits)
    order = np.lexsort(keys[::-1])
    suffixes, keys = places[order], [k[order] for k in keys]
    item_tokens = np.concatenate([block.tokens, np.zeros(depth, np.int64)])
    # A shorter window stands for all suffixes that begin with it: from its words and zeros to its words and ones.
    inside = np.arange(depth) < block.lengths[:, None]
    text = item_tokens[block.starts[:, None] + np.arange(depth)]
    rows = np.arange(len(text)) * depth
    first = _search(keys, _packed(np.where(inside, text, 0).ravel(), rows, depth, bits), right=False)
    last = _search(keys, _packed(np.where(inside, text, (1 << bits) - 1).ravel(), rows, depth, bits), right=True)
    found = np.flatnonzero(last > first)
    counts = (last - first)[found]
    for part in np.split(found, np.flatnonzero(np.diff(np.cumsum(counts) // CHUNK_MATCHES)) + 1):
        n = (last - first)[part]
        offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(part, n), suffixes[np.repeat(first[part], n) + offsets]


def _extended(block: ItemBlock, suffix: np.ndarray, tokens: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches that can't be continued to the left, each with all words it runs on for to the right: places, lengths."""
    begin = block.starts[suffix]
    before = np.where(place > 0, tokens[place - 1], 0)
    open_left = (before == 0) | (before != block.tokens[begin - 1])
    begin, place, length = begin[open_left], place[open_left], block.lengths[suffix[open_left]].copy()
    active = np.arange(len(place))
    while len(active):
        to = place[active] + length[active]
        inside = to < len(tokens)
        word = tokens[np.where(inside, to, 0)]
        active = active[inside & (word != 0) & (word == block.tokens[begin[active] + length[active]])]
        length[active] += 1
    return place, length


def match_shard(texts: list[list[bytes]], blocks: list[ItemBlock]) -> list[tuple]:
    """The ``MATCH_FIELDS`` of each document of one shard, given as lists of words."""
    n_words = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(n_words + 1) - n_words - 1
    total = int((n_words + 1).sum())
    edges = np.zeros(total + 1, np.int64)
    found: dict[int, set[str]] = {}
    longest, longest_at = np.zeros(len(texts), np.int64), np.full(len(texts), -1)
    for block in blocks:
        tokens = np.zeros(total, np.int64)
        for begin, text in zip(begins, texts, strict=True):
            tokens[begin:begin + len(text)] = np.fromiter(map(block.vocabulary.get, text, repeat(0)), np.int64, len(text))
        for suffix, place in _matches(block, tokens):
            edges += np.bincount(place, minlength=total + 1)
            edges -= np.bincount(place + block.lengths[suffix], minlength=total + 1)
            document = np.searchsorted(begins, place, "right") - 1
            for pair in np.unique(document * len(block.item_ids) + block.items[suffix]):
                found.setdefault(int(pair) // len(block.item_ids), set()).add(block.item_ids[pair % len(block.item_ids)])
            at, length = _extended(block, suffix, tokens, place)
            order = np.lexsort((-at, length))
            document = (np.searchsorted(begins, at, "right") - 1)[order]
            best, where = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            best[document], where[document] = length[order], (at - begins[np.searchsorted(begins, at, "right") - 1])[order]
            better = best > longest
            longest[better], longest_at[better] = best[better], where[better]
    hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    n_hit = hit[begins + n_words] - hit[begins]
    ids = [sorted(found.get(k, set()) - {None}) for k in range(len(texts))]
    return [(int(n), int(h), len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), int(m), int(a) if m else None)
            for n, h, i, m, a in zip(n_words, n_hit, ids, longest, longest_at, strict=True)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with what each text shares with the benchmark.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window. Added columns: ``n_words``; ``n_hit``, the words
    inside any occurrence of a window; ``n_items``, the items with such
    windows; ``items_sha256``, the SHA-256 of their ids, sorted as strings
    and joined with commas; ``longest_match`` and ``longest_match_at``, the
    words of the longest verbatim match and the word it starts at (the first
    of equals); ``contaminated``.

    Null and empty texts have no words. Items without words match nothing;
    items without an id mark words but aren't counted or listed; repeated
    ids count once. Repeated documents each keep their row. Columns of the
    added names are replaced.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b) for b in item_blocks(benchmark, item_id_col, item_text_col, window, block_words)]

    @arrow_udf(MATCH_TYPE)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(f, pa.string() if f == "items_sha256" else pa.int64()) for f in MATCH_FIELDS])
        for batch in batches:
            out, shard, size = [], [], 0
            for text in map(words, utf8(batch)):
                shard.append(text)
                size += len(text)
                if size >= SHARD_WORDS:
                    out += match_shard(shard, [b.value for b in blocks])
                    shard, size = [], 0
            if shard:
                out += match_shard(shard, [b.value for b in blocks])
            yield pa.array([dict(zip(MATCH_FIELDS, row, strict=True)) for row in out], kind)

    found = docs.withColumn("_match", match(text_col)).withColumns({f: F.col(f"_match.{f}") for f in MATCH_FIELDS})
    return found.withColumn("contaminated", F.col("n_hit") > 0).drop("_match")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns. Options: see ``benchmark_matches``."""
    text_col = options.pop("text_col", "text")
    found = benchmark_matches(docs.select(F.struct("*").alias("_doc")), benchmark, text_col=f"_doc.{text_col}", **options)
    return found.filter(~F.col("contaminated")).select("_doc.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, folder, "benchmark")).drop("text")
