"""Ranks documents for each item of a benchmark by the words they share.

There is no index of the documents. All terms of the items form one
Aho-Corasick automaton, each guarded by a space on both sides so that it only
matches whole words. Tasks run it over the texts, which gives the frequency of
every item term in one pass whatever their number. A first pass gathers how
many documents hold each term, a second scores the documents and keeps the best
of each task for each item. Items are read in blocks of bounded size, and each
block is searched for by itself.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estateflow.llm.decontamination import words
from estateflow.llm.inputs import read_table, utf8
from estateflow.session import materialize

BEST = 10
#: Part of the length norm that follows the length of a document, in hundredths.
LENGTH_SHARE = 75
#: Terms and items of a block at most; an item with more terms makes a block of its own.
BLOCK_TERMS, BLOCK_ITEMS = 50_000, 10_000
#: Scores held at once.
CHUNK_SCORES = 2_000_000


class ItemBlock(NamedTuple):
    """Items with the automaton of their terms.

    Term ``t`` belongs to the items ``items[starts[t]:starts[t + 1]]``, in
    each as often as ``repeats`` says.
    """

    item_ids: list
    automaton: ahocorasick.Automaton
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[object, Counter]]) -> ItemBlock:
        numbers: dict[bytes, int] = {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, terms in items:
            for term in terms:
                if term not in numbers:
                    automaton.add_word(f" {term.decode()} ", numbers.setdefault(term, len(numbers)))
        automaton.make_automaton()
        held = np.array([(numbers[term], k, n) for k, (_, terms) in enumerate(items) for term, n in terms.items()], np.int64)
        held = held[np.argsort(held[:, 0], kind="stable")]
        return cls([i for i, _ in items], automaton, np.searchsorted(held[:, 0], np.arange(len(numbers) + 1)), held[:, 1], held[:, 2])

    def frequencies(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """The number of terms in a text, and the item terms among them with how often each occurs."""
        terms = words(text)
        found = Counter(map(itemgetter(1), self.automaton.iter(f" {b' '.join(terms).decode()} ")))
        return len(terms), np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[ItemBlock]:
    """The items that have terms, in blocks."""
    items, size = [], 0
    for item_id, text in benchmark.select(id_col, text_col).distinct().toLocalIterator():
        terms = Counter(words((text or "").encode()))
        if items and (size + len(terms) > BLOCK_TERMS or len(items) == BLOCK_ITEMS):
            yield ItemBlock.build(items)
            items, size = [], 0
        if terms:
            items.append((item_id, terms))
            size += len(terms)
    if items:
        yield ItemBlock.build(items)


class Weights(NamedTuple):
    """The weight of each term, and the documents and terms of the corpus."""

    terms: np.ndarray
    documents: int
    length: int


def corpus_weights(docs: DataFrame, text_col: str, block: Broadcast) -> Weights:
    """One pass over the texts: rare terms weigh more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two numbers are the documents with any term, and their terms.
        total = np.zeros(len(block.value.starts) + 1, np.int64)
        for batch in batches:
            for text in utf8(batch["text"]):
                n, found, _ = block.value.frequencies(text)
                total[found] += 1
                total[-2:] += (n > 0, n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "total"])

    total = np.zeros(len(block.value.starts) + 1, np.int64)
    # One number for each term of the block.
    for at, value in docs.select(F.col(text_col).alias("text")).mapInArrow(count, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect():
        total[at] = value
    documents, length = int(total[-2]), int(total[-1])
    return Weights(np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in total[:-2].tolist()], np.int64), documents, length)


def document_scores(texts: list[bytes], block: ItemBlock, weights: Weights) -> np.ndarray:
    """The score of each text for each item."""
    scores = np.zeros((len(texts), len(block.item_ids)), np.int64)
    for k, text in enumerate(texts):
        n, term, tf = block.frequencies(text)
        if len(term):
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n * weights.documents // weights.length
            gain = weights.terms[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
            first, size = block.starts[term], block.starts[term + 1] - block.starts[term]
            held = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            np.add.at(scores[k], block.items[held], np.repeat(gain, size) * block.repeats[held])
    return scores


def best_documents(docs: DataFrame, id_col: str, text_col: str, block: Broadcast, best: int) -> DataFrame:
    """The ``best`` documents for each item of a block, as ``item`` (its place in the block), ``rank``, ``score`` and ``id``."""
    weights = corpus_weights(docs, text_col, block)
    order = [("item", "ascending"), ("score", "descending"), ("id", "ascending")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of one task."""
        held, least = [], np.ones(len(block.value.item_ids), np.int64)
        step = max(1, CHUNK_SCORES // len(least))
        for part in (batch.slice(at, step) for batch in batches for at in range(0, batch.num_rows, step)):
            scores = document_scores(utf8(part["text"]), block.value, weights)
            document, item = np.nonzero(scores >= least)
            if not len(document):
                continue
            found = pa.Table.from_arrays([pa.array(item), pa.array(scores[document, item]), part["id"].take(pa.array(document))], ["item", "score", "id"])
            found = pa.concat_tables([*held, found]).sort_by(order)
            item = found["item"].to_numpy()
            place = np.arange(len(item)) - np.searchsorted(item, item)
            # A document that scores less than the last of a full list can't enter it.
            last = np.flatnonzero(place == best - 1)
            least[item[last]] = found["score"].to_numpy()[last]
            held = [found.filter(pa.array(place < best))]
        for found in held:
            yield from found.combine_chunks().to_batches()

    found = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"item bigint, score bigint, id {dict(docs.dtypes)[id_col]}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best)


def rank_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters, with A-Z lower-cased. The score adds, for each term of the
    item, repeats included, a weight that falls with the documents that hold
    the term, times a share that grows with its frequency in the document and
    falls with the document's length. All of it is whole numbers, so reruns
    agree. Equal scores are ranked by ascending id; only scores above 0 count.

    Null and empty texts have no terms. Items without terms find nothing, equal
    items count once, and different texts under one id are ranked apart.
    Repeated documents each take a rank. Documents without an id count in the
    weights, but aren't returned.
    """
    spark, item_type = docs.sparkSession, dict(benchmark.dtypes)[item_id_col]
    results = []
    for items in item_blocks(benchmark, item_id_col, item_text_col):
        block = spark.sparkContext.broadcast(items)
        # At most ``best`` rows for each item; written here, the block can go before the next one comes.
        names = spark.createDataFrame(list(enumerate(items.item_ids)), f"item bigint, item_id {item_type}")
        found = best_documents(docs, id_col, text_col, block, best).join(F.broadcast(names), "item")
        results.append(materialize(found.select("item_id", "rank", "id", "score")))
        block.destroy()
    if not results:
        results = [spark.createDataFrame([], f"item_id {item_type}, rank int, id {dict(docs.dtypes)[id_col]}, score bigint")]
    return reduce(DataFrame.unionByName, results).select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
