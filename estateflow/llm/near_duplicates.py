"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with a hierarchical index in
Gray order. To spread the index over tasks, the 64 bits are cut into two
blocks more than bits may differ: close fingerprints then agree in at least
two blocks, so each pair of blocks makes one set of groups with equal bits,
and every close pair meets in some group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.components import connected_components
from estateflow.llm.gray_index import link_close
from estateflow.llm.inputs import read_table, utf8
from estateflow.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one group that one task indexes together; larger groups are cut and their parts meet pairwise.
GROUP_SIZE = 100_000
#: Shingles whose bits are counted at once.
CHUNK_SHINGLES = 100_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is set if more than half of the shingles' XXH64 values have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle_words - 1:] or ends[-1:]
    first = [0, *ends][:len(last)]
    count = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK_SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in
                           zip(first[at:at + CHUNK_SHINGLES], last[at:at + CHUNK_SHINGLES], strict=True)], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(last), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str, name: str, shingle_words: int) -> DataFrame:
    """``docs`` with the SimHash of each text as a signed 64-bit number."""

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in utf8(texts)], np.uint64).view(np.int64))

    return docs.withColumn(name, simhash(text_col))


def _block_masks(blocks: int) -> list[int]:
    """For each two of ``blocks`` nearly equal blocks of the 64 bits, the mask of both as a signed number."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(single, 2))]


def close_links(prints: DataFrame, max_bits: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``u``, ``v`` that connect all of the distinct numbers in column ``print`` which differ in at most ``max_bits`` bits."""
    masks = _block_masks(max_bits + 2)
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "shared"))
    # A group of c parts has a cell for every two parts: a part meets itself and each other part in one cell.
    parts = keyed.groupBy("mask", "shared").count().filter(F.col("count") > group_size).select(
        "mask", "shared", F.ceil(F.col("count") / group_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other)))
    celled = keyed.join(parts, ["mask", "shared"], "left").select("mask", "shared", F.explode(cells).alias("cell"), "print")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        rows = 0
        for batch in batches:
            kept.append(np.stack([batch[c].to_numpy().astype(np.int64) for c in ("mask", "shared", "cell", "print")]))
            rows += batch.num_rows
            if rows >= group_size:
                table = np.concatenate(kept, axis=1)
                same = (table[:3] == table[:3, -1:]).all(axis=0)  # the last group may go on in the next batch
                yield _links(table[:, ~same])
                kept, rows = [table[:, same]], 0
        if kept:
            yield _links(np.concatenate(kept, axis=1))

    def _links(table: np.ndarray) -> pa.RecordBatch:
        new = (table[:3, 1:] != table[:3, :-1]).any(axis=0)
        group = np.concatenate([[0], np.cumsum(new)])[:table.shape[1]]
        crowded = np.bincount(group, minlength=1)[group] > 1
        a, b = link_close(table[3, crowded].view(np.uint64), group[crowded], max_bits) if crowded.any() else (np.empty(0, np.uint64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["u", "v"])

    groups = celled.repartition("mask", "shared", "cell").sortWithinPartitions("mask", "shared", "cell")
    return groups.mapInArrow(index, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of near duplicates of every document.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits, the document's own included. Letters A-Z
    count as lower case; shingles are ``shingle_words`` words split at ASCII
    white space; a shorter text is one shingle. Null and empty texts have
    the fingerprint zero, which links like any other.

    Repeated rows each get a row. Null ids are never the smallest; a group
    with no other id has a null ``component_id``.
    """
    prints = materialize(with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_text",
                                          "print", shingle_words).select("id", "print"))
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("first_id")))
    found = connected_components(close_links(distinct.select("print"), max_bits))
    rooted = distinct.join(found.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``; the first in the table stays.

    Ids play no part, so null and repeated ids are fine.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates(rows.select("row", F.col(f"doc.{text_col}").alias("text")), "row", "text", shingle_words, max_bits)
    return rows.join(groups.filter("row = component_id").select("row"), "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
