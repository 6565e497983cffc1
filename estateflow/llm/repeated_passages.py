"""Removal of passages that occur more than once in a corpus.

Every string of ``window`` bytes that starts in two places is repeated. To
find them, texts are cut into contexts: runs of windows that contain the same
least fingerprint of a short string. Equal windows have the same least
fingerprint, so they meet in one group. Groups are first counted by their
numbers alone; only contexts of a group with several travel with their text.
There the windows of each new batch get a suffix array, which is merge-scanned against the arrays of earlier
batches; arrays of equal size are merged, so a group of any size keeps only
logarithmically many. A short string that is common in the corpus makes a group
too large for one task. Its windows are dealt to several groups by the least
fingerprint of a longer string inside them, so equal windows still meet and
some neighbours stay together. The spans found in a text travel in one row. Windows are ordered by a 64-bit fingerprint of all their
bytes instead of by letters, since only equality matters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from estateflow.llm.inputs import read_table, utf8

WINDOW = 200
#: Bytes of the short strings whose least fingerprint names a group.
ANCHOR = 24
#: Bytes of text whose fingerprints are held at once.
CHUNK_BYTES = 2_000_000
#: Windows that a group may have before it is divided; a task holds the distinct windows of one group.
GROUP_WINDOWS = 2_000_000
#: Length of the strings that deal out the windows of a divided group, in hundredths of a window.
LONGER = 96
#: Contexts whose windows are dealt out at once.
DEALT_CONTEXTS = 1_000

#: A window of a divided group: its fingerprint, and its place in the context.
_MARK = np.dtype([("window", "<u8"), ("offset", "<u4")])

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of strings made of two parts, from those of the parts."""
    out = left * _FACTORS[0]
    out += right
    out ^= out >> np.uint64(32)
    out *= _FACTORS[1]
    return out


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of each string of ``length`` bytes in ``data``, built from those of strings half as long."""
    power, size, whole, done = (data.astype(np.uint64) + np.uint64(1)) * _FACTORS[1], 1, None, 0
    while True:
        if length & size:
            ahead = power[done:]
            whole = power if whole is None else _joined(whole[:len(ahead)], ahead[:len(whole)])
            done += size
        if done == length:
            return whole[:max(len(data) - length + 1, 0)]
        power = _joined(power[:-size], power[size:])
        size *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class Contexts(NamedTuple):
    """Runs of windows side by side: the group, the piece of text, the place of the first window in it, and the number of windows.

    ``loops`` tells where a window may occur twice within the run, as in
    periodic text.
    """

    group: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    loops: np.ndarray
    text: list[bytes]


def contexts(pieces: list[bytes], window: int) -> Contexts:
    """The contexts of pieces of text that are at least one window long."""
    text = b"".join(pieces)
    lengths = np.array([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), lengths)
    anchor = min(ANCHOR, window)
    values = fingerprints(np.frombuffer(text, np.uint8), anchor)
    # With its place in the low bits, the least value of a window also tells where it occurs first.
    low = np.uint64((1 << len(text).bit_length()) - 1)
    first_at = (_least(values & ~low | np.arange(len(values), dtype=np.uint64), window - anchor + 1) & low).astype(np.int64)
    at = np.flatnonzero(piece[:len(first_at)] == piece[window - 1:])
    first_at, owner = first_at[at], piece[at]
    group = values[first_at]
    new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(new[1:], len(at)) - 1
    # Equal windows have their least value at the same distance, so it moves on between them.
    loops = first_at[new] != first_at[last]
    begin, end = at[new], at[last] + window
    begins = np.cumsum(lengths) - lengths
    return Contexts(group[new], owner[new], begin - begins[owner[new]], last - new + 1, loops,
                    [text[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)])


def chunked_contexts(texts: Iterable[tuple[bytes, bytes]], window: int) -> Iterator[tuple[Contexts, list[bytes], np.ndarray]]:
    """The contexts of (id, text) pairs, with the id of the text of each and its place there.

    A text is cut at the same places whatever comes before it.
    """
    pieces, owners, size = [], [], 0

    def found() -> tuple[Contexts, list[bytes], np.ndarray]:
        c = contexts(pieces, window)
        return c, [owners[k][0] for k in c.piece], c.place + np.array([at for _, at in owners])[c.piece]

    for text_id, text in texts:
        for at in range(0, len(text) - window + 1, CHUNK_BYTES):
            pieces.append(text[at:at + CHUNK_BYTES + window - 1])
            owners.append((text_id, at))
            size += len(pieces[-1])
            if size >= CHUNK_BYTES:
                yield found()
                pieces, owners, size = [], [], 0
    if pieces:
        yield found()


def window_places(count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of some contexts the number of its context, its place there, and its place in their joined text."""
    row = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begins = np.cumsum(count + window - 1) - count - window + 1
    return row, offset, begins[row] + offset


def deal_windows(group: np.ndarray, parts: np.ndarray, texts: list[bytes], count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The windows of contexts whose groups are divided into ``parts``: the new group, the number of the context, the number of windows, and their marks."""
    row, offset, at = window_places(count, window)
    text, longer = np.frombuffer(b"".join(texts), np.uint8), window * LONGER // 100
    value, inner = fingerprints(text, window)[at], _least(fingerprints(text, longer), window - longer + 1)[at]
    part = (inner >> np.uint64(16)) % parts.astype(np.uint64)[row]
    order = np.lexsort((part, row))
    row, part = row[order], part[order]
    marks = np.empty(len(order), _MARK)
    marks["window"], marks["offset"] = value[order], offset[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])]))
    end = np.append(new[1:], len(order))
    return _joined(group[row[new]], part[new]), row[new], end - new, [marks[a:b].tobytes() for a, b in zip(new.tolist(), end.tolist(), strict=True)]


class SuffixLevels:
    """The windows of one group met so far, each once, in sorted arrays whose sizes at least double."""

    def __init__(self):
        self.levels: list[pd.DataFrame] = []

    def scan(self, windows: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
        """Which of the sorted ``windows`` were met before, and the earlier places that hadn't been known to repeat."""
        met, places = np.zeros(len(windows), bool), []
        for level in self.levels:
            values = level["window"].to_numpy()
            at = np.minimum(np.searchsorted(values, windows), len(values) - 1)
            equal = values[at] == windows
            met |= equal
            known = level["repeats"].to_numpy(copy=True)
            fresh = at[equal][~known[at[equal]]]
            places.append(level.iloc[fresh])
            known[fresh] = True
            level["repeats"] = known
        return met, pd.concat(places) if places else pd.DataFrame()

    def add(self, level: pd.DataFrame) -> None:
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            level = pd.concat([self.levels.pop(), level]).sort_values("window", kind="stable")
        self.levels.append(level.reset_index(drop=True))


def repeated_spans(windows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of neighbouring windows (``text_id``, ``place``) as spans of bytes."""
    windows = windows.sort_values(["text_id", "place"])
    place = windows["place"].to_numpy()
    text = windows["text_id"].to_numpy()
    new = np.concatenate([[True], (place[1:] > place[:-1] + 1) | (text[1:] != text[:-1])])[:len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    return pd.DataFrame({"text_id": text[first], "begin": place[first], "end": place[last] + window})


def shared_contexts(texts: DataFrame, window: int = WINDOW, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """The contexts of ``texts`` (``text_id``, ``text``) that have to meet others of their ``group``.

    ``context`` is the text or, where the group is ``divided``, the marks of
    its windows. It is null where the whole context is known to repeat.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dict(zip(batch["text_id"].to_pylist(), utf8(batch["text"]), strict=True))
            for found, ids, place in chunked_contexts(rows.items(), window):
                yield pa.RecordBatch.from_arrays([pa.array(found.group.view(np.int64)), pa.array(ids, pa.binary()), pa.array(place), pa.array(found.windows), pa.array(found.loops)],
                                                 ["group", "text_id", "place", "windows", "loops"])

    # Copies of a text have the same contexts at the same places, so they alone make no group.
    order = Window.partitionBy("group").orderBy("text_id", "place")
    here = F.struct("text_id", "place")
    outlined = texts.mapInArrow(outline, "group bigint, text_id binary, place bigint, windows bigint, loops boolean")
    size = F.sum("windows").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = outlined.withColumns({"before": F.lag(here).over(order), "after": F.lead(here).over(order), "parts": F.ceil(size / group_windows)}).filter(
        F.col("loops") | (F.col("before") != here) | (F.col("after") != here))
    wanted = met.groupBy("text_id").agg(F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("parts") > 1, F.struct("place", "parts"))).alias("divided"))

    names = ["group", "text_id", "place", "windows", "loops", "divided", "context"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows, places, divided = [], {}, {}
            # Copies of a text follow each other; one of them is enough.
            for text_id, text, at, parts in zip(batch["text_id"].to_pylist(), batch["packed"].to_pylist(), batch["places"], batch["divided"], strict=True):
                if text_id != last:
                    rows.append((text_id, zstandard.decompress(text)))
                    places[text_id] = set(at.as_py())
                    divided[text_id] = {d["place"]: d["parts"] for d in parts.as_py()}
                last = text_id
            for found, ids, place in chunked_contexts(rows, window):
                chosen = np.flatnonzero([at in places[i] for i, at in zip(ids, place.tolist(), strict=True)])
                # Contexts that occur twice here repeat as a whole; one of them goes on to meet those of other tasks.
                text = pd.Series([found.text[k] for k in chosen], dtype=object)
                parts = np.array([divided[ids[k]].get(int(place[k]), 1) for k in chosen], np.int64)
                going, repeated = ~text.duplicated().to_numpy(bool), text.duplicated(keep=False).to_numpy(bool)
                for k, known in ((chosen[going & (parts == 1)], False), (chosen[repeated], True)):
                    if len(k):
                        yield pa.RecordBatch.from_arrays([
                            pa.array(found.group[k].view(np.int64)), pa.array([ids[i] for i in k], pa.binary()), pa.array(place[k]),
                            pa.array(found.windows[k]), pa.array(found.loops[k]),
                            pa.array(np.zeros(len(k), bool)), pa.nulls(len(k), pa.binary()) if known else pa.array([found.text[i] for i in k], pa.binary())], names)
                large, parts = chosen[going & (parts > 1)], parts[going & (parts > 1)]
                for at in range(0, len(large), DEALT_CONTEXTS):
                    k = large[at:at + DEALT_CONTEXTS]
                    group, row, count, marks = deal_windows(found.group[k], parts[at:at + DEALT_CONTEXTS], [found.text[i] for i in k], found.windows[k], window)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(group.view(np.int64)), pa.array([ids[i] for i in k[row]], pa.binary()), pa.array(place[k[row]]),
                        pa.array(count), pa.array(found.loops[k[row]]), pa.array(np.ones(len(row), bool)), pa.array(marks, pa.binary())], names)

    return texts.select("text_id", _packed("text").alias("packed")).join(wanted, "text_id").mapInArrow(
        cut, "group bigint, text_id binary, place bigint, windows bigint, loops boolean, divided boolean, context binary")


def find_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Spans of bytes covered by strings that start in several places: ``text_id`` (MD5 of the text) and ``spans``, a list of ``begin`` and ``end``.

    A text may have several rows, and its spans may overlap. Texts that occur
    several times have one id.
    """
    texts = docs.filter(F.octet_length(text_col) >= window).select(F.unhex(F.md5(text_col)).alias("text_id"), F.col(text_col).alias("text"))
    copied = texts.groupBy("text_id").agg(F.count("*").alias("n"), F.first(F.octet_length("text")).alias("size")).filter("n > 1").select(
        "text_id", F.array(F.struct(F.lit(0).cast("bigint").alias("begin"), F.col("size").cast("bigint").alias("end"))).alias("spans"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, going_on = SuffixLevels(), None
        for batch in batches:
            rows = batch.to_pandas()
            known = rows[rows["context"].isna()]
            known = pd.DataFrame({"text_id": known["text_id"], "begin": known["place"], "end": known["place"] + known["windows"] + window - 1})
            rows = rows[rows["context"].notna()]
            if not len(rows):
                yield _spans(known)
                continue
            group = rows["group"].to_numpy()
            if group[0] != going_on:
                levels = SuffixLevels()
            last = group[-1]
            # A group of one context holds no repeat, unless it loops, goes on from the last batch or may go on in the next.
            crowded = rows[rows["group"].duplicated(keep=False) | rows["loops"] | (group == going_on) | (group == last)]
            found = _windows(crowded)
            value = found["window"].to_numpy()
            same = value[1:] == value[:-1]
            first = np.concatenate([[True], ~same])
            run = np.cumsum(first) - 1
            met, earlier = levels.scan(value[first])
            repeats = (met | (np.bincount(run) > 1))[run]
            yield _spans(pd.concat([known, repeated_spans(pd.concat([found[repeats], earlier]), window)]))
            if last != going_on:
                levels = SuffixLevels()
            fresh = first & ~met[run] & (found["group"].to_numpy() == last)
            if fresh.any():
                levels.add(found[fresh].assign(repeats=repeats[fresh]))
            going_on = last

    def _windows(rows: pd.DataFrame) -> pd.DataFrame:
        """Every window of the contexts, sorted by fingerprint."""
        divided, count = rows["divided"].to_numpy(bool), rows["windows"].to_numpy()
        row, offset, at = window_places(count[~divided], window)
        value = fingerprints(np.frombuffer(b"".join(rows["context"][~divided]), np.uint8), window)[at]
        marks = np.frombuffer(b"".join(rows["context"][divided]), _MARK)
        row = np.concatenate([np.flatnonzero(~divided)[row], np.repeat(np.flatnonzero(divided), count[divided])])
        value, offset = np.concatenate([value, marks["window"]]), np.concatenate([offset, marks["offset"].astype(np.int64)])
        order = np.argsort(value, kind="stable")
        row = row[order]
        return pd.DataFrame({"window": value[order], "group": rows["group"].to_numpy()[row], "text_id": rows["text_id"].to_numpy()[row],
                             "place": rows["place"].to_numpy()[row] + offset[order]})

    def _spans(spans: pd.DataFrame) -> pa.RecordBatch:
        """One row for each text."""
        spans = spans.sort_values("text_id", kind="stable")
        text_id = spans["text_id"].to_numpy()
        first = np.flatnonzero(np.append(True, text_id[1:] != text_id[:-1])[:len(text_id)])
        pairs = pa.StructArray.from_arrays([pa.array(spans["begin"], pa.int64()), pa.array(spans["end"], pa.int64())], ["begin", "end"])
        return pa.RecordBatch.from_arrays([pa.array(text_id[first], pa.binary()), pa.ListArray.from_arrays(pa.array(np.append(first, len(spans)), pa.int32()), pairs)],
                                          ["text_id", "spans"])

    return shared_contexts(texts, window, group_windows).repartition("group").sortWithinPartitions("group").mapInArrow(match, "text_id binary, spans array<struct<begin:bigint,end:bigint>>").unionByName(copied)


def _packed(text_col: str) -> Column:
    """Compressed texts, for the way through a shuffle."""

    @arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array([compressor.compress(t) for t in utf8(texts)], pa.binary())

    return pack(text_col)


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """``docs`` with three columns in place of the text: ``n_bytes``, ``repeats`` (spans of repeated bytes) and ``kept`` (the remaining bytes).

    A byte is removed if some string of ``window`` bytes covers it that also
    starts anywhere else, in the same text or another; overlaps count, and
    all strings are judged on the input. ``repeats`` lists begin and end of
    each maximal run, in order. Matches never cross texts. Null and empty
    texts keep nothing, and texts shorter than ``window`` stay whole. What is
    kept may begin or end inside a character, so it is binary.

    Repeated rows count as repeats of each other. Two different strings are
    taken for equal with a chance of about 2^-64 for each pair in a group.
    A group of more than ``group_windows`` strings is divided among tasks.
    """
    spans = find_repeats(docs, text_col, window, group_windows).groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("_spans"))

    @arrow_udf("struct<repeats:array<struct<begin:bigint,end:bigint>>,kept:binary>")
    def cut(packed: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(map(zstandard.decompress, packed.to_pylist()), found.to_pylist(), strict=True):
            runs: list[dict[str, int]] = []
            for span in sorted(spans or [], key=lambda s: s["begin"]):
                if runs and span["begin"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(dict(span))
            edges = [0, *[e for r in runs for e in (r["begin"], r["end"])], len(text)]
            out.append({"repeats": runs, "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("repeats", pa.list_(span)), ("kept", pa.binary())]))

    # The text travels packed and comes back from there, so that it is shuffled once and small.
    named = docs.withColumns({"_text_id": F.unhex(F.md5(text_col)), "_packed": _packed(text_col),
                              "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")}).drop(text_col)
    joined = named.join(spans.withColumnRenamed("text_id", "_text_id"), "_text_id", "left").withColumn("_cut", cut("_packed", "_spans"))
    return joined.withColumns({"repeats": F.col("_cut.repeats"), "kept": F.col("_cut.kept")}).drop("_text_id", "_packed", "_spans", "_cut")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("repeats").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
