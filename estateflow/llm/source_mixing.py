"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place between 0 and 1, the hash of its id and
text. A source that is to give part of its words gives the documents below a
threshold. Words are summed by source and hash bucket; the bucket in which the
budget runs out is cut into finer buckets, and so on, until the threshold is
exact. Nothing is sorted, and a larger budget always keeps what a smaller one
took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estateflow.llm.inputs import read_table
from estateflow.operators.keys import number_rows
from estateflow.session import materialize

#: No source gives more than this many times its words.
MAX_REPEATS = 3
#: Each refinement cuts a bucket into 2^13; three of them resolve 39 bits of the hash.
BUCKET_BITS, REFINEMENTS = 13, 3
HASH_BITS = BUCKET_BITS * REFINEMENTS
#: Plans of up to this size, with one row for each source, are sent to all tasks.
BROADCAST_BYTES = 64 << 20


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source is to give: columns ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``
    and ``weight``. The weights share out ``share`` of all words. A source
    stops at ``max_repeats`` times its size; what it leaves is shared among
    the others by weight, until none is above its limit. Sources without a
    weight get nothing.
    """
    room = materialize(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(
        sizes["source"], "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")))
    total = (room.agg(F.sum("source_size")).first()[0] or 0) * share
    limit = F.col("source_size") * F.lit(max_repeats)
    level, full = 0.0, None
    while True:
        # A source is full if its part at this level exceeds its limit; the level only rises, so full sources stay full.
        above = F.col("weight") * F.lit(level) > limit
        row = room.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            return room.select("source", "source_size", F.when(above, limit).otherwise(F.col("weight") * F.lit(level)).cast("double").alias("target"))
        full, level = row[0], (total - (row[1] or 0)) / row[2]


def _by_source(rows: DataFrame, plan: DataFrame, small: bool) -> DataFrame:
    """Join the plan's row of its source to each row, without moving the rows if the plan is small.

    With very many sources Spark joins by source and splits the largest ones.
    """
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(plan) if small else plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words the
    source is to give, see ``source_targets``), ``copies`` and ``taken`` (words
    taken, repeats counted). A source that is to give more than it has gives
    all of it as often as it fits, and the rest by threshold, so copies within
    a source differ by one at most and reach the target up to the size of a
    document. Null is a source of its own. Documents alike in id and text are
    taken together; documents without words are taken like others.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"), place.alias("place")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    # ``low`` is the threshold so far and ``budget`` the words still to take above it.
    # A source whose budget never runs out gives everything: its threshold lies above every place.
    plan = materialize(source_targets(sizes, weights, share, max_repeats).withColumn("whole", whole).withColumns({
        "budget": F.col("target") - F.col("whole") * F.col("source_size"), "low": F.lit(1 << HASH_BITS).cast("bigint")}))
    small = (plan.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0) <= BROADCAST_BYTES
    for step in range(1, REFINEMENTS + 1):
        shift = HASH_BITS - BUCKET_BITS * step
        inside = _by_source(sized, plan.select("source", "low", "budget"), small)
        if step > 1:
            inside = inside.filter(F.shiftright("place", shift + BUCKET_BITS) == F.shiftright("low", shift + BUCKET_BITS))
        buckets = inside.groupBy("source", "budget", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        # At most 2^13 buckets of a source.
        upto = buckets.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")))
        # The budget runs out in the first bucket whose running sum is above it.
        cut = upto.filter(F.col("upto") > F.col("budget")).groupBy("source").agg(
            F.min_by(F.struct(F.shiftleft("bucket", shift).alias("low"), (F.col("upto") - F.col("words")).alias("used")), "bucket").alias("cut"))
        cut = cut.withColumnRenamed("source", "_source")
        plan = materialize(plan.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole", F.coalesce("cut.low", "low").alias("low"),
            (F.col("budget") - F.coalesce("cut.used", F.lit(0))).alias("budget")))
    # What is left of the budget lies within one document: it is taken if that comes closer to the target.
    last = _by_source(sized, plan.select("source", "low"), small).filter(
        "place = low").groupBy("source").agg(F.sum("size").alias("last")).withColumnRenamed("source", "_source")
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "whole",
        F.when((F.col("budget") > 0) & (2 * F.col("budget") >= F.col("last")), F.col("low") + 1).otherwise(F.col("low")).alias("threshold"))
    copies = F.col("whole") + (F.col("place") < F.col("threshold")).cast("bigint")
    return _by_source(sized, plan, small).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def apply_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as ``mix_sources`` takes it. Ids play no part, so null and repeated ids are fine."""
    text_col, source_col = options.pop("text_col", "text"), options.pop("source_col", "source")
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    taken = mix_sources(rows.select("row", F.col(f"doc.{source_col}").alias("source"), F.col(f"doc.{text_col}").alias("text")), weights, "row", **options)
    copies = F.expr("explode(sequence(1, copies))")
    return rows.join(taken.filter("copies > 0").select("row", "copies"), "row").select("doc", copies.alias("copy")).select("doc.*")


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, over the sources by code point, null last: columns ``source`` and ``weight``."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    return number_rows(sources, "at", [F.col("source").isNull(), "source"]).select(
        "source", (F.col("at") % cycle + 1).alias("weight"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3, repeating, takes."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cyclic_weights(docs)).drop("copies")
