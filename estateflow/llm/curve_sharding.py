"""Sharding along a Hilbert curve.

Documents are placed on a grid of several metadata dimensions and sorted by
the Hilbert curve through it, which keeps cells close in every dimension
close in the order. The order is cut into runs of equal length, one for each
shard, so a filter on any of the dimensions can skip most files.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from estateflow.llm.inputs import read_table
from estateflow.operators.keys import number_rows
from estateflow.session import materialize

SHARDS = 24
#: Each dimension is cut into 2^4 ranges.
GRID_BITS = 4
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve that fills 2^``bits`` cells in each dimension."""
    x, n = list(cell), len(cell)
    for level in range(bits - 1, -1, -1):
        # Undo the turns and mirrorings that the curve makes in the cubes below this level.
        low = (1 << level) - 1
        for k in range(n):
            if x[k] >> level & 1:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[k]) & low
                x[0] ^= swap
                x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turned = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            turned ^= (1 << level) - 1
    return int("".join(str((v ^ turned) >> level & 1) for level in range(bits - 1, -1, -1) for v in x), 2)


def text_cuts(docs: DataFrame, text: Column, cells: int) -> list[str]:
    """Texts that cut the rows, in code-point order, into ``cells`` ranges of about as many rows."""
    counts = docs.groupBy(text.alias("value")).agg(F.count("*").alias("n"))
    parts = materialize(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    total, before = 0, {}
    for part, n in sorted(parts.groupBy("part").agg(F.sum("n")).collect()):
        before[part] = total
        total += n
    if not total:
        return []
    offset = F.create_map(*[F.lit(v) for pair in before.items() for v in pair])[F.col("part")]
    running = parts.withColumn("upto", offset + F.sum("n").over(Window.partitionBy("part").orderBy("value")))
    return list(running.agg(*[F.min(F.when(F.col("upto") * cells >= k * total, F.col("value"))).alias(f"_{k}") for k in range(1, cells)]).first())


def curve_position(docs: DataFrame, dimensions: list[Column], bits: int = GRID_BITS) -> Column:
    """The place of each row on the Hilbert curve over ``dimensions`` of numbers or texts, each cut into ranges of about as many rows.

    One pass over the rows finds the cuts of all numbers, and one those of
    each text. A value that many rows share lies in one range, however many
    they are. Null counts as zero or as an empty text.
    """
    cells = 1 << bits
    texts = [isinstance(f.dataType, StringType) for f in docs.select(*[d.alias(f"_{k}") for k, d in enumerate(dimensions)]).schema]
    values = [F.coalesce(d, F.lit("")) if text else F.coalesce(d.cast("double"), F.lit(0.0)) for d, text in zip(dimensions, texts, strict=True)]
    quantiles = [k / cells for k in range(1, cells)]
    numbers = iter(docs.agg(F.count("*"), *[F.percentile_approx(v, quantiles) for v, text in zip(values, texts, strict=True) if not text]).first()[1:])
    cuts = [text_cuts(docs, v, cells) if text else next(numbers) for v, text in zip(values, texts, strict=True)]
    ranges = [reduce(add, [(v > cut).cast("int") for cut in sorted(set(c or []))], F.lit(0)) for v, c in zip(values, cuts, strict=True)]
    cell = reduce(lambda a, b: a * cells + b, ranges)
    # Constant, so Spark evaluates it once.
    table = F.split(F.lit(",".join(str(hilbert_index(c, bits)) for c in product(range(cells), repeat=len(values)))), ",")
    return table.cast("array<int>")[cell]


def shard_by_curve(docs: DataFrame, dimensions: list[Column], tie_break: list[str | Column], shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` (the place in its shard, from 0), in the order of the curve.

    Shards hold the same number of rows, or one more. Rows of one cell are
    ordered by ``tie_break``, which should tell all rows apart so that reruns
    agree; repeated rows may swap slots. With fewer rows than shards, some
    shards stay empty. Columns of the added names are replaced.
    """
    placed = docs.withColumn("_curve", curve_position(docs, dimensions))
    rows = number_rows(placed, "_at", ["_curve", *tie_break]).drop("_curve")
    total = rows.count()
    return rows.withColumn("shard", F.expr(f"cast(_at * {shards} div {max(total, 1)} as int)")).withColumn(
        "slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}")).drop("_at")


def document_dimensions(source: str = "source", language: str = "lang", size: str | Column = "size") -> list[Column]:
    """Source, language and size: what corpus readers filter by."""
    return [F.col(source), F.col(language), F.col(size) if isinstance(size, str) else size]


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document. The shards hold equally many rows."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", text_size(F.col("text")).alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"))
    return shard_by_curve(docs, document_dimensions(), ["source", "lang", "size", "text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
