"""Surrogate keys and dimension lookups.

Keys are dense bigints numbered after the current maximum and skipping the
reserved unknown-member key 999. Numbering never runs a global window over
the members: each row is written with its partition and its position there,
each partition counts its rows, and the running offsets over those counts (one
row per partition) are broadcast and added to the positions. The written
places make the numbering independent of how the files are read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateflow.session import materialize

UNKNOWN_KEY = 999


def _skip_reserved(n: Column, reserved: int) -> Column:
    return F.when(n >= reserved, n + 1).otherwise(n)


def number_rows(df: DataFrame, position: str, order: Sequence[str | Column] = ()) -> DataFrame:
    """Add a dense bigint ``position`` from 0, following ``order`` (NULLs first).

    Rows that tie in every order column are numbered in any order; add a
    unique column where reruns must agree.
    """
    ordered = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]
    if ordered:
        df = df.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
    part = F.spark_partition_id().cast("bigint")
    placed = materialize(df.select(
        F.struct("*").alias("_row"), part.alias("_part"),
        # The id counts the rows of a partition from part * 2^33.
        (F.monotonically_increasing_id() - part * F.lit(1 << 33)).alias("_at")))
    # One row per partition, so the running offsets are tiny and broadcast safely.
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").select(
        *[F.col("_row").getField(c).alias(c) for c in df.columns if c != position],
        (F.col("_offset") + F.col("_at")).alias(position))


def assign_keys(df: DataFrame, key: str, order: Sequence[str | Column] = (), start_after: int = 0,
                reserved: int = UNKNOWN_KEY) -> DataFrame:
    """Add a dense bigint ``key`` column numbered from ``start_after + 1``.

    Keys follow ``order`` (NULLs first) and skip ``reserved``.
    """
    n = F.col("_position") + F.lit(start_after + 1).cast("bigint")
    return number_rows(df, "_position", order).select(
        (_skip_reserved(n, reserved) if reserved > start_after else n).alias(key), *df.columns)


def clustered_keys(df: DataFrame, key: str, layout: Sequence[str], start_after: int = UNKNOWN_KEY) -> DataFrame:
    """``df`` laid out by ``layout`` for one write, with a unique bigint ``key`` that rises in that order.

    The keys have gaps between the files, which saves counting the rows of
    each file before they are written. They start after ``start_after``; rows
    that have a key already keep it.
    """
    laid_out = df.repartitionByRange(*layout).sortWithinPartitions(*layout)
    fresh = F.monotonically_increasing_id() + F.lit(start_after + 1).cast("bigint")
    if key in df.columns:
        fresh = F.coalesce(F.col(key), fresh)
    return laid_out.select(fresh.alias(key), *[c for c in df.columns if c != key])


def max_key(df: DataFrame, key: str) -> int:
    """Largest key in use, ignoring the reserved unknown-member key."""
    row = df.filter(F.col(key) != UNKNOWN_KEY).agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def first_key_per_name(dim: DataFrame, key: str, name: Column, alias: str = "_lookup") -> DataFrame:
    """Smallest key per normalised name: (``alias``, ``key``). A grouped minimum,
    combined map-side, instead of ranking every member."""
    return dim.filter(F.col(key) != UNKNOWN_KEY).groupBy(name.alias(alias)).agg(F.min(key).alias(key))


def first_key_per_flags(dim: DataFrame, key: str, flags: Sequence[str]) -> DataFrame:
    """Smallest key per flag tuple: the five flags and ``key``."""
    return dim.filter(F.col(key) != UNKNOWN_KEY).groupBy(*flags).agg(F.min(key).alias(key))


def new_members(members: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Members not yet in the dimension, comparing NULL equal to NULL."""
    cond = None
    for k in keys:
        c = members[k].eqNullSafe(dim[k])
        cond = c if cond is None else cond & c
    return members.join(dim.select(*keys), cond, "left_anti")


def match_rows(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` that have (``left_semi``) or lack (``left_anti``) a row in
    ``keys``, NULL equal to NULL."""
    keys = keys.select(*[F.col(c).alias(f"_k_{c}") for c in keys.columns])
    same = None
    for c in keys.columns:
        equal = df[c[3:]].eqNullSafe(keys[c])
        same = equal if same is None else same & equal
    return df.join(keys, same, how)
