"""Keeping one row per key.

``latest_per_key`` ranks the versions of a key and keeps the first. Spark
plans ``row_number() = 1`` with a partial group limit before the shuffle
(``WindowGroupLimit``), so each map task forwards at most one row per key and
a key holding a large share of the rows does not overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Columns that can take part in a sort: maps cannot."""
    def ok(t: T.DataType) -> bool:
        if isinstance(t, T.MapType):
            return False
        if isinstance(t, T.ArrayType):
            return ok(t.elementType)
        if isinstance(t, T.StructType):
            return all(ok(f.dataType) for f in t.fields)
        return True

    return [f.name for f in df.schema.fields if f.name not in exclude and ok(f.dataType)]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the first by ``order``, then by every other column, so
    the choice is repeatable even among rows tied on ``order``."""
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    tiebreak = [F.col(c).desc_nulls_last() for c in _orderable(df, keys)]
    w = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def listing_version_order(source: Sequence[str] = ("scraped_at", "source_file")) -> list[Column]:
    """Latest listing version first: greatest posting text (NULL lowest), then
    the greatest ``source`` columns, by default scrape time and source file."""
    return [F.col(c).desc_nulls_last() for c in ("posted_date", *source)]
