"""Input tables of the corpus jobs and conversions shared by their operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
