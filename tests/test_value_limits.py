"""Values at the edge of what the parsers accept, and numbering over several files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow.functions import amounts, dates
from estateflow.operators.keys import number_rows


def test_only_plain_numbers_are_read(spark):
    texts = ["12", " 1.5 ", "-2e3", ".5", "12d", "0x1p3", "NaN", "1.", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(amounts.to_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [12.0, 1.5, -2000.0, 0.5, None, None, None, 1.0, None]


def test_a_huge_relative_time_gives_the_anchor(spark):
    anchor = dt.datetime(2025, 1, 31)
    texts = ["300000000 years ago", "2000000000 days ago", "1 month ago"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(dates.resolve_relative_time("t", anchor).alias("at")).collect()
    assert [r["at"] for r in rows] == [anchor, anchor, dt.datetime(2024, 12, 31)]


def test_numbers_follow_the_order_over_several_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("pad"))
        assert number_rows(rows, "at", ["v"]).filter("v != at").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
