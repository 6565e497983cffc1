"""Edge cases of the cleaning expressions, one small DataFrame per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estateflow.functions import amounts, dates, labels, text


def values(spark, inputs, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], f"i int, v {dtype}")
    out = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in out]


def pairs(spark, inputs, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    lo, hi = fn(F.col("v"))
    return [(r["lo"], r["hi"]) for r in df.select("i", lo.alias("lo"), hi.alias("hi")).orderBy("i").collect()]


def test_strip_html(spark):
    got = values(spark, ["<p>Big  <b>home</b></p>", "a<br>b", "&amp; x", "<a\nhref='x'>t</a>", None, "\u00a0a \u00a0\u2003b\u00a0"], text.strip_html)
    assert got == ["Big home", "ab", "&amp; x", "<a href='x'>t", None, "a b"]


def test_urls(spark):
    assert values(spark, ["/p/1", "http://x/y", "", None], text.absolutize_url) == [
        "https://housing.com/p/1", "http://x/y", "", None]
    got = values(spark, ["https://is1-2.housingcdn.com/version/a.jpg", "", None], text.rewrite_image_url)
    assert got == ["https://housing-images.n7net.in/fs/a.jpg", None, None]


def test_title_case_splits_on_spaces_only(spark):
    assert values(spark, ["hello wORLD-x  y", "BUILDER "], text.title_case) == ["Hello World-x  Y", "Builder "]


def test_trims(spark):
    assert values(spark, ["\t a  ", "  b  "], text.trim_spaces) == ["\t a  ", "b"]
    assert values(spark, ["\t a  ", " b\n"], text.strip_unicode) == ["a", "b"]


def test_parse_amount(spark):
    inputs = ["₹7.2 K", "76.75 L", "1.44 Cr", "1,25,000", "5 Lac", "2 CR", "-5", "On request", "", "1.2.3",
              "₹ 45 L onwards", "1.1 L", "2 cr", "inf", None]
    expected = [7200.0, 7675000.0, 14400000.0, 125000.0, 500000.0, 2.0, -5.0, None, None, None,
                4500000.0, 110000.0, 20000000.0, None, None]
    assert values(spark, inputs, amounts.parse_amount) == expected


def test_staged_amounts_match_single_expression(spark):
    inputs = ["₹7.2 K", "76.75 L", "1.44 Cr", "1,25,000", "5 Lac", "2 CR", "-5", "On request", "", "1.2.3",
              "₹9,999", ".5 K", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    staged = amounts.with_amounts(df, {"a": F.col("v")}).orderBy("i").collect()
    single = df.select("i", amounts.parse_amount("v").alias("a")).orderBy("i").collect()
    assert [r["a"] for r in staged] == [r["a"] for r in single]


def test_unit_price_and_ranges(spark):
    assert values(spark, ["₹7.2 K/sq.ft", "₹7,250/sq.ft"], amounts.parse_unit_price) == [7200.0, 7250.0]
    got = pairs(spark, ["₹76.75 L - 1.44 Cr", "76 - 90 L", "85 L", "1-2-3", None], amounts.parse_price_range)
    assert got == [(7675000.0, 14400000.0), (76.0, 9000000.0), (None, None), (None, None), (None, None)]


def test_lakhs(spark):
    got = pairs(spark, ["76.75 L - 1.44 Cr", "85 L", "45 - 60 L", "₹45 L", "45 Lakh", "50 K"],
                amounts.parse_lakh_range)
    assert got == [(76.75, 144.0), (85.0, 85.0), (None, 60.0), (None, None), (None, None), (None, None)]


def test_area_and_sizes(spark):
    assert values(spark, ["1066 sq.ft", "1,066 sq.ft", "sq.ft", None], amounts.parse_area) == [1066.0, 1.0, None, None]
    got = pairs(spark, ["1066 - 1999 sq.ft.", "1200 sq.ft", "150 - 300 sq.yd", "1,066 - 1,999 sq.ft"],
                amounts.parse_size_range)
    assert got == [(1066.0, 1999.0), (1200.0, None), (150.0, None), (None, None)]


def test_history_numbers(spark):
    got = values(spark, ["1,200 sq ft", "Rs. 500", "-3", "abc", "1200 sq.ft.", "15,704 per sq ft", "-", None],
                 amounts.clean_numeric)
    assert got == [1200.0, 0.5, 3.0, None, None, 15704.0, None, None]
    assert values(spark, ["3 BHK", "2.5 BHK", "Studio", None], amounts.first_integer) == [3, 2, None, None]
    assert values(spark, ["2", "2.5", "Studio", "3 BHK", "-2.7"], amounts.truncate_to_int) == [2, 2, None, None, -2]


def test_flags(spark):
    got = values(spark, ["YES", "1", "no", " true ", "y", "1.0", "Unfurnished", "FALSE", None], labels.parse_bool_lenient)
    assert got == [True, True, False, True, None, None, None, False, None]
    assert values(spark, ["true", "TRUE", "False", "yes", None], labels.parse_bool_text) == [True, True, False, None, None]


def test_posted_and_possession(spark):
    got = values(spark, ["2024-03-10T02:30:00Z", "2024-11-22T14:08:18.881Z", "2024-13-45T99:00:00Z",
                         "yesterday", None], dates.parse_posted)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), None, None, None, None]
    df = spark.createDataFrame([("Mar, 2026", None), (None, dt.datetime(2024, 5, 6, 7, 8)), ("Ready", None),
                                ("Mar 2026", None)], "t string, p timestamp_ntz")
    got = [r[0] for r in df.select(dates.parse_possession("t", "p")).collect()]
    assert got == [dt.date(2026, 3, 1), dt.date(2024, 5, 6), None, None]


def test_relative_time(spark):
    inputs = ["1 day ago", "3 months ago", "5 hours ago", "2 weeks ago", "a month ago", None, "2 Days Ago",
              "1 year ago", "10 minutes ago", "30 seconds ago", "Just now"]
    got = values(spark, inputs, lambda c: dates.format_millis(dates.resolve_relative_time(c)))
    assert got == ["2021-06-11 00:00:00.000", "2021-03-12 00:00:00.000", "2021-06-11 19:00:00.000",
                   "2021-06-12 00:00:00.000", "2021-06-12 00:00:00.000", "2021-06-12 00:00:00.000",
                   "2021-06-12 00:00:00.000", "2020-06-12 00:00:00.000", "2021-06-11 23:50:00.000",
                   "2021-06-11 23:59:30.000", "2021-06-12 00:00:00.000"]


def test_month_end_clamp(spark):
    anchor = dt.datetime(2021, 3, 31)
    got = values(spark, ["1 month ago"], lambda c: dates.resolve_relative_time(c, anchor))
    assert got == [dt.datetime(2021, 2, 28)]


def test_fiscal_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),)], "d date")
    got = [(r[0], r[1]) for r in df.select(dates.fiscal_year("d"), dates.fiscal_quarter("d")).collect()]
    assert got == [(2023, 4), (2024, 1)]


def test_config_labels(spark):
    keys = ["2.5_bhk_builder_floor", "3_bhk", "studio_apartment", "studio", "bhk_villa", "residential_plot", "1_rk"]
    types = values(spark, keys, labels.config_type_from_key)
    cats = values(spark, keys, labels.config_category_from_key)
    assert list(zip(types, cats)) == [
        ("2.5 BHK", "Builder Floor"), ("3 BHK", "Unknown"), ("Studio", "Apartment"), ("Studio", "Studio"),
        ("Other", "Villa"), ("Other", "Residential Plot"), ("Other", "1 Rk")]


def test_price_tier(spark):
    got = values(spark, [10000001, 10000000, 5000000, None], labels.price_tier, "bigint")
    assert got == ["Tier 1", "Tier 2", "Tier 3", "Tier 3"]


@pytest.mark.parametrize("ignore_case,expected", [(False, [6, 8, 7, 9, 4, 2]), (True, [10, 8, 7, 9, 4, 2])])
def test_accessibility(spark, ignore_case, expected):
    df = spark.createDataFrame([("hospital", 1.5), ("Hospital", 5.0), ("Mall", 0.5), ("park", 0.5),
                                ("park", 10.0), ("park", 10.01)], "t string, d double")
    got = [r[0] for r in df.select(labels.accessibility_score("t", "d", ignore_case)).collect()]
    assert got == expected


def test_canonical_lookup_names(spark):
    assert values(spark, ["Duplex", "villament", None, "Villa "], labels.canonical_property_type) == [
        "INDEPENDENT HOUSE", "LUXURY APARTMENT", "UNKNOWN", "VILLA"]
    assert values(spark, ["2.5 BHK", "3bhk", "Studio", None, "Other"], labels.canonical_config) == [
        "2.5 BHK", "3 BHK", "1 BHK", "UNKNOWN", "OTHER"]


def test_dates_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-10T02:30:00Z", "3 months ago")], "p string, r string")

    def evaluate():
        posted = dates.parse_posted("p")
        return df.select(posted.alias("posted"), dates.date_key(posted).alias("key"),
                         dates.resolve_relative_time("r").alias("rel"),
                         dates.ntz_literal(dt.datetime(2026, 1, 1)).alias("lit")).first()

    before = evaluate()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = evaluate()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert after["posted"] == dt.datetime(2024, 3, 10, 2, 30) and after["key"] == 20240310
    assert after["rel"] == dt.datetime(2021, 3, 12) and after["lit"] == dt.datetime(2026, 1, 1)
