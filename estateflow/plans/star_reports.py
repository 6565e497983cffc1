"""Reports that read the dimensions and facts of the star schema, and the
report on projects no longer scraped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions import dates
from estateflow.functions.labels import UNKNOWN
from estateflow.operators.keys import UNKNOWN_KEY
from estateflow.session import materialize


def _name(column: str):
    """A name as the fact's lookups compare it; NULL stays NULL."""
    return F.upper(F.trim(column))


def stale_listings(docs: DataFrame, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """Projects whose latest scrape is more than ``days`` times 24 hours old,
    with its file and the number of such projects in that file."""
    latest = docs.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct("scraped_at", "source_file")).alias("latest"))
    age = dates.ntz_literal(as_of) - F.col("latest.scraped_at")
    stale = materialize(latest.filter(age > F.lit(dt.timedelta(days=days))).select(
        "latest.source_file", "id", F.col("latest.scraped_at").alias("last_scraped_at"),
        F.extract(F.lit("DAY"), age).cast("int").alias("age_days")))
    per_file = stale.groupBy("source_file").agg(F.count(F.lit(1)).alias("stale_in_file"))
    return stale.join(per_file, "source_file")


def listing_calendar(dim_date: DataFrame, properties: DataFrame) -> DataFrame:
    """Every day of the calendar with the projects posted and due for possession on it."""
    events = properties.select(F.inline(F.array(
        F.struct(F.to_date("posted_date").alias("full_date"), F.lit(1).alias("posted"), F.lit(0).alias("possession")),
        F.struct(F.col("possession_date").alias("full_date"), F.lit(0).alias("posted"), F.lit(1).alias("possession")))))
    per_day = events.filter(F.col("full_date").isNotNull()).groupBy("full_date").agg(
        F.sum("posted").alias("posted"), F.sum("possession").alias("possessions"))
    return dim_date.join(per_day, "full_date", "left").select(
        *dim_date.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("posted", "possessions")])


def property_type_summary(dim_property_type: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact rows, projects and price span of each property type, types without
    facts included, and of the facts that match none (``Unknown``)."""
    per_type = facts.groupBy("property_type_key").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("property_id").alias("properties"),
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))
    columns = ["property_type_key", "property_type", "property_category", "is_luxury"]
    unknown = dim_property_type.sparkSession.range(1).select(
        F.lit(UNKNOWN_KEY).cast("bigint").alias("property_type_key"), F.lit(UNKNOWN).alias("property_type"),
        F.lit(None).cast("string").alias("property_category"), F.lit(None).cast("boolean").alias("is_luxury"))
    return dim_property_type.select(columns).unionByName(unknown).join(per_type, "property_type_key", "left").select(
        *columns[1:], F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("properties", F.lit(0)).alias("properties"), "min_price", "max_price")


def namesake_localities(dim_locality: DataFrame, dim_city: DataFrame, properties: DataFrame) -> DataFrame:
    """Locality names found in several cities, with the projects in each. The
    fact finds localities by name alone, so it merges these."""
    found = dim_locality.join(dim_city.select("city_key", "city_name"), "city_key").select(
        _name("locality_name").alias("locality"), _name("city_name").alias("city")).distinct()
    shared = found.groupBy("locality").agg(F.count(F.lit(1)).alias("cities")).filter("cities > 1")
    counts = properties.groupBy(_name("locality").alias("locality"), _name("city").alias("city")).agg(
        F.count(F.lit(1)).alias("properties"))
    return found.join(shared, "locality").join(counts, ["locality", "city"], "left").select(
        "locality", "city", "cities", F.coalesce("properties", F.lit(0)).alias("properties"))


def fact_listings_by_locality(facts: DataFrame, dim_locality: DataFrame) -> DataFrame:
    """Fact rows, projects and their average price per locality key and month.

    Each project counts once in the average, however many configurations it
    has; grouping by project first also spreads a large locality over tasks.
    """
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    per_project = facts.groupBy("locality_key", month.alias("month"), "property_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("avg_price").cast("double").alias("price"))
    per_month = per_project.groupBy("locality_key", "month").agg(
        F.sum("rows").alias("fact_rows"), F.count("property_id").alias("properties"), F.avg("price").alias("avg_price"))
    names = dim_locality.filter(F.col("locality_key") != UNKNOWN_KEY).select("locality_key", _name("locality_name").alias("locality"))
    return per_month.join(names, "locality_key", "left").select(
        "locality_key", "locality", "month", "fact_rows", "properties", "avg_price")
