"""Insight reports over the silver and gold tables.

Every report is a grouped aggregate with map-side partial aggregation; the
distinct counts are planned by Spark as a two-level aggregate keyed first by
(group, id), which spreads a hot group such as one very large locality over
many tasks before the final per-group merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions import dates, labels
from estateflow.plans.silver import SILVER_PLACES_SQL


def locality_tier_summary(properties: DataFrame) -> DataFrame:
    """Projects and average prices per (city, locality, price tier)."""
    return (properties
            .withColumn("tier", labels.price_tier("max_price_val"))
            .groupBy("city", "locality", "tier")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.avg((F.col("min_price_val") + F.col("max_price_val")) / 2).alias("avg_price"),
                 F.avg("avg_price_per_sqft").alias("avg_price_per_sqft")))


def builder_portfolio(properties: DataFrame) -> DataFrame:
    """Projects, cities, localities and price span per seller name."""
    return (properties.filter(F.col("seller_name").isNotNull())
            .groupBy("seller_name")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.countDistinct("city").alias("cities"),
                 F.countDistinct("city", "locality").alias("localities"),
                 F.min("min_price_val").alias("min_price"),
                 F.max("max_price_val").alias("max_price"),
                 F.bool_or(F.coalesce(F.col("seller_is_paid"), F.lit(False))).alias("paid")))


def amenity_share_by_city(properties: DataFrame, amenities: DataFrame) -> DataFrame:
    """Share of listings per city offering each tracked amenity."""
    joined = properties.select("id", "city").join(amenities.filter(F.col("id").isNotNull()), "id", "left")

    def share(flag: str) -> F.Column:
        return F.avg(F.coalesce(F.col(flag), F.lit(False)).cast("double"))

    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        share("has_pool").alias("pool_share"),
        share("has_gym").alias("gym_share"),
        share("has_lift").alias("lift_share"),
        share("has_parking").alias("parking_share"),
        share("has_gated_community").alias("gated_community_share"),
    )


def config_price_bands(properties: DataFrame, configurations: DataFrame) -> DataFrame:
    """Lakh price bands per (city, configuration type) with an exact lower median."""
    joined = properties.select("id", "city").join(configurations, "id", "inner")
    return joined.groupBy("city", "config_type").agg(
        F.count(F.lit(1)).alias("configurations"),
        F.countDistinct("id").alias("projects"),
        F.min("min_price_lakhs").alias("min_lakhs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY min_price_lakhs)").cast("double")
        .alias("median_lakhs"),
        F.max("max_price_lakhs").alias("max_lakhs"),
    )


def possession_schedule(properties: DataFrame, status: DataFrame) -> DataFrame:
    """Projects per city and expected possession fiscal quarter, by status."""
    joined = (properties.filter(F.col("possession_date").isNotNull())
              .select("id", "city", "possession_date")
              .join(status.filter(F.col("id").isNotNull()), "id", "left"))
    return (joined
            .withColumns({"fiscal_year": dates.fiscal_year("possession_date"),
                          "fiscal_quarter": dates.fiscal_quarter("possession_date")})
            .groupBy("city", "fiscal_year", "fiscal_quarter")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.count_if(F.coalesce(F.col("is_under_construction"), F.lit(False))).alias("under_construction"),
                 F.count_if(F.coalesce(F.col("is_ready_to_move"), F.lit(False))).alias("ready_to_move")))


def days_on_market_by_city(properties: DataFrame, as_of: dt.date) -> DataFrame:
    """Listing age in whole days per city as of a date."""
    days = F.datediff(F.lit(as_of), F.to_date("posted_date"))
    return (properties.withColumn("_days", days)
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count("posted_date").alias("dated"),
                 F.avg("_days").alias("avg_days"),
                 F.max("_days").cast("int").alias("max_days")))


def distance_band(distance_km: str) -> F.Column:
    d = F.col(distance_km)
    return (F.when(d.isNull(), F.lit("unknown"))
            .when(d <= 1, F.lit("0-1")).when(d <= 3, F.lit("1-3"))
            .when(d <= 5, F.lit("3-5")).when(d <= 10, F.lit("5-10"))
            .otherwise(F.lit("10+")))


def nearby_place_mix(places: DataFrame) -> DataFrame:
    """Place types by distance band with listing counts and travel time."""
    return (places.withColumn("band", distance_band("distance_km"))
            .groupBy("place_type", "band")
            .agg(F.count(F.lit(1)).alias("places"),
                 F.countDistinct("id").alias("listings"),
                 F.avg(F.when(F.col("travel_time_min") != -1, F.col("travel_time_min")))
                 .alias("avg_travel_time_min")))


def locality_accessibility(properties: DataFrame, bridge: DataFrame) -> DataFrame:
    """How well each (city, locality) is served by nearby places."""
    joined = properties.select("id", "city", "locality").join(
        bridge.withColumnRenamed("property_id", "id"), "id", "inner")
    return joined.groupBy("city", "locality").agg(
        F.countDistinct("id").alias("listings"),
        F.count(F.lit(1)).alias("places"),
        F.avg("accessibility_score").alias("avg_accessibility_score"),
        F.count_if(F.col("distance_km") <= 1).alias("near_places"),
    )


def history_locality_trend(history: DataFrame) -> DataFrame:
    """Monthly adverts and average prices per historical locality."""
    month = F.trunc(F.to_date("Posted_On"), "month")
    return (history.withColumn("month", month)
            .groupBy("City_name", "Locality_Name", "month")
            .agg(F.count(F.lit(1)).alias("adverts"),
                 F.count("Price_per_unit_area").alias("priced"),
                 F.avg("Price_per_unit_area").alias("avg_price_per_unit_area"),
                 F.avg("Price").alias("avg_price")))


# Reference SQL (DuckDB) for the place mix, given the silver places as a
# relation named silver_places.
NEARBY_PLACE_MIX_FROM_SILVER_SQL = """
SELECT place_type,
  CASE WHEN distance_km IS NULL THEN 'unknown' WHEN distance_km <= 1 THEN '0-1'
       WHEN distance_km <= 3 THEN '1-3' WHEN distance_km <= 5 THEN '3-5'
       WHEN distance_km <= 10 THEN '5-10' ELSE '10+' END AS band,
  count(*) AS places, count(DISTINCT id) AS listings,
  avg(CASE WHEN travel_time_min <> -1 THEN travel_time_min END) AS avg_travel_time_min
FROM silver_places GROUP BY 1, 2
"""
# The place mix over the raw documents.
NEARBY_PLACE_MIX_SQL = f"WITH silver_places AS ({SILVER_PLACES_SQL}) {NEARBY_PLACE_MIX_FROM_SILVER_SQL}"


def _over_kept(sql: str) -> str:
    from estateflow.plans.silver import KEPT_PROPERTIES_SQL

    return f"WITH properties AS ({KEPT_PROPERTIES_SQL}) {sql}"


# Reference SQL (DuckDB, over the raw documents) of the reports that read
# only columns the silver median fill leaves untouched.
BUILDER_PORTFOLIO_SQL = _over_kept("""
SELECT seller_name, count(*) AS projects, count(DISTINCT city) AS cities,
  count(DISTINCT struct_pack(city, locality)) FILTER (WHERE city IS NOT NULL AND locality IS NOT NULL)
    AS localities,
  min(min_price_val) AS min_price, max(max_price_val) AS max_price,
  bool_or(coalesce(seller_is_paid, false)) AS paid
FROM properties WHERE seller_name IS NOT NULL GROUP BY seller_name
""")


def _amenity_share_sql() -> str:
    from estateflow.plans.silver import SILVER_AMENITIES_SQL

    shares = ", ".join(f"avg(CAST(coalesce(a.{flag}, false) AS DOUBLE)) AS {name}_share" for flag, name in [
        ("has_pool", "pool"), ("has_gym", "gym"), ("has_lift", "lift"), ("has_parking", "parking"),
        ("has_gated_community", "gated_community")])
    return _over_kept(f"""
, amenities AS ({SILVER_AMENITIES_SQL})
SELECT p.city, count(*) AS listings, {shares}
FROM properties p LEFT JOIN amenities a ON p.id = a.id GROUP BY p.city
""")


AMENITY_SHARE_BY_CITY_SQL = _amenity_share_sql()


def _config_price_bands_sql() -> str:
    from estateflow.plans.silver import SILVER_CONFIGURATIONS_SQL

    return _over_kept(f"""
, configurations AS ({SILVER_CONFIGURATIONS_SQL})
SELECT p.city, c.config_type, count(*) AS configurations, count(DISTINCT c.id) AS projects,
  min(c.min_price_lakhs) AS min_lakhs, quantile_disc(c.min_price_lakhs, 0.5) AS median_lakhs,
  max(c.max_price_lakhs) AS max_lakhs
FROM properties p JOIN configurations c ON p.id = c.id GROUP BY p.city, c.config_type
""")


CONFIG_PRICE_BANDS_SQL = _config_price_bands_sql()


def _possession_schedule_sql() -> str:
    from estateflow.plans.silver import SILVER_STATUS_SQL

    shifted = "(p.possession_date - INTERVAL 3 MONTH)"
    return _over_kept(f"""
, status AS ({SILVER_STATUS_SQL})
SELECT p.city, CAST(year({shifted}) AS INTEGER) AS fiscal_year, CAST(quarter({shifted}) AS INTEGER) AS fiscal_quarter,
  count(*) AS projects,
  count(*) FILTER (WHERE coalesce(s.is_under_construction, false)) AS under_construction,
  count(*) FILTER (WHERE coalesce(s.is_ready_to_move, false)) AS ready_to_move
FROM properties p LEFT JOIN status s ON p.id = s.id
WHERE p.possession_date IS NOT NULL GROUP BY 1, 2, 3
""")


POSSESSION_SCHEDULE_SQL = _possession_schedule_sql()

# With the as-of date of the bundled jobs, 2026-01-01.
DAYS_ON_MARKET_BY_CITY_SQL = _over_kept("""
SELECT city, count(*) AS listings, count(posted_date) AS dated,
  avg(datediff('day', CAST(posted_date AS DATE), DATE '2026-01-01')) AS avg_days,
  CAST(max(datediff('day', CAST(posted_date AS DATE), DATE '2026-01-01')) AS INTEGER) AS max_days
FROM properties GROUP BY city
""")


def _locality_accessibility_sql() -> str:
    from estateflow.plans.gold import FACT_NEARBY_PLACES_FROM_SILVER_SQL
    from estateflow.plans.silver import SILVER_PLACES_SQL

    return _over_kept(f"""
, silver_places AS ({SILVER_PLACES_SQL}), bridge AS ({FACT_NEARBY_PLACES_FROM_SILVER_SQL})
SELECT p.city, p.locality, count(DISTINCT p.id) AS listings, count(*) AS places,
  avg(b.accessibility_score) AS avg_accessibility_score,
  count(*) FILTER (WHERE b.distance_km <= 1) AS near_places
FROM properties p JOIN bridge b ON p.id = b.property_id GROUP BY p.city, p.locality
""")


LOCALITY_ACCESSIBILITY_SQL = _locality_accessibility_sql()


# Seller kinds reported separately; every other type, NULL included, is "other".
SELLER_KINDS = ["Builder", "Agent", "Owner"]


def seller_type_mix(properties: DataFrame) -> DataFrame:
    """Share of builder, agent, owner and other sellers per city and price
    tier; every share is over all listings of the group, so they sum to 1."""
    kind = F.col("seller_type")
    shares = [F.avg(F.coalesce(kind == k, F.lit(False)).cast("double")).alias(f"{k.lower()}_share")
              for k in SELLER_KINDS]
    other = F.avg(F.when(kind.isin(SELLER_KINDS), 0.0).otherwise(1.0)).alias("other_share")
    return (properties.withColumn("tier", labels.price_tier("max_price_val"))
            .groupBy("city", "tier")
            .agg(F.count(F.lit(1)).alias("listings"), *shares, other))


def locality_rate_trend(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Monthly listing counts and median price per sq ft per locality, by
    posting month, over real rates only (before any median fill)."""
    month = F.trunc(F.to_date("posted_date"), "month")
    return (kept.filter(F.col("posted_date").isNotNull()).withColumn("month", month)
            .groupBy("city", "locality", "month")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count("avg_price_per_sqft").alias("priced"),
                 F.percentile_approx("avg_price_per_sqft", 0.5, accuracy).alias("median_price_per_sqft")))


# Reference SQL (DuckDB) of the seller mix over the raw documents.
SELLER_TYPE_MIX_SQL = _over_kept("""
SELECT city, CASE WHEN max_price_val > 10000000 THEN 'Tier 1' WHEN max_price_val > 5000000 THEN 'Tier 2'
                  ELSE 'Tier 3' END AS tier,
  count(*) AS listings,
  avg(CASE WHEN seller_type = 'Builder' THEN 1.0 ELSE 0.0 END) AS builder_share,
  avg(CASE WHEN seller_type = 'Agent' THEN 1.0 ELSE 0.0 END) AS agent_share,
  avg(CASE WHEN seller_type = 'Owner' THEN 1.0 ELSE 0.0 END) AS owner_share,
  avg(CASE WHEN seller_type IN ('Builder', 'Agent', 'Owner') THEN 0.0 ELSE 1.0 END) AS other_share
FROM properties GROUP BY 1, 2
""")


def _over_silver(sql: str) -> str:
    from estateflow.plans.silver import SILVER_PROPERTIES_SQL

    return f"WITH properties AS ({SILVER_PROPERTIES_SQL}) {sql}"


# The flagship report and the city purge over silver properties.
LOCALITY_TIER_SUMMARY_SQL = _over_silver("""
SELECT city, locality, CASE WHEN max_price_val > 10000000 THEN 'Tier 1' WHEN max_price_val > 5000000 THEN 'Tier 2'
                            ELSE 'Tier 3' END AS tier,
  count(*) AS projects, avg((min_price_val + max_price_val) / 2) AS avg_price,
  avg(avg_price_per_sqft) AS avg_price_per_sqft
FROM properties GROUP BY 1, 2, 3
""")

PURGE_CITY_PROPERTIES_SQL = _over_silver(
    "SELECT * FROM properties WHERE city IS NULL OR city <> 'Bangalore'")


def _locality_rate_trend_sql() -> str:
    from estateflow.plans.silver import KEPT_PROPERTIES_SQL

    return f"""
WITH kept AS ({KEPT_PROPERTIES_SQL})
SELECT city, locality, CAST(date_trunc('month', posted_date) AS DATE) AS month, count(*) AS listings,
  count(avg_price_per_sqft) AS priced, quantile_disc(avg_price_per_sqft, 0.5) AS median_price_per_sqft
FROM kept WHERE posted_date IS NOT NULL GROUP BY 1, 2, 3
"""


# Reference SQL (DuckDB) of the rate trend, with exact lower medians.
LOCALITY_RATE_TREND_SQL = _locality_rate_trend_sql()
