"""Gold layer: the dimensions and facts of the listing star schema.

Dimension builds take the current dimension (possibly empty) and return only
the members to add, keyed after the current maximum, so a rerun over the same
input adds nothing. Fact builds return whole tables that replace the old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.functions import dates, labels
from estateflow.plans.silver import SILVER_PLACES_SQL
from estateflow.operators.keys import (
    UNKNOWN_KEY,
    assign_keys,
    clustered_keys,
    first_key_per_flags,
    first_key_per_name,
    max_key,
    new_members,
)

COUNTRY = "India"
AREA_TYPE = "Residential"
DEFAULT_REPUTATION = 3
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_DAYS = 3653

# Property types in key order: (type, category, luxury).
PROPERTY_TYPES = [
    ("Apartment", "Residential", False),
    ("Villa", "Residential", True),
    ("Independent House", "Residential", False),
    ("Plot", "Residential", False),
    ("Office Space", "Commercial", False),
    ("Shop", "Commercial", False),
    ("Warehouse", "Industrial", False),
    ("Luxury Apartment", "Residential", True),
    ("Penthouse", "Residential", True),
    ("Studio Apartment", "Residential", False),
]
# Seed members numbered before any real member: key 1 and the reserved 999.
STATUS_SEED_KEYS = (1, UNKNOWN_KEY)
AMENITY_DEFAULT_KEY = 1


def _keyed_new(members: DataFrame, current: DataFrame, key: str, compare: list[str],
               floor: int = 0) -> DataFrame:
    """Members not in ``current`` (NULL equal to NULL), keyed after its maximum."""
    fresh = new_members(members, current, compare)
    start = max(max_key(current, key), floor)
    return assign_keys(fresh, key, compare, start_after=start).select(*current.columns)


def dim_date(spark: SparkSession, current: DataFrame | None = None, start: dt.date = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar days from ``start``: parts, names, ISO week, Sunday = 1,
    weekend, holiday = false and April-based fiscal periods."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("full_date")).select(
        dates.date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofweek("full_date").alias("day_of_week"),
        F.date_format("full_date", "EEE").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        dates.fiscal_year("full_date").alias("fiscal_year"),
        dates.fiscal_quarter("full_date").alias("fiscal_quarter"),
    )
    if current is None:
        return cal
    return cal.join(current.select("date_key"), "date_key", "left_anti").select(*cal.columns)


def city_members(properties: DataFrame) -> DataFrame:
    return (properties.filter(F.col("city").isNotNull())
            .select(F.col("city").alias("city_name"),
                    F.coalesce("state", F.lit(labels.UNKNOWN)).alias("state_name"),
                    F.coalesce("region", F.lit(labels.UNKNOWN)).alias("region"),
                    F.lit(COUNTRY).alias("country"))
            .distinct())


def dim_city(properties: DataFrame, current: DataFrame) -> DataFrame:
    """New city members: distinct (city, state, region) of properties with a city."""
    return _keyed_new(city_members(properties), current, "city_key",
                      ["city_name", "state_name", "region", "country"])


def locality_members(properties: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (locality, city member, coordinates, tier); a city with several
    members fans out, a property matching none gives nothing."""
    props = properties.filter(F.col("locality").isNotNull()).select(
        "locality", "latitude", "longitude", "max_price",
        F.coalesce("city", F.lit(labels.UNKNOWN)).alias("_city"))
    joined = props.join(cities.select(F.col("city_name").alias("_city"), "city_key"), "_city", "inner")
    return joined.select(
        F.col("locality").alias("locality_name"), "city_key", "latitude", "longitude",
        F.lit(AREA_TYPE).alias("area_type"), labels.price_tier("max_price").alias("tier"),
    ).distinct()


def dim_locality(properties: DataFrame, cities: DataFrame, current: DataFrame) -> DataFrame:
    return _keyed_new(locality_members(properties, cities), current, "locality_key",
                      ["locality_name", "city_key", "latitude", "longitude", "area_type", "tier"])


def dim_property_type(spark: SparkSession, current: DataFrame | None = None) -> DataFrame:
    """The fixed property types, keyed 1 to 10 in listed order."""
    rows = [(i + 1, t, c, lux) for i, (t, c, lux) in enumerate(PROPERTY_TYPES)]
    fixed = spark.createDataFrame(rows, schemas.DIM_PROPERTY_TYPE)
    if current is None:
        return fixed
    return fixed.join(current.select("property_type_key"), "property_type_key", "left_anti")


def status_members(status: DataFrame) -> DataFrame:
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in schemas.STATUS_FLAGS}
    return status.select(
        labels.status_name(flags["is_under_construction"], flags["is_ready_to_move"]).alias("status_name"),
        *[v.alias(k) for k, v in flags.items()],
    ).distinct()


def status_seeds(spark: SparkSession) -> DataFrame:
    rows = [(k, labels.UNKNOWN, False, False, False, False, False) for k in STATUS_SEED_KEYS]
    return spark.createDataFrame(rows, schemas.DIM_PROPERTY_STATUS)


def dim_property_status(status: DataFrame, current: DataFrame) -> DataFrame:
    """New status members (seed rows first when the dimension is empty). A
    real all-false tuple is a member of its own next to the seeds."""
    spark = status.sparkSession
    seeds = status_seeds(spark).join(current.select("status_key"), "status_key", "left_anti")
    real = current.filter(~F.col("status_key").isin(*STATUS_SEED_KEYS))
    compare = ["status_name", *schemas.STATUS_FLAGS]
    fresh = new_members(status_members(status), real, compare)
    start = max(max_key(current, "status_key"), max(k for k in STATUS_SEED_KEYS if k != UNKNOWN_KEY))
    keyed = assign_keys(fresh, "status_key", compare, start_after=start)
    return seeds.unionByName(keyed.select(*seeds.columns))


def builder_members(properties: DataFrame) -> DataFrame:
    return (properties.filter(F.col("seller_name").isNotNull())
            .select(F.col("seller_name").alias("builder_name"),
                    F.coalesce("seller_type", F.lit(labels.UNKNOWN)).alias("builder_type"),
                    F.col("seller_phone").alias("phone"),
                    F.lit(False).alias("is_verified"),
                    F.coalesce("seller_is_paid", F.lit(False)).alias("is_paid_seller"),
                    F.lit(DEFAULT_REPUTATION).alias("reputation_score"))
            .distinct())


def dim_builder(properties: DataFrame, current: DataFrame) -> DataFrame:
    return _keyed_new(builder_members(properties), current, "builder_key",
                      ["builder_name", "builder_type", "phone", "is_paid_seller", "is_verified",
                       "reputation_score"])


def configuration_members(configurations: DataFrame) -> DataFrame:
    return (configurations
            .filter(F.col("config_type").isNotNull() & F.col("config_category").isNotNull())
            .select(F.trim("config_type").alias("config_type"),
                    F.initcap(F.trim("config_category")).alias("config_category"))
            .distinct())


def dim_configuration(configurations: DataFrame, current: DataFrame) -> DataFrame:
    """Configuration members not yet in the dimension, keyed after its maximum
    (the reserved 999 aside)."""
    return _keyed_new(configuration_members(configurations), current, "config_key",
                      ["config_type", "config_category"])


def amenity_members(amenities: DataFrame) -> DataFrame:
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in schemas.AMENITY_FLAGS]
    return amenities.select(*flags).distinct().withColumn(
        "amenity_score", labels.count_true(*schemas.AMENITY_FLAGS))


def dim_amenities(amenities: DataFrame, current: DataFrame) -> DataFrame:
    """New amenity tuples with a score; the all-false default row comes first
    when the dimension is empty and stays a member of its own."""
    spark = amenities.sparkSession
    default = spark.createDataFrame([(AMENITY_DEFAULT_KEY, False, False, False, False, False, 0)],
                                    schemas.DIM_AMENITIES)
    default = default.join(current.select("amenity_key"), "amenity_key", "left_anti")
    real = current.filter(F.col("amenity_key") != AMENITY_DEFAULT_KEY)
    compare = [*schemas.AMENITY_FLAGS, "amenity_score"]
    fresh = new_members(amenity_members(amenities), real, compare)
    start = max(max_key(current, "amenity_key"), AMENITY_DEFAULT_KEY)
    keyed = assign_keys(fresh, "amenity_key", compare, start_after=start)
    return default.unionByName(keyed.select(*default.columns))


# ---- facts ----------------------------------------------------------------------

def _dec(c: Column, precision: int, scale: int) -> Column:
    return c.try_cast(f"decimal({precision},{scale})")


def fact_grain(properties: DataFrame, configurations: DataFrame) -> DataFrame:
    """One row per property and configuration, or one row for a property without any."""
    configs = configurations.filter(F.col("id").isNotNull()).select(
        "id", "config_type", "config_category")
    return properties.join(configs, "id", "left")


def listing_measures(grain: DataFrame, as_of: dt.date) -> DataFrame:
    """Measures, defaults and date keys of the listing fact."""
    return grain.select(*[c.alias(n) for n, c in _measure_columns(as_of).items()])


def fact_listing_measures(properties: DataFrame, configurations: DataFrame, as_of: dt.date) -> DataFrame:
    return listing_measures(fact_grain(properties, configurations), as_of)


def lookup_parent_city(df: DataFrame, dim_city: DataFrame, dim_locality: DataFrame) -> DataFrame:
    """Add ``city_key``: the first city member whose name matches the listing's
    city (NULL as Unknown) and that is the parent of its locality member. The
    listing fact does not carry it; reports that need the city member do."""
    loc = first_key_per_name(dim_locality, "locality_key", labels.lookup_name("locality_name"), "_locality")
    parents = dim_locality.select("locality_key", F.col("city_key").alias("_parent"))
    city = first_key_per_name(dim_city, "city_key", labels.lookup_name("city_name"), "_city_name")
    return (df.withColumns({"_locality": labels.lookup_name("locality"), "_city": labels.lookup_name("city")})
            .join(loc, "_locality", "left").join(parents, "locality_key", "left")
            .join(city, (F.col("_city") == F.col("_city_name")) & (F.col("_parent") == F.col("city_key")), "left")
            .drop("_city_name", "_city", "_locality", "_parent", "locality_key"))


def resolve_keys(grain: DataFrame, status: DataFrame, amenities: DataFrame,
                 dims: dict[str, DataFrame], match_city: bool = False) -> DataFrame:
    """Attach the six looked-up dimension keys to the fact grain; no match is 999.

    Status, amenity and property-type lookups are at most a few dozen rows
    (five flags, or a fixed list) and are broadcast; locality, builder and
    configuration lookups grow with the data, so the join strategy is left to
    adaptive execution, which also splits a hot locality across tasks.
    Localities match by name alone, so namesakes in other cities merge;
    ``match_city=True`` also requires the locality's parent city name to match.
    """
    s = status.filter(F.col("id").isNotNull())
    a = amenities.filter(F.col("id").isNotNull())
    df = grain.join(s, "id", "left").join(a, "id", "left")
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in schemas.STATUS_FLAGS + schemas.AMENITY_FLAGS})
    df = df.withColumns({
        "_locality": labels.lookup_name("locality"),
        "_builder": labels.lookup_name("seller_name"),
        "_ptype": labels.canonical_property_type("config_category"),
        "_config": labels.canonical_config("config_type"),
    })
    if match_city:
        named = dims["dim_locality"].join(dims["dim_city"].select("city_key", "city_name"), "city_key", "left")
        df = df.withColumn("_locality", F.concat_ws("\u0000", labels.lookup_name("locality"),
                                                    labels.lookup_name("city")))
        loc = first_key_per_name(named, "locality_key", F.concat_ws(
            "\u0000", labels.lookup_name("locality_name"), labels.lookup_name("city_name")), "_locality")
    else:
        loc = first_key_per_name(dims["dim_locality"], "locality_key", labels.lookup_name("locality_name"),
                                 "_locality")
    bld = first_key_per_name(dims["dim_builder"], "builder_key", labels.lookup_name("builder_name"), "_builder")
    ptype = first_key_per_name(dims["dim_property_type"], "property_type_key",
                               F.upper(F.trim("property_type")), "_ptype")
    cfg = first_key_per_name(dims["dim_configuration"], "config_key", F.upper(F.trim("config_type")), "_config")
    st = first_key_per_flags(dims["dim_property_status"], "status_key", schemas.STATUS_FLAGS)
    am = first_key_per_flags(dims["dim_amenities"], "amenity_key", schemas.AMENITY_FLAGS)
    df = (df.join(loc, "_locality", "left")
            .join(bld, "_builder", "left")
            .join(F.broadcast(ptype), "_ptype", "left")
            .join(cfg, "_config", "left")
            .join(F.broadcast(st), schemas.STATUS_FLAGS, "left")
            .join(F.broadcast(am), schemas.AMENITY_FLAGS, "left"))
    keys = ["locality_key", "property_type_key", "status_key", "builder_key", "config_key", "amenity_key"]
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(UNKNOWN_KEY).cast("bigint")) for k in keys})


def fact_listing_keys(grain: DataFrame, status: DataFrame, amenities: DataFrame,
                      dims: dict[str, DataFrame]) -> DataFrame:
    return resolve_keys(grain, status, amenities, dims).select(
        F.col("id").alias("property_id"), "config_type", "locality_key", "property_type_key",
        "status_key", "builder_key", "config_key", "amenity_key")


def fact_rows(properties: DataFrame, configurations: DataFrame, status: DataFrame, amenities: DataFrame,
              dims: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The listing fact without its own key: grain, dimension keys, measures, date keys and audit times."""
    stamp = loaded_at or dt.datetime.combine(as_of, dt.time())
    keyed = resolve_keys(fact_grain(properties, configurations), status, amenities, dims)
    return keyed.select(
        *[c.alias(n) for n, c in _measure_columns(as_of).items()],
        F.col("url").alias("listing_url"), "image_url", F.col("name").alias("property_name"),
        "locality_key", "property_type_key", "status_key", "builder_key", "config_key", "amenity_key",
        dates.ntz_literal(stamp).alias("created_timestamp"),
        dates.ntz_literal(stamp).alias("updated_timestamp"),
    )


def fact_listings(properties: DataFrame, configurations: DataFrame, status: DataFrame,
                  amenities: DataFrame, dims: dict[str, DataFrame], as_of: dt.date,
                  loaded_at: dt.datetime | None = None, layout: list[str] | None = None) -> DataFrame:
    """The listing fact with its key.

    With ``layout`` the rows are range-partitioned and sorted by those columns
    and the keys rise in that order, so the fact is shuffled and written once
    and its files hardly overlap; without it, dense keys follow (property,
    configuration).
    """
    rows = fact_rows(properties, configurations, status, amenities, dims, as_of, loaded_at)
    keyed = (clustered_keys(rows, "listing_key", layout) if layout
             else assign_keys(rows, "listing_key", ["property_id", "config_type"]))
    return keyed.select(*schemas.FACT_PROPERTY_LISTINGS.fieldNames())


def _measure_columns(as_of: dt.date) -> dict[str, Column]:
    """Fact measures over the grain columns: decimals round half up and give
    NULL on overflow; the average price falls back to the raw midpoint."""
    as_of_key = int(as_of.strftime("%Y%m%d"))
    raw_mid = (F.col("min_price").cast("decimal(20,0)") + F.col("max_price").cast("decimal(20,0)")) / 2
    posted_key = dates.date_key("posted_date")
    return {
        "property_id": F.col("id"),
        "config_type": F.col("config_type"),
        "date_key": F.coalesce(posted_key, F.lit(as_of_key)),
        "posted_date_key": posted_key,
        "possession_date_key": dates.date_key("possession_date"),
        "days_on_market": F.coalesce(F.datediff(F.lit(as_of), F.to_date("posted_date")), F.lit(0)),
        "currency": F.coalesce("currency", F.lit("INR")),
        "is_active_property": F.coalesce("is_active_property", F.lit(True)),
        "is_most_contacted": F.coalesce("is_most_contacted", F.lit(False)),
        "min_price": _dec(F.col("min_price"), 15, 2),
        "max_price": _dec(F.col("max_price"), 15, 2),
        "avg_price": F.when(F.col("property_price").isNull(), _dec(raw_mid, 15, 2)).otherwise(_dec(F.col("property_price"), 15, 2)),
        "price_per_sqft": _dec(F.col("avg_price_per_sqft"), 10, 2),
        "property_area_sqft": _dec(F.col("property_area_sqft"), 10, 2),
        "min_size": _dec(F.col("min_size"), 10, 2),
        "max_size": _dec(F.col("max_size"), 10, 2),
    }


def fact_nearby_places(places: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Places with a distance, with the distance as decimal(5,2) (NULL from
    1000 km) and an accessibility score."""
    return places.filter(F.col("distance_km").isNotNull()).select(
        F.col("id").alias("property_id"), "place_type", "place_name",
        _dec(F.col("distance_km"), 5, 2).alias("distance_km"),
        "travel_time_min",
        labels.accessibility_score("place_type", "distance_km", ignore_case).alias("accessibility_score"),
    )


# Reference SQL (DuckDB) for the places bridge, given the silver places as a
# relation named silver_places.
FACT_NEARBY_PLACES_FROM_SILVER_SQL = """
SELECT id AS property_id, place_type, place_name,
  TRY_CAST(distance_km AS DECIMAL(5,2)) AS distance_km, travel_time_min,
  CASE WHEN place_type IN ('Hospital', 'School', 'Metro Station') AND distance_km <= 2 THEN 10
       WHEN place_type IN ('Hospital', 'School', 'Metro Station') AND distance_km <= 5 THEN 8
       WHEN place_type IN ('Mall', 'Restaurant', 'Bank') AND distance_km <= 3 THEN 7
       WHEN distance_km <= 1 THEN 9
       WHEN distance_km <= 5 THEN 6
       WHEN distance_km <= 10 THEN 4
       ELSE 2 END AS accessibility_score
FROM silver_places WHERE distance_km IS NOT NULL
"""
# The bridge over the raw documents: the silver places reference, then the above.
FACT_NEARBY_PLACES_SQL = f"WITH silver_places AS ({SILVER_PLACES_SQL}) {FACT_NEARBY_PLACES_FROM_SILVER_SQL}"


def _fact_listing_measures_sql() -> str:
    from estateflow.plans.silver import SILVER_CONFIGURATIONS_SQL, SILVER_PROPERTIES_SQL

    key = "CAST(strftime({}, '%Y%m%d') AS INTEGER)"
    return f"""
WITH p AS ({SILVER_PROPERTIES_SQL}), c AS ({SILVER_CONFIGURATIONS_SQL})
SELECT p.id AS property_id, c.config_type,
  coalesce({key.format('p.posted_date')}, 20260101) AS date_key, {key.format('p.posted_date')} AS posted_date_key,
  {key.format('p.possession_date')} AS possession_date_key,
  coalesce(datediff('day', CAST(p.posted_date AS DATE), DATE '2026-01-01'), 0) AS days_on_market,
  coalesce(p.currency, 'INR') AS currency, coalesce(p.is_active_property, true) AS is_active_property,
  coalesce(p.is_most_contacted, false) AS is_most_contacted,
  TRY_CAST(p.min_price AS DECIMAL(15,2)) AS min_price, TRY_CAST(p.max_price AS DECIMAL(15,2)) AS max_price,
  coalesce(TRY_CAST(p.property_price AS DECIMAL(15,2)),
           TRY_CAST((CAST(p.min_price AS DECIMAL(20,0)) + CAST(p.max_price AS DECIMAL(20,0))) / 2 AS DECIMAL(15,2)))
    AS avg_price,
  TRY_CAST(p.avg_price_per_sqft AS DECIMAL(10,2)) AS price_per_sqft,
  TRY_CAST(p.property_area_sqft AS DECIMAL(10,2)) AS property_area_sqft,
  TRY_CAST(p.min_size AS DECIMAL(10,2)) AS min_size, TRY_CAST(p.max_size AS DECIMAL(10,2)) AS max_size
FROM p LEFT JOIN c ON p.id = c.id
"""


# Reference SQL (DuckDB) of the fact measures as of 2026-01-01.
FACT_LISTING_MEASURES_SQL = _fact_listing_measures_sql()
