"""Data-quality jobs and alternative cleaning rules around the silver layer:
the cleaning funnel, unparsed values, medians, lenient imputation, possession
dates from tags, price changes between scrapes and purging one city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estateflow import schemas
from estateflow.functions import dates, text
from estateflow.operators.aggregates import MEDIAN_ACCURACY, column_medians, median_values
from estateflow.operators.dedupe import latest_per_key, listing_version_order
from estateflow.operators.keys import assign_keys
from estateflow.operators.quality import audit_unparsed as audit_rows
from estateflow.plans import silver
from estateflow.session import materialize

POSSESSION_TAG = r"Possession: (\w+ \d{4})"
POSSESSION_TAG_FORMAT = "MMM yyyy"
DEFAULT_PURGED_CITY = "Bangalore"
FINE_MEDIAN_ACCURACY = 1_000_000


def row_funnel(bronze: DataFrame) -> DataFrame:
    """Rows left after each cleaning step: input, dedupe, price rule, location."""
    deduped = latest_per_key(bronze, ["id"], listing_version_order(), drop_null_keys=False)
    parsed = silver.with_parsed(deduped)
    price_ok = silver.price_consistent()
    steps = parsed.agg(
        F.count(F.lit(1)).alias("dedupe"),
        F.count_if(price_ok).alias("price_consistent"),
        F.count_if(price_ok & silver.has_location()).alias("required_fields"),
    )
    named = ["dedupe", "price_consistent", "required_fields"]
    left = steps.select(F.inline(F.array(*[
        F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step"), F.col(name).alias("rows"))
        for no, name in enumerate(named, 2)])))
    total = bronze.agg(F.count(F.lit(1)).alias("rows"))
    return total.select(F.lit(1).alias("step_no"), F.lit("input").alias("step"), "rows").unionByName(left)


def audit_unparsed(bronze: DataFrame) -> DataFrame:
    """(id, field, raw_value) for text that is present but did not parse."""
    parsed = silver.with_parsed(bronze, "_p_")
    p = {n: F.col("_p_" + n) for n in silver.PARSED}
    checks = {
        "price_display_value": (F.col("price_display_value"), p["min_price_val"].isNull() | p["max_price_val"].isNull()),
        "property_price": (F.col("property_price"), p["property_price"].isNull()),
        "avg_price_per_sqft": (F.col("avg_price_per_sqft"), p["avg_price_per_sqft"].isNull()),
        "property_area": (F.col("property_area"), p["property_area_sqft"].isNull()),
        "size_range": (F.col("size_range"), p["min_size"].isNull()),
        "posted_date": (F.col("posted_date"), p["posted_date"].isNull()),
        "possession_date": (F.col("possession_date"), p["possession_date"].isNull()),
        "latitude": (F.col("latitude"), p["latitude"].isNull()),
        "longitude": (F.col("longitude"), p["longitude"].isNull()),
        "bedrooms": (F.col("bedrooms"), p["bedrooms"].isNull()),
    }
    return audit_rows(parsed, checks)


def kept_before_fill(bronze: DataFrame, lenient: bool = False, sentinels: bool = True) -> DataFrame:
    return silver.cleaned_properties(bronze, sentinels).filter(silver.keep_rule(lenient))


def silver_column_medians(bronze: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """The medians silver uses to fill rate, price and sizes, over the kept rows."""
    return column_medians(kept_before_fill(bronze), silver.MEDIAN_FILLED, "median_", accuracy)


def purge_city(properties: DataFrame, city: str = DEFAULT_PURGED_CITY) -> DataFrame:
    """Every property except those whose city equals ``city`` exactly; NULL cities stay."""
    return properties.filter(~F.coalesce(F.col("city") == city, F.lit(False)))


def impute_by_type(bronze: DataFrame, as_of: dt.datetime, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Leniently cleaned properties with every gap filled by column type:
    text ``Unknown``; numbers (not coordinates, not bigint) their median, or
    -1 without any value; flags false; posting time ``as_of``; possession the
    date of the filled posting time."""
    rows = kept_before_fill(bronze, lenient=True, sentinels=False)
    fields = schemas.SILVER_PROPERTIES.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.IntegerType))
               and f.name not in ("latitude", "longitude")]
    med = median_values(rows, numeric, accuracy)
    posted = F.coalesce(F.col("posted_date"), dates.ntz_literal(as_of))
    fills = {}
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(c, F.lit("Unknown"))
        elif f.name in numeric:
            value = med[f.name] if med[f.name] is not None else -1
            fills[f.name] = F.coalesce(c, F.lit(value).cast(f.dataType))
        elif isinstance(f.dataType, T.BooleanType):
            fills[f.name] = F.coalesce(c, F.lit(False))
    fills["posted_date"] = posted
    fills["possession_date"] = F.coalesce(F.col("possession_date"), F.to_date(posted))
    return rows.withColumns(fills).select(*schemas.SILVER_PROPERTIES.fieldNames())


def impute_price_bounds(bronze: DataFrame, accuracy: int = FINE_MEDIAN_ACCURACY) -> DataFrame:
    """Fill a missing price bound from the other bound and the median max/min
    ratio, else the locality median, else the global median."""
    listings = materialize(silver.clean_properties(silver.dedupe_listings(bronze)).select(
        "id", "locality", "min_price_val", "max_price_val"))
    lo, hi = F.col("min_price_val"), F.col("max_price_val")
    ratio = F.try_divide(hi, lo)
    glob = listings.agg(
        F.percentile_approx(F.when(lo.isNotNull() & hi.isNotNull(), ratio), 0.5, accuracy).alias("r"),
        F.percentile_approx(lo, 0.5, accuracy).alias("g_min"),
        F.percentile_approx(hi, 0.5, accuracy).alias("g_max"),
    ).first()
    by_locality = listings.groupBy("locality").agg(
        F.percentile_approx(lo, 0.5, accuracy).alias("l_min"),
        F.percentile_approx(hi, 0.5, accuracy).alias("l_max"),
    )
    joined = listings.join(by_locality, listings["locality"].eqNullSafe(by_locality["locality"]), "left") \
        .drop(by_locality["locality"])
    r = F.lit(glob["r"]).cast("double")
    new_lo = F.coalesce(lo, F.when(hi.isNotNull() & r.isNotNull(), F.try_divide(hi, r)),
                        F.col("l_min"), F.lit(glob["g_min"]).cast("double"))
    new_hi = F.coalesce(hi, F.when(lo.isNotNull() & r.isNotNull(), lo * r),
                        F.col("l_max"), F.lit(glob["g_max"]).cast("double"))
    return joined.select(
        "id", "locality", new_lo.alias("min_price_val"), new_hi.alias("max_price_val"),
        (lo.isNull() & new_lo.isNotNull()).alias("min_imputed"),
        (hi.isNull() & new_hi.isNotNull()).alias("max_imputed"),
    )


def possession_from_tags(tags: DataFrame) -> DataFrame:
    """Latest ``Possession: Mar 2026`` date per id among its tags."""
    t = text.trim_spaces("tag")
    found = tags.filter(t.contains("Possession:")).select(
        "id", F.try_to_date(F.regexp_extract(t, POSSESSION_TAG, 1), POSSESSION_TAG_FORMAT).alias("d"))
    return found.groupBy("id").agg(F.max("d").alias("possession_date"))


def price_change_log(docs: DataFrame) -> DataFrame:
    """Price changes between consecutive scrapes of each project.

    Distinct versions get a dense sequence number in (id, scrape time, source
    file, posting text) order, and each version is joined to its successor on
    (id, sequence + 1). The join key is unique, so a project with a very long
    history spreads over many tasks instead of one window partition.
    """
    # Versions alike in these columns differ in nothing the log shows, and no
    # price changes between them, so only these columns are shuffled.
    versions = (docs.filter(F.col("id").isNotNull())
                .select("id", "scraped_at", "source_file", "posted_date", "min_price", "max_price").dropDuplicates())
    # Versions tied on the three keys are ordered by their prices, so the
    # output does not depend on which tied version comes first.
    order = [F.col("id"), F.col("scraped_at"), F.col("source_file"), F.col("posted_date"),
             F.col("min_price"), F.col("max_price")]
    seq = assign_keys(versions, "_seq", order, reserved=-1)
    prev = seq.select("id", (F.col("_seq") + 1).alias("_seq"), F.col("scraped_at").alias("from_scraped_at"),
                      F.col("min_price").alias("old_min_price"), F.col("max_price").alias("old_max_price"))
    pairs = seq.join(prev, ["id", "_seq"], "inner")
    changed = ~(F.col("old_min_price").eqNullSafe(F.col("min_price"))
                & F.col("old_max_price").eqNullSafe(F.col("max_price")))
    return pairs.filter(changed).select(
        "id", "from_scraped_at", F.col("scraped_at").alias("to_scraped_at"), "old_min_price",
        F.col("min_price").alias("new_min_price"), "old_max_price", F.col("max_price").alias("new_max_price"))


# Reference SQL (DuckDB, over a view named listing_docs) for possession dates
# read from tags.
POSSESSION_FROM_TAGS_SQL = r"""
WITH tags AS (SELECT id, trim(unnest(property_tags), ' ') AS tag FROM listing_docs)
SELECT id, max(CAST(try_strptime(regexp_extract(tag, 'Possession: (\w+ \d{4})', 1), '%b %Y') AS DATE))
  AS possession_date
FROM tags WHERE contains(tag, 'Possession:') GROUP BY id
"""


def _row_funnel_sql() -> str:
    from estateflow.plans.bronze import BRONZE_PROPERTIES_WITH_SOURCE_SQL
    from estateflow.plans.silver import _TIEBREAK, _parsed_sql

    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TIEBREAK}) AS _rank
                 FROM ({BRONZE_PROPERTIES_WITH_SOURCE_SQL})) WHERE _rank = 1
), parsed AS ({_parsed_sql('latest')})
SELECT 1 AS step_no, 'input' AS step, count(*) AS rows FROM listing_docs
UNION ALL SELECT 2, 'dedupe', count(*) FROM parsed
UNION ALL SELECT 3, 'price_consistent', count(*) FILTER (WHERE min_price_val <= max_price_val) FROM parsed
UNION ALL SELECT 4, 'required_fields', count(*) FILTER (
  WHERE min_price_val <= max_price_val AND id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
  FROM parsed
"""


# Reference SQL (DuckDB) of the cleaning funnel over the raw documents.
ROW_FUNNEL_SQL = _row_funnel_sql()


def _audit_unparsed_sql() -> str:
    from estateflow.plans.bronze import BRONZE_PROPERTIES_SQL
    from estateflow.plans.silver import _parsed_sql

    # Failure conditions on the parsed values, per raw text field.
    checks = {
        "price_display_value": "min_price_val IS NULL OR max_price_val IS NULL",
        "property_price": "property_price IS NULL", "avg_price_per_sqft": "avg_price_per_sqft IS NULL",
        "property_area": "property_area_sqft IS NULL", "size_range": "min_size IS NULL",
        "posted_date": "posted_date IS NULL", "possession_date": "possession_date IS NULL",
        "latitude": "latitude IS NULL", "longitude": "longitude IS NULL", "bedrooms": "bedrooms IS NULL",
    }
    raw_copies = ", ".join(f"{f} AS _raw_{f}" for f in checks)
    parts = [f"SELECT id, '{f}' AS field, _raw_{f} AS raw_value FROM parsed "
             f"WHERE _raw_{f} IS NOT NULL AND ({failed})" for f, failed in checks.items()]
    return (f"WITH raw AS (SELECT *, {raw_copies} FROM ({BRONZE_PROPERTIES_SQL})), "
            f"parsed AS ({_parsed_sql('raw')}) " + " UNION ALL ".join(parts))


# Reference SQL (DuckDB) of the unparsed-value audit over the raw documents.
AUDIT_UNPARSED_SQL = _audit_unparsed_sql()


def _impute_price_bounds_sql() -> str:
    from estateflow.plans.silver import CLEANED_PROPERTIES_SQL

    return f"""
WITH l AS (SELECT id, locality, min_price_val AS lo, max_price_val AS hi FROM ({CLEANED_PROPERTIES_SQL})),
g AS (SELECT quantile_disc(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND lo <> 0 THEN hi / lo END, 0.5) AS r,
             quantile_disc(lo, 0.5) AS g_min, quantile_disc(hi, 0.5) AS g_max FROM l),
loc AS (SELECT locality, quantile_disc(lo, 0.5) AS l_min, quantile_disc(hi, 0.5) AS l_max FROM l GROUP BY locality),
f AS (
  SELECT l.id, l.locality, l.lo, l.hi,
    coalesce(l.lo, CASE WHEN l.hi IS NOT NULL AND g.r IS NOT NULL AND g.r <> 0 THEN l.hi / g.r END,
             loc.l_min, g.g_min) AS new_lo,
    coalesce(l.hi, CASE WHEN l.lo IS NOT NULL AND g.r IS NOT NULL THEN l.lo * g.r END, loc.l_max, g.g_max) AS new_hi
  FROM l CROSS JOIN g LEFT JOIN loc ON l.locality IS NOT DISTINCT FROM loc.locality
)
SELECT id, locality, new_lo AS min_price_val, new_hi AS max_price_val,
  lo IS NULL AND new_lo IS NOT NULL AS min_imputed, hi IS NULL AND new_hi IS NOT NULL AS max_imputed
FROM f
"""


# Reference SQL (DuckDB) of the price-bound imputation, with exact medians.
IMPUTE_PRICE_BOUNDS_SQL = _impute_price_bounds_sql()


# Reference SQL (DuckDB) of the price changes between consecutive scrapes.
PRICE_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT id, scraped_at, source_file, posted_date, min_price, max_price
  FROM (SELECT DISTINCT * FROM listing_docs) WHERE id IS NOT NULL
), paired AS (
  SELECT id, scraped_at,
    lag(scraped_at) OVER w AS from_scraped_at, lag(min_price) OVER w AS old_min_price,
    lag(max_price) OVER w AS old_max_price, min_price, max_price, row_number() OVER w AS n
  FROM v
  WINDOW w AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST, source_file NULLS FIRST, posted_date NULLS FIRST,
               min_price NULLS FIRST, max_price NULLS FIRST)
)
SELECT id, from_scraped_at, scraped_at AS to_scraped_at, old_min_price, min_price AS new_min_price,
  old_max_price, max_price AS new_max_price
FROM paired
WHERE n > 1 AND (old_min_price IS DISTINCT FROM min_price OR old_max_price IS DISTINCT FROM max_price)
"""
