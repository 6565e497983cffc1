"""Silver layer: cleaned, typed and deduplicated listings and their children."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.functions import amounts, dates, labels, text
from estateflow.operators.aggregates import STATUS_TAGS, TRACKED_AMENITIES, fill_with_medians, value_flags
from estateflow.operators.dedupe import latest_per_key, listing_version_order
from estateflow.session import materialize

TITLE_CASED = ["region", "city", "state", "locality", "seller_type", "seller_name"]
MEDIAN_FILLED = ["avg_price_per_sqft", "property_price", "min_size", "max_size"]
# Sentinels for gaps that are not filled with a median.
MISSING_COUNT = -1
MISSING_TEXT = ""


def parsed_columns(df: DataFrame) -> dict[str, Column]:
    """Typed values parsed from the bronze text columns, as single expressions.

    Handy for inspecting one value; whole tables go through :func:`with_parsed`,
    which computes the same values in stages.
    """
    lo, hi = amounts.parse_price_range("price_display_value")
    size_lo, size_hi = amounts.parse_size_range("size_range")
    posted = dates.parse_posted("posted_date")
    return {
        "min_price_val": lo,
        "max_price_val": hi,
        "property_price": amounts.parse_amount("property_price"),
        "avg_price_per_sqft": amounts.parse_unit_price("avg_price_per_sqft"),
        "property_area_sqft": amounts.parse_area("property_area"),
        "min_size": size_lo,
        "max_size": size_hi,
        "latitude": amounts.to_number("latitude"),
        "longitude": amounts.to_number("longitude"),
        "bedrooms": amounts.truncate_to_int("bedrooms"),
        "posted_date": posted,
        "possession_date": dates.parse_possession("possession_date", posted),
        "is_active_property": labels.parse_bool_text("is_active_property"),
        "is_most_contacted": labels.parse_bool_text("is_most_contacted"),
        "seller_is_paid": labels.parse_bool_text("seller_is_paid"),
    }


PARSED = ["min_price_val", "max_price_val", "property_price", "avg_price_per_sqft", "property_area_sqft",
          "min_size", "max_size", "latitude", "longitude", "bedrooms", "posted_date", "possession_date",
          "is_active_property", "is_most_contacted", "seller_is_paid"]


def with_parsed(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the parsed values (named ``prefix + name``) to bronze listing rows.

    Parsing is staged (text, then casts, then checks) so that every regular
    expression and cast runs once per value; see :func:`amounts.with_amounts`.
    The posting time is parsed once and reused for the possession fallback.
    """
    staged = df.withColumns({
        "_price_parts": F.split("price_display_value", "-", -1),
        "_size_parts": F.split(F.regexp_replace("size_range", r"sq\.ft\.?", ""), "-", -1),
        "_posted": dates.parse_posted("posted_date"),
    })
    two = F.size("_price_parts") == 2
    staged = amounts.with_amounts(staged, {
        "_min": F.get(F.col("_price_parts"), 0),
        "_max": F.get(F.col("_price_parts"), 1),
        "_pp": F.col("property_price"),
        "_rate": F.substring_index("avg_price_per_sqft", "/", 1),
    }, keep_null={"_min": ~two, "_max": ~two})
    staged = amounts.with_numbers(staged, {
        "_lat": F.col("latitude"),
        "_lon": F.col("longitude"),
        "_bed": F.col("bedrooms"),
        "_size_lo": F.get(F.col("_size_parts"), 0),
        "_size_hi": F.get(F.col("_size_parts"), 1),
        "_area": F.regexp_extract("property_area", r"[0-9.]+", 0),
    }, as_int=("_bed",))
    values = {
        "min_price_val": F.col("_min"),
        "max_price_val": F.col("_max"),
        "property_price": F.col("_pp"),
        "avg_price_per_sqft": F.col("_rate"),
        "property_area_sqft": F.col("_area"),
        "min_size": F.col("_size_lo"),
        "max_size": F.col("_size_hi"),
        "latitude": F.col("_lat"),
        "longitude": F.col("_lon"),
        "bedrooms": F.col("_bed"),
        "posted_date": F.col("_posted"),
        "possession_date": dates.parse_possession("possession_date", F.col("_posted")),
        "is_active_property": labels.parse_bool_text("is_active_property"),
        "is_most_contacted": labels.parse_bool_text("is_most_contacted"),
        "seller_is_paid": labels.parse_bool_text("seller_is_paid"),
    }
    temps = ["_price_parts", "_size_parts", "_posted", "_min", "_max", "_pp", "_rate", "_lat", "_lon", "_bed",
             "_size_lo", "_size_hi", "_area"]
    return staged.withColumns({prefix + n: c for n, c in values.items()}).drop(*temps)


def parse_listing_values(bronze: DataFrame) -> DataFrame:
    """Numbers, dates and flags parsed from bronze listing text, one row per row."""
    return with_parsed(bronze, "_p_").select(
        "id", *[F.col("_p_" + n).alias(n) for n in PARSED])


def clean_properties(bronze: DataFrame) -> DataFrame:
    """Trimmed, parsed and title-cased listings with the description cleaned,
    before any filter or fill. Raw text columns that were parsed are replaced."""
    trimmed = text.trim_string_columns(bronze)
    parsed = with_parsed(trimmed)
    return parsed.withColumns({
        **{c: text.title_case(c) for c in TITLE_CASED},
        "description_clean": text.strip_html("description"),
    })


def dedupe_listings(bronze: DataFrame, source: tuple[str, ...] = ("scraped_at", "source_file")) -> DataFrame:
    """One row per non-NULL id: the latest version by posting text and the
    ``source`` columns."""
    return latest_per_key(bronze, ["id"], listing_version_order(source))


def price_consistent() -> Column:
    return (F.col("min_price_val").isNotNull() & F.col("max_price_val").isNotNull()
            & (F.col("min_price_val") <= F.col("max_price_val")))


def price_lenient() -> Column:
    """Drop only rows whose two known bounds are reversed."""
    return ~F.coalesce(F.col("min_price_val") > F.col("max_price_val"), F.lit(False))


def has_location() -> Column:
    return F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def fill_sentinels(df: DataFrame) -> DataFrame:
    return df.fillna({"bedrooms": MISSING_COUNT, "bathrooms": MISSING_COUNT}).fillna(
        {"brochure_url": MISSING_TEXT, "image_url": MISSING_TEXT, "description_clean": MISSING_TEXT})


def to_silver_schema(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER_PROPERTIES.fields])


def latest_cleaned(bronze: DataFrame, sentinels: bool = True,
                   source: tuple[str, ...] = ("scraped_at", "source_file")) -> DataFrame:
    """The latest version of each listing, cleaned and typed, before the price
    and location rules; each depends on its own project alone."""
    cleaned = clean_properties(dedupe_listings(bronze, source))
    return to_silver_schema(fill_sentinels(cleaned) if sentinels else cleaned)


def keep_and_fill(cleaned: DataFrame, lenient: bool = False) -> DataFrame:
    """Silver properties of written, cleaned listings: those that pass the
    rules, their gaps filled with medians."""
    return fill_with_medians(cleaned.filter(keep_rule(lenient)), MEDIAN_FILLED)


def cleaned_properties(bronze: DataFrame, sentinels: bool = True) -> DataFrame:
    """Deduplicated, cleaned and typed listings in the silver layout, with the
    sentinel fills applied but before the price and location rules.

    The result is materialised: the medians are taken over the kept rows and
    the fill then reuses them, and filtering materialised columns keeps the
    parse expressions out of the filter condition.
    """
    return materialize(latest_cleaned(bronze, sentinels))


def keep_rule(lenient: bool = False) -> Column:
    rule = price_lenient() if lenient else price_consistent()
    return rule & has_location()


def silver_properties(bronze: DataFrame, lenient: bool = False) -> DataFrame:
    """Bronze listings to silver properties, one per id: cleaned, filtered on
    price and location, and gaps filled with medians over the kept rows."""
    return keep_and_fill(cleaned_properties(bronze), lenient)


def silver_configurations(configs: DataFrame) -> DataFrame:
    """Distinct configurations with lakh price bounds, type and category."""
    distinct = configs.select("id", "config_type", "price_range").distinct()
    lo, hi = amounts.parse_lakh_range("price_range")
    return distinct.select(
        "id",
        labels.config_type_from_key("config_type").alias("config_type"),
        labels.config_category_from_key("config_type").alias("config_category"),
        lo.alias("min_price_lakhs"),
        hi.alias("max_price_lakhs"),
    )


def silver_status(tags: DataFrame) -> DataFrame:
    """Five status flags per id that has tags."""
    return value_flags(tags, "id", "tag", STATUS_TAGS).select(*schemas.SILVER_STATUS.fieldNames())


def silver_amenities(amenities: DataFrame) -> DataFrame:
    """Five amenity flags per id that has society amenities."""
    return value_flags(amenities, "id", "amenity", TRACKED_AMENITIES).select(
        *schemas.SILVER_AMENITIES.fieldNames())


def normalize_places(places: DataFrame) -> DataFrame:
    """Lower-cased type, trimmed name, distance rounded half up from its
    written decimal value, travel time truncated (-1 when unknown)."""
    distance = F.round(text.strip_unicode("distance_km").try_cast("decimal(38,18)"), 2).cast("double")
    timed = amounts.with_numbers(places, {"_minutes": F.col("travel_time_min")}, as_int=("_minutes",))
    return timed.select(
        "id",
        F.lower(text.trim_spaces("place_type")).alias("place_type"),
        text.trim_spaces("place_name").alias("place_name"),
        distance.alias("distance_km"),
        F.coalesce(F.col("_minutes"), F.lit(MISSING_COUNT)).alias("travel_time_min"),
    )


def silver_places(places: DataFrame) -> DataFrame:
    """Cleaned places, one per (id, type, name, distance); the largest travel
    time of a group wins, so a known time beats -1."""
    return (normalize_places(places)
            .groupBy("id", "place_type", "place_name", "distance_km")
            .agg(F.max("travel_time_min").alias("travel_time_min")))


# Reference SQL (DuckDB, over a view named listing_docs) for the silver child
# tables. Tags and amenities compare exactly after trimming spaces; places
# round the written distance half up and truncate travel times.
_TAGS = "SELECT id, unnest(property_tags) AS tag FROM listing_docs"
SILVER_STATUS_SQL = f"""
SELECT id,
  coalesce(bool_or(trim(tag, ' ') = 'RERA Approved'), false) AS is_rera_approved,
  coalesce(bool_or(trim(tag, ' ') = 'New Booking'), false) AS is_new_booking,
  coalesce(bool_or(trim(tag, ' ') = 'Under Construction'), false) AS is_under_construction,
  coalesce(bool_or(trim(tag, ' ') = 'Ready to Move'), false) AS is_ready_to_move,
  coalesce(bool_or(trim(tag, ' ') = 'Project'), false) AS has_project_tag
FROM ({_TAGS}) GROUP BY id
"""

_SOCIETY = """
SELECT id, unnest(society[-1].data) AS amenity FROM (
  SELECT id, list_filter(details.amenities,
           lambda b: b.type IS NOT NULL AND replace(lower(b.type), ' ', '_') = 'society_amenities') AS society
  FROM listing_docs) WHERE len(society) > 0
"""
SILVER_AMENITIES_SQL = f"""
SELECT id,
  coalesce(bool_or(trim(amenity, ' ') = 'Gated Community'), false) AS has_gated_community,
  coalesce(bool_or(trim(amenity, ' ') = 'Gym'), false) AS has_gym,
  coalesce(bool_or(trim(amenity, ' ') = 'Lift'), false) AS has_lift,
  coalesce(bool_or(trim(amenity, ' ') = 'Parking'), false) AS has_parking,
  coalesce(bool_or(trim(amenity, ' ') = 'Pool'), false) AS has_pool
FROM ({_SOCIETY}) GROUP BY id
"""

# Unicode white space, for trimming text read as numbers.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\p{Zs}\x{85}\x{2028}\x{2029}]"
SILVER_PLACES_SQL = f"""
WITH places AS (
  SELECT id, p.establishmentType AS t, p.name AS n, p.distance AS d, p.duration AS m
  FROM (SELECT id, unnest(near_by_places) AS p FROM listing_docs)
), cleaned AS (
  SELECT id, lower(trim(t, ' ')) AS place_type, trim(n, ' ') AS place_name,
    CAST(round(TRY_CAST(regexp_replace(d, '^{_WS}+|{_WS}+$', '', 'g') AS DECIMAL(38,18)), 2) AS DOUBLE)
      AS distance_km,
    TRY_CAST(regexp_replace(m, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) AS minutes
  FROM places
)
SELECT id, place_type, place_name, distance_km,
  max(coalesce(CASE WHEN isfinite(minutes) THEN TRY_CAST(trunc(minutes) AS INTEGER) END, -1)) AS travel_time_min
FROM cleaned GROUP BY id, place_type, place_name, distance_km
"""



def _title(expr: str) -> str:
    """Per space-separated word: first character upper case, the rest lower."""
    return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def _lakhs(expr: str) -> str:
    s = f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"
    crore = f"regexp_replace(replace({s}, 'Cr', ''), '^{_WS}+|{_WS}+$', '', 'g')"
    lakh = f"regexp_replace(replace({s}, 'L', ''), '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN contains({s}, 'Cr') THEN CAST(TRY_CAST({crore} AS DECIMAL(38,10)) * 100 AS DOUBLE) "
            f"WHEN contains({s}, 'L') AND isfinite(TRY_CAST({lakh} AS DOUBLE)) THEN TRY_CAST({lakh} AS DOUBLE) END")


def _silver_configurations_sql() -> str:
    from estateflow.plans.bronze import BRONZE_CONFIGS_SQL

    return f"""
WITH c AS (SELECT DISTINCT id, config_type AS k, price_range FROM ({BRONZE_CONFIGS_SQL})),
t AS (SELECT id, k, string_split(k, '_') AS tok, list_position(string_split(k, '_'), 'bhk') AS pos,
             string_split(price_range, '-') AS parts FROM c)
SELECT id,
  CASE WHEN pos > 1 THEN tok[pos - 1] || ' BHK' WHEN tok[1] = 'studio' THEN 'Studio' ELSE 'Other' END
    AS config_type,
  CASE WHEN pos = len(tok) THEN 'Unknown'
       WHEN pos > 0 THEN {_title("array_to_string(tok[pos + 1:], ' ')")}
       WHEN tok[1] = 'studio' AND len(tok) > 1 THEN {_title("array_to_string(tok[2:], ' ')")}
       ELSE {_title("array_to_string(tok, ' ')")} END AS config_category,
  {_lakhs('parts[1]')} AS min_price_lakhs,
  CASE WHEN len(parts) >= 2 THEN {_lakhs('parts[2]')} ELSE {_lakhs('parts[1]')} END AS max_price_lakhs
FROM t
"""


# Reference SQL (DuckDB) for the cleaned configurations over the raw documents.
SILVER_CONFIGURATIONS_SQL = _silver_configurations_sql()


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _finite_sql(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def _number_sql(expr: str) -> str:
    return _finite_sql(f"TRY_CAST({_strip_sql(expr)} AS DOUBLE)")


def _amount_sql(expr: str) -> str:
    """Rupees from text, as :func:`estateflow.functions.amounts.parse_amount`."""
    s = _strip_sql(f"replace(replace({expr}, '₹', ''), ',', '')")
    lead = f"'^([0-9.]+){_WS}*([KkLl]|[Cc]r)?'"
    num = f"regexp_extract({s}, {lead}, 1)"
    unit = f"lower(regexp_extract({s}, {lead}, 2))"

    def scaled(factor: int) -> str:
        return f"CAST(TRY_CAST({num} AS DECIMAL(38,10)) * {factor} AS DOUBLE)"

    value = (f"CASE WHEN regexp_matches({s}, '^[0-9.]') THEN CASE {unit} WHEN 'k' THEN {scaled(10**3)} "
             f"WHEN 'l' THEN {scaled(10**5)} WHEN 'cr' THEN {scaled(10**7)} ELSE TRY_CAST({num} AS DOUBLE) END "
             f"ELSE TRY_CAST({s} AS DOUBLE) END")
    return _finite_sql(value)


def _parsed_sql(relation: str) -> str:
    """Parsed values added to the rows of ``relation`` (bronze parent columns)."""
    parts = "string_split(price_display_value, '-')"
    sizes = r"string_split(regexp_replace(size_range, 'sq\.ft\.?', '', 'g'), '-')"
    posted = "try_strptime(posted_date, '%Y-%m-%dT%H:%M:%SZ')"
    return f"""
SELECT * REPLACE (
  {_amount_sql('property_price')} AS property_price,
  {_amount_sql("split_part(avg_price_per_sqft, '/', 1)")} AS avg_price_per_sqft,
  {_number_sql('latitude')} AS latitude, {_number_sql('longitude')} AS longitude,
  TRY_CAST(trunc({_number_sql('bedrooms')}) AS INTEGER) AS bedrooms,
  {posted} AS posted_date,
  CASE WHEN possession_date IS NOT NULL THEN CAST(try_strptime(possession_date, '%b, %Y') AS DATE)
       ELSE CAST({posted} AS DATE) END AS possession_date,
  CASE lower(is_active_property) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active_property,
  CASE lower(is_most_contacted) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_most_contacted,
  CASE lower(seller_is_paid) WHEN 'true' THEN true WHEN 'false' THEN false END AS seller_is_paid),
  CASE WHEN len({parts}) = 2 THEN {_amount_sql(f'{parts}[1]')} END AS min_price_val,
  CASE WHEN len({parts}) = 2 THEN {_amount_sql(f'{parts}[2]')} END AS max_price_val,
  {_finite_sql("TRY_CAST(regexp_extract(property_area, '[0-9.]+', 0) AS DOUBLE)")} AS property_area_sqft,
  {_number_sql(f'{sizes}[1]')} AS min_size, {_number_sql(f'{sizes}[2]')} AS max_size
FROM {relation}
"""


def _parse_listing_values_sql() -> str:
    from estateflow.plans.bronze import BRONZE_PROPERTIES_SQL

    return (f"SELECT id, {', '.join(PARSED)} FROM ({_parsed_sql(f'({BRONZE_PROPERTIES_SQL})')})")


# Reference SQL (DuckDB) of parse_listing_values over the raw documents.
PARSE_LISTING_VALUES_SQL = _parse_listing_values_sql()

_TEXT = ["id", "name", "subtitle", "description", "posted_date", "is_active_property", "is_most_contacted",
         "price_display_value", "emi", "from_url", "address", "long_address", "city", "locality", "region",
         "state", "latitude", "longitude", "currency", "property_area", "property_price", "bedrooms",
         "avg_price_per_sqft", "possession_date", "size_range", "seller_name", "seller_type", "seller_phone",
         "seller_is_paid", "brochure_url", "image_url", "url", "source_file"]
# Version order of a listing, then every other column, as the Spark dedupe.
_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "posted_date", "scraped_at", "source_file", "name", "subtitle", "description", "is_active_property",
    "is_most_contacted", "price_display_value", "emi", "from_url", "address", "long_address", "city",
    "locality", "region", "state", "latitude", "longitude", "currency", "property_area", "property_price",
    "bedrooms", "avg_price_per_sqft", "possession_date", "size_range", "seller_name", "seller_type",
    "seller_phone", "seller_is_paid", "brochure_url", "image_url", "url", "min_price", "max_price",
    "bathrooms"])


def _cleaned_properties_sql() -> str:
    """Deduplicated, trimmed, parsed and title-cased listings, before any
    filter or fill, with description_clean added."""
    from estateflow.plans.bronze import BRONZE_PROPERTIES_WITH_SOURCE_SQL

    trimmed = ", ".join(f"trim({c}, ' ') AS {c}" for c in _TEXT)
    clean = _strip_sql(f"regexp_replace(regexp_replace(description, '<[^\\n]*?>', '', 'g'), '{_WS}+', ' ', 'g')")
    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TIEBREAK}) AS _rank
                 FROM ({BRONZE_PROPERTIES_WITH_SOURCE_SQL}) WHERE id IS NOT NULL) WHERE _rank = 1
), trimmed AS (
  SELECT * REPLACE ({trimmed}) FROM latest
), parsed AS ({_parsed_sql('trimmed')})
SELECT * REPLACE ({", ".join(f"{_title(c)} AS {c}" for c in TITLE_CASED)}), {clean} AS description_clean
FROM parsed
"""


def _kept_properties_sql(lenient: bool = False, sentinels: bool = True) -> str:
    price = ("NOT coalesce(min_price_val > max_price_val, false)" if lenient else
             "min_price_val IS NOT NULL AND max_price_val IS NOT NULL AND min_price_val <= max_price_val")
    fills = ("coalesce(bedrooms, -1) AS bedrooms, coalesce(bathrooms, -1) AS bathrooms, "
             "coalesce(brochure_url, '') AS brochure_url, coalesce(image_url, '') AS image_url, "
             "coalesce(description_clean, '') AS description_clean")
    select = f"SELECT * REPLACE ({fills})" if sentinels else "SELECT *"
    return (f"{select} FROM ({_cleaned_properties_sql()}) "
            f"WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND {price}")


# Reference SQL (DuckDB): silver properties before the median fill, with every
# column the fill does not touch exact. Reports that read only those columns
# are stated over it.
KEPT_PROPERTIES_SQL = _kept_properties_sql()


def _filled_properties_sql(kept_sql: str) -> str:
    """Silver properties in the silver column order: the kept rows with the
    four gap columns filled by their exact lower median over those rows, one
    of the values the approximate median may return."""
    from estateflow import schemas

    fills = ", ".join(f"coalesce({c}, (SELECT quantile_disc({c}, 0.5) FROM kept)) AS {c}" for c in MEDIAN_FILLED)
    cols = ", ".join(schemas.SILVER_PROPERTIES.fieldNames())
    return f"WITH kept AS ({kept_sql}) SELECT {cols} FROM (SELECT * REPLACE ({fills}) FROM kept)"


# Reference SQL (DuckDB) of silver properties over the raw documents, and of
# the same cleaning with the lenient price rule.
SILVER_PROPERTIES_SQL = _filled_properties_sql(KEPT_PROPERTIES_SQL)
FILTER_PRICE_LENIENT_SQL = _filled_properties_sql(_kept_properties_sql(lenient=True))
CLEANED_PROPERTIES_SQL = _cleaned_properties_sql()

# The medians silver fills gaps with (exact lower medians, one admissible answer).
COLUMN_MEDIANS_SQL = f"""
WITH kept AS ({KEPT_PROPERTIES_SQL})
SELECT {", ".join(f"CAST(quantile_disc({c}, 0.5) AS DOUBLE) AS median_{c}" for c in MEDIAN_FILLED)} FROM kept
"""


def _impute_by_type_sql() -> str:
    from estateflow import schemas
    from pyspark.sql import types as T

    fills = []
    for f in schemas.SILVER_PROPERTIES.fields:
        if isinstance(f.dataType, T.StringType):
            fills.append(f"coalesce({f.name}, 'Unknown') AS {f.name}")
        elif isinstance(f.dataType, (T.DoubleType, T.IntegerType)) and f.name not in ("latitude", "longitude"):
            cast = "DOUBLE" if isinstance(f.dataType, T.DoubleType) else "INTEGER"
            fills.append(f"coalesce({f.name}, CAST(coalesce((SELECT quantile_disc({f.name}, 0.5) FROM rows), -1) "
                         f"AS {cast})) AS {f.name}")
        elif isinstance(f.dataType, T.BooleanType):
            fills.append(f"coalesce({f.name}, false) AS {f.name}")
    posted = "coalesce(posted_date, TIMESTAMP '2026-01-01 00:00:00')"
    fills.append(f"{posted} AS posted_date")
    fills.append(f"coalesce(possession_date, CAST({posted} AS DATE)) AS possession_date")
    cols = ", ".join(schemas.SILVER_PROPERTIES.fieldNames())
    return (f"WITH rows AS ({_kept_properties_sql(lenient=True, sentinels=False)}) "
            f"SELECT {cols} FROM (SELECT * REPLACE ({', '.join(fills)}) FROM rows)")


# Type-based gap filling of the leniently kept rows, as of 2026-01-01.
IMPUTE_BY_TYPE_SQL = _impute_by_type_sql()
