"""The main chain: scraped listings to bronze, silver and the gold star schema.

Every layer is written once and the next layer reads the written tables, so
each step starts from committed data (a lost executor costs at most the
current step) and a rerun can start from the top: dimensions only gain
members they lack, and facts replace the previous version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.operators import nested
from estateflow.operators.keys import UNKNOWN_KEY, match_rows
from estateflow.operators.quality import row_counts
from estateflow.plans import bronze, gold, silver
from estateflow.session import run_concurrently, spread
from estateflow.sources.tables import TableStore

SILVER_TABLES = ["properties", "property_configurations", "property_status", "property_amenities",
                 "property_nearby_places"]
DIMENSIONS = ["dim_date", "dim_city", "dim_locality", "dim_property_type", "dim_property_status",
              "dim_builder", "dim_configuration", "dim_amenities"]
FACTS = ["fact_property_listings", "fact_property_nearby_places"]
GOLD_TABLES = DIMENSIONS + FACTS
DIM_SCHEMAS = {
    "dim_date": schemas.DIM_DATE, "dim_city": schemas.DIM_CITY, "dim_locality": schemas.DIM_LOCALITY,
    "dim_property_type": schemas.DIM_PROPERTY_TYPE, "dim_property_status": schemas.DIM_PROPERTY_STATUS,
    "dim_builder": schemas.DIM_BUILDER, "dim_configuration": schemas.DIM_CONFIGURATION,
    "dim_amenities": schemas.DIM_AMENITIES,
}
FACT_LAYOUT = ["date_key", "locality_key"]
SOURCE_COLUMNS = ("scraped_at", "source_file")
FLAT_TABLE, CLEANED_TABLE = "flat_listings", "cleaned_properties"


class StopRequested(RuntimeError):
    """Raised by a step hook to stop the chain (used to rehearse restarts)."""


def _step(name: str, hook: Callable[[str], None] | None) -> None:
    if hook is not None:
        hook(name)


def load_bronze_silver(raw: DataFrame, store: TableStore,
                       hook: Callable[[str], None] | None = None) -> dict[str, DataFrame]:
    """Write the five bronze and five silver tables; return the silver ones."""
    return load_layers(nested.flatten_listings(spread(raw), SOURCE_COLUMNS), store, hook)


def load_layers(flat: DataFrame, store: TableStore, hook: Callable[[str], None] | None = None,
                source: tuple[str, ...] = SOURCE_COLUMNS) -> dict[str, DataFrame]:
    """Write the bronze and silver tables of flat listings; return the silver ones.

    ``source`` names the columns that order versions with the same posting
    text. Two more tables keep what later updates start from: every flat
    listing with its source, and the cleaned listings before any fill.
    """
    flat = store.overwrite(FLAT_TABLE, flat)
    tables = bronze.bronze_tables(flat).by_name()
    run_concurrently({name: (lambda df=df, name=name: store.overwrite(name, df)) for name, df in tables.items()},
                     hook)
    parent = nested.bronze_parent(flat, source)
    built = {
        "properties": lambda: silver.keep_and_fill(
            store.overwrite(CLEANED_TABLE, silver.latest_cleaned(parent, source=source))),
        "property_configurations": lambda: silver.silver_configurations(store.read("df_config")),
        "property_status": lambda: silver.silver_status(store.read("df_tags")),
        "property_amenities": lambda: silver.silver_amenities(store.read("df_amenities")),
        "property_nearby_places": lambda: silver.silver_places(store.read("df_places")),
    }
    return run_concurrently({name: (lambda b=build, n=name: store.overwrite(n, b())) for name, build in built.items()},
                            hook)


def _current(store: TableStore, name: str) -> DataFrame:
    return store.read(name, DIM_SCHEMAS[name])


def load_dimensions(silver_tables: dict[str, DataFrame], catalog: DataFrame, store: TableStore,
                    hook: Callable[[str], None] | None = None) -> dict[str, DataFrame]:
    """Append new members to each dimension. The dimensions are independent
    except that localities reference cities, so all but the locality
    dimension load concurrently, then the localities."""
    spark = catalog.sparkSession
    props = silver_tables["properties"]

    def add(name: str, members: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return lambda: store.append(name, members().select(*DIM_SCHEMAS[name].fieldNames()))

    def configurations() -> DataFrame:
        if not store.exists("dim_configuration"):
            store.overwrite("dim_configuration", catalog.select(*schemas.DIM_CONFIGURATION.fieldNames()))
        return gold.dim_configuration(silver_tables["property_configurations"], _current(store, "dim_configuration"))

    run_concurrently({
        "dim_date": add("dim_date", lambda: gold.dim_date(spark, _current(store, "dim_date"))),
        "dim_city": add("dim_city", lambda: gold.dim_city(props, _current(store, "dim_city"))),
        "dim_property_type": add("dim_property_type",
                                 lambda: gold.dim_property_type(spark, _current(store, "dim_property_type"))),
        "dim_property_status": add("dim_property_status", lambda: gold.dim_property_status(
            silver_tables["property_status"], _current(store, "dim_property_status"))),
        "dim_builder": add("dim_builder", lambda: gold.dim_builder(props, _current(store, "dim_builder"))),
        "dim_configuration": add("dim_configuration", configurations),
        "dim_amenities": add("dim_amenities", lambda: gold.dim_amenities(
            silver_tables["property_amenities"], _current(store, "dim_amenities"))),
    }, hook)
    _step("dim_locality", hook)
    # A city that no property supports any more keeps its row, but gets no new localities.
    cities = match_rows(_current(store, "dim_city"), gold.city_members(props), "left_semi")
    add("dim_locality", lambda: gold.dim_locality(props, cities, _current(store, "dim_locality")))()
    return {name: _current(store, name) for name in DIMENSIONS}


def load_facts(silver_tables: dict[str, DataFrame], dims: dict[str, DataFrame], store: TableStore,
               as_of: dt.date, hook: Callable[[str], None] | None = None) -> dict[str, DataFrame]:
    """Replace both fact tables; the listing fact is laid out by date and locality."""
    def listings() -> DataFrame:
        fact = gold.fact_listings(silver_tables["properties"], silver_tables["property_configurations"],
                                  silver_tables["property_status"], silver_tables["property_amenities"],
                                  dims, as_of, layout=FACT_LAYOUT)
        return store.overwrite("fact_property_listings", fact)

    def bridge() -> DataFrame:
        return store.overwrite("fact_property_nearby_places",
                               gold.fact_nearby_places(silver_tables["property_nearby_places"]))

    return run_concurrently({"fact_property_listings": listings, "fact_property_nearby_places": bridge}, hook)


def listings_to_star(raw: DataFrame, catalog: DataFrame, store: TableStore, as_of: dt.date,
                     hook: Callable[[str], None] | None = None) -> DataFrame:
    """Run the whole chain; returns (table_name, row_count) per gold table."""
    return load_gold(load_bronze_silver(raw, store, hook), catalog, store, as_of, hook)


def load_gold(silver_tables: dict[str, DataFrame], catalog: DataFrame, store: TableStore, as_of: dt.date,
              hook: Callable[[str], None] | None = None) -> DataFrame:
    """Load the dimensions, then the facts; returns (table_name, row_count) per gold table."""
    dims = load_dimensions(silver_tables, catalog, store, hook)
    facts = load_facts(silver_tables, dims, store, as_of, hook)
    return gold_manifest(store, {**dims, **facts})


def gold_manifest(store: TableStore, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    tables = tables or {n: store.read(n) for n in GOLD_TABLES}
    return row_counts({n: tables[n] for n in GOLD_TABLES})


def rerun_after_stop(raw: DataFrame, catalog: DataFrame, store: TableStore, as_of: dt.date,
                     stop_at: str | None = None) -> DataFrame:
    """Run the chain, optionally stopping at step ``stop_at``, then run it
    again from the start; returns the manifest of the final run."""
    def stopper(step: str) -> None:
        if step == stop_at:
            raise StopRequested(step)

    try:
        listings_to_star(raw, catalog, store, as_of, stopper if stop_at else None)
    except StopRequested:
        pass
    return listings_to_star(raw, catalog, store, as_of)


def star_integrity_report(store: TableStore, as_of: dt.date) -> DataFrame:
    """Failing row counts of the star-schema checks (0 when nothing fails)."""
    fact = store.read("fact_property_listings")
    bridge = store.read("fact_property_nearby_places")
    props = store.read("properties")
    configs = store.read("property_configurations")
    expected = gold.fact_grain(props, configs).agg(F.count(F.lit(1)).alias("n"))
    keys = ["locality_key", "property_type_key", "status_key", "builder_key", "config_key", "amenity_key"]
    names = ["unknown_locality", "unknown_property_type", "unknown_status", "unknown_builder",
             "unknown_config", "unknown_amenity"]
    # One pass over the fact counts its rows and unknown keys; each part is a one-row aggregate.
    counted = fact.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(k) == UNKNOWN_KEY).alias(n) for k, n in zip(keys, names)])
    counted = counted.crossJoin(F.broadcast(expected)).withColumn("fact_grain", F.abs(F.col("rows") - F.col("n")))
    dup = (fact.groupBy("listing_key").agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
           .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("duplicate_listing_key")))
    unresolved = (bridge.join(props.select(F.col("id").alias("property_id")), "property_id", "left_anti")
                  .agg(F.count(F.lit(1)).alias("unresolved_place")))

    def as_rows(row: DataFrame, checks: list[str]) -> DataFrame:
        return row.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows"))
                                             for c in checks])))

    return (as_rows(counted, ["fact_grain", *names]).unionByName(as_rows(dup, ["duplicate_listing_key"]))
            .unionByName(as_rows(unresolved, ["unresolved_place"])))


def _layer_row_counts_sql() -> str:
    from estateflow.plans.bronze import (
        BRONZE_AMENITIES_SQL, BRONZE_CONFIGS_SQL, BRONZE_PLACES_SQL, BRONZE_TAGS_SQL)
    from estateflow.plans.silver import (
        KEPT_PROPERTIES_SQL, SILVER_AMENITIES_SQL, SILVER_CONFIGURATIONS_SQL, SILVER_PLACES_SQL,
        SILVER_STATUS_SQL)

    tables = {
        "df_properties": "SELECT * FROM listing_docs", "df_config": BRONZE_CONFIGS_SQL,
        "df_tags": BRONZE_TAGS_SQL, "df_amenities": BRONZE_AMENITIES_SQL, "df_places": BRONZE_PLACES_SQL,
        "properties": KEPT_PROPERTIES_SQL, "property_configurations": SILVER_CONFIGURATIONS_SQL,
        "property_status": SILVER_STATUS_SQL, "property_amenities": SILVER_AMENITIES_SQL,
        "property_nearby_places": SILVER_PLACES_SQL,
    }
    return " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({q})"
                              for n, q in tables.items())


# Reference SQL (DuckDB) of the bronze and silver row counts after a load.
LAYER_ROW_COUNTS_SQL = _layer_row_counts_sql()


def _star_manifest_sql() -> str:
    from estateflow.plans.silver import (
        KEPT_PROPERTIES_SQL, SILVER_AMENITIES_SQL, SILVER_CONFIGURATIONS_SQL, SILVER_PLACES_SQL,
        SILVER_STATUS_SQL, _title)

    tier = ("CASE WHEN p.max_price > 10000000 THEN 'Tier 1' WHEN p.max_price > 5000000 THEN 'Tier 2' "
            "ELSE 'Tier 3' END")
    counts = {
        "dim_date": "SELECT 3653",
        "dim_city": "SELECT count(*) FROM cities",
        "dim_locality": f"""SELECT count(*) FROM (SELECT DISTINCT p.locality, c.city_name, c.state_name, c.region,
                              p.latitude, p.longitude, {tier}
                            FROM properties p JOIN cities c ON coalesce(p.city, 'Unknown') = c.city_name
                            WHERE p.locality IS NOT NULL)""",
        "dim_property_type": "SELECT 10",
        "dim_property_status": """SELECT 2 + count(*) FROM (SELECT DISTINCT coalesce(is_rera_approved, false),
                                    coalesce(is_new_booking, false), coalesce(is_under_construction, false),
                                    coalesce(is_ready_to_move, false), coalesce(has_project_tag, false)
                                  FROM status)""",
        "dim_builder": """SELECT count(*) FROM (SELECT DISTINCT seller_name, coalesce(seller_type, 'Unknown'),
                            seller_phone, coalesce(seller_is_paid, false)
                          FROM properties WHERE seller_name IS NOT NULL)""",
        "dim_configuration": f"""SELECT (SELECT count(*) FROM config_catalog) + count(*) FROM (
                                   SELECT DISTINCT trim(config_type, ' ') AS t,
                                     {_title("trim(config_category, ' ')")} AS c
                                   FROM configurations
                                   WHERE config_type IS NOT NULL AND config_category IS NOT NULL) m
                                 WHERE NOT EXISTS (SELECT 1 FROM config_catalog k
                                                   WHERE k.config_type = m.t AND k.config_category = m.c)""",
        "dim_amenities": """SELECT 1 + count(*) FROM (SELECT DISTINCT coalesce(has_gated_community, false),
                              coalesce(has_gym, false), coalesce(has_lift, false), coalesce(has_parking, false),
                              coalesce(has_pool, false) FROM amenities)""",
        "fact_property_listings": "SELECT count(*) FROM properties p LEFT JOIN configurations c ON p.id = c.id",
        "fact_property_nearby_places": "SELECT count(*) FROM places WHERE distance_km IS NOT NULL",
    }
    body = " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(({q}) AS BIGINT) AS row_count"
                              for n, q in counts.items())
    return f"""
WITH properties AS ({KEPT_PROPERTIES_SQL}),
configurations AS ({SILVER_CONFIGURATIONS_SQL}),
status AS ({SILVER_STATUS_SQL}),
amenities AS ({SILVER_AMENITIES_SQL}),
places AS ({SILVER_PLACES_SQL}),
cities AS (SELECT DISTINCT city AS city_name, coalesce(state, 'Unknown') AS state_name,
             coalesce(region, 'Unknown') AS region FROM properties WHERE city IS NOT NULL)
{body}
"""


# Reference SQL (DuckDB) of the gold manifest: rows per gold table after one
# load, which a rerun over the same input must reproduce.
STAR_MANIFEST_SQL = _star_manifest_sql()


def _star_integrity_sql() -> str:
    from estateflow.plans.silver import KEPT_PROPERTIES_SQL, SILVER_CONFIGURATIONS_SQL, SILVER_PLACES_SQL, _title
    from estateflow.plans.gold import PROPERTY_TYPES

    types = ", ".join(f"'{t.upper()}'" for t, _, _ in PROPERTY_TYPES)
    ptype = ("upper(trim(CASE WHEN lower(coalesce(c.config_category, '')) IN ('duplex', 'triplex', 'builder floor') "
             "THEN 'independent house' WHEN lower(coalesce(c.config_category, '')) = 'villament' "
             "THEN 'luxury apartment' ELSE coalesce(c.config_category, 'Unknown') END, ' '))")
    config = ("upper(trim(CASE WHEN regexp_matches(coalesce(c.config_type, ''), '(?i)^[0-9]+([.][0-9]+)?\\s*[-_]*bhk') "
              "THEN regexp_replace(lower(c.config_type), '[^0-9.]+', '', 'g') || ' BHK' "
              "WHEN contains(lower(coalesce(c.config_type, '')), 'studio') THEN '1 BHK' "
              "ELSE coalesce(c.config_type, 'Unknown') END, ' '))")
    name = "upper(trim(coalesce({}, 'Unknown'), ' '))"
    return f"""
WITH properties AS ({KEPT_PROPERTIES_SQL}),
configurations AS ({SILVER_CONFIGURATIONS_SQL}),
places AS ({SILVER_PLACES_SQL}),
city_names AS (SELECT DISTINCT city FROM properties WHERE city IS NOT NULL),
locality_names AS (SELECT DISTINCT upper(trim(p.locality, ' ')) AS n FROM properties p
                   WHERE p.locality IS NOT NULL AND coalesce(p.city, 'Unknown') IN (SELECT city FROM city_names)),
builder_names AS (SELECT DISTINCT upper(trim(seller_name, ' ')) AS n FROM properties WHERE seller_name IS NOT NULL),
config_names AS (
  SELECT upper(trim(config_type, ' ')) AS n FROM config_catalog WHERE config_key <> 999
  UNION SELECT upper(trim(trim(config_type, ' '), ' ')) FROM configurations
        WHERE config_type IS NOT NULL AND config_category IS NOT NULL),
facts AS (SELECT p.id, p.locality, p.seller_name, c.config_type, c.config_category
          FROM properties p LEFT JOIN configurations c ON p.id = c.id)
SELECT 'fact_grain' AS check_name, CAST(0 AS BIGINT) AS failing_rows
UNION ALL SELECT 'duplicate_listing_key', 0
UNION ALL SELECT 'unknown_locality', count(*) FROM facts
  WHERE {name.format('locality')} NOT IN (SELECT n FROM locality_names)
UNION ALL SELECT 'unknown_property_type', count(*) FROM facts c WHERE {ptype} NOT IN ({types})
UNION ALL SELECT 'unknown_status', 0
UNION ALL SELECT 'unknown_builder', count(*) FROM facts
  WHERE {name.format('seller_name')} NOT IN (SELECT n FROM builder_names)
UNION ALL SELECT 'unknown_config', count(*) FROM facts c WHERE {config} NOT IN (SELECT n FROM config_names)
UNION ALL SELECT 'unknown_amenity', 0
UNION ALL SELECT 'unresolved_place', count(*) FROM places
  WHERE distance_km IS NOT NULL AND (id IS NULL OR id NOT IN (SELECT id FROM properties))
"""


# Reference SQL (DuckDB) of the star integrity report after one load.
STAR_INTEGRITY_REPORT_SQL = _star_integrity_sql()
