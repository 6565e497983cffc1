"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the input Parquet tables
(``listing_docs.parquet``, ``scrape_files.parquet``, ``listing_history.parquet``,
``history_files.parquet``, ``config_catalog.parquet``) and returns a
DataFrame. Jobs that write tables write them under a new run folder in the
session's warehouse (see :mod:`estateflow.session`), so two runs never
interfere; the building blocks they call accept any :class:`TableStore`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.operators import nested
from estateflow.plans import (
    audits, bronze, comparables, gold, history, market_reports, price_estimates, reports, scrape, silver, star,
    star_reports, star_updates, upsert, versions)
from estateflow.sources import files
from estateflow.streaming import ingest
from estateflow.session import fresh_run_root, materialize, run_id, spread
from estateflow.sources.tables import TableStore, read_input

# Reference date of the bundled jobs whose results depend on "today".
AS_OF = dt.date(2026, 1, 1)
LISTING_SOURCE_COLUMNS = ("scraped_at", "source_file")


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, fresh_run_root(spark, job))


def listing_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_input(spark, source_dir, "listing_docs"))


def flat_listings(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return nested.flatten_listings(listing_docs(spark, source_dir), keep)


def bronze_frame(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> bronze.BronzeTables:
    return bronze.bronze_tables(flat_listings(spark, source_dir, keep), keep)


def silver_properties_frame(spark: SparkSession, source_dir: str, lenient: bool = False) -> DataFrame:
    parent = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties
    return silver.silver_properties(parent, lenient)


# ---- bronze -----------------------------------------------------------------

def flatten_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat listings (35 scalar and 4 nested fields), written as JSON and read
    back with their schema, so the flattening runs once."""
    path = files.sink_json(flat_listings(spark, source_dir), fresh_run_root(spark, "flatten_listings") + "/flat_listings")
    return spark.read.schema(schemas.FLAT_LISTING).json(path)


def bronze_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze parent table, written and read back."""
    return _store(spark, "bronze_properties").overwrite(
        "df_properties", bronze_frame(spark, source_dir).properties)


def bronze_configs(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_frame(spark, source_dir).configs


def bronze_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_frame(spark, source_dir).tags


def bronze_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_frame(spark, source_dir).amenities


def bronze_places(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze_frame(spark, source_dir).places


def bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the five bronze tables; returns (table_name, row_count)."""
    from estateflow.operators.quality import row_counts

    written = bronze.bronze_layer(listing_docs(spark, source_dir), _store(spark, "bronze_layer"))
    return row_counts(written)


def pick_media_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return nested.pick_media(listing_docs(spark, source_dir))


def config_wide(spark: SparkSession, source_dir: str,
                labels: tuple[str, ...] = ("1_bhk_apartment", "2_bhk_apartment", "3_bhk_apartment",
                                           "studio_apartment")) -> DataFrame:
    return nested.config_wide(flat_listings(spark, source_dir), labels)


# ---- silver -----------------------------------------------------------------

def parse_listing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.parse_listing_values(bronze_frame(spark, source_dir).properties)


def silver_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver properties, written as the properties table and read back."""
    return _store(spark, "silver_properties").overwrite(
        "properties", silver_properties_frame(spark, source_dir))


def silver_configurations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_configurations").overwrite(
        "property_configurations", silver.silver_configurations(bronze_frame(spark, source_dir).configs))


def silver_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_status").overwrite(
        "property_status", silver.silver_status(bronze_frame(spark, source_dir).tags))


def silver_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_amenities").overwrite(
        "property_amenities", silver.silver_amenities(bronze_frame(spark, source_dir).amenities))


def silver_places(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, "silver_places").overwrite(
        "property_nearby_places", silver.silver_places(bronze_frame(spark, source_dir).places))


# ---- reports ----------------------------------------------------------------

def locality_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects and average prices per locality and price tier."""
    return reports.locality_tier_summary(silver_properties_frame(spark, source_dir))


def builder_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.builder_portfolio(silver_properties_frame(spark, source_dir))


def amenity_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    b = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS)
    return reports.amenity_share_by_city(silver.silver_properties(b.properties),
                                         silver.silver_amenities(b.amenities))


def config_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    b = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS)
    return reports.config_price_bands(silver.silver_properties(b.properties),
                                      silver.silver_configurations(b.configs))


def possession_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    b = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS)
    return reports.possession_schedule(silver.silver_properties(b.properties), silver.silver_status(b.tags))


def days_on_market_by_city(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.days_on_market_by_city(silver_properties_frame(spark, source_dir), as_of)


def nearby_place_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.nearby_place_mix(silver.silver_places(bronze_frame(spark, source_dir).places))


# ---- gold -------------------------------------------------------------------

def config_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "config_catalog")


def _silver_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    b = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS)
    return {
        "properties": silver.silver_properties(b.properties),
        "property_configurations": silver.silver_configurations(b.configs),
        "property_status": silver.silver_status(b.tags),
        "property_amenities": silver.silver_amenities(b.amenities),
        "property_nearby_places": silver.silver_places(b.places),
    }


def _empty(spark: SparkSession, name: str) -> DataFrame:
    from estateflow.plans.star import DIM_SCHEMAS

    return spark.createDataFrame([], DIM_SCHEMAS[name])


def dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    props = silver_properties_frame(spark, source_dir)
    return _store(spark, "dim_city").append("dim_city", gold.dim_city(props, _empty(spark, "dim_city")))


def dim_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, "dim_locality")
    props = silver_properties_frame(spark, source_dir)
    cities = store.append("dim_city", gold.dim_city(props, _empty(spark, "dim_city")))
    return store.append("dim_locality", gold.dim_locality(props, cities, _empty(spark, "dim_locality")))


def dim_property_status(spark: SparkSession, source_dir: str) -> DataFrame:
    status = silver.silver_status(bronze_frame(spark, source_dir).tags)
    return _store(spark, "dim_property_status").append(
        "dim_property_status", gold.dim_property_status(status, _empty(spark, "dim_property_status")))


def dim_builder(spark: SparkSession, source_dir: str) -> DataFrame:
    props = silver_properties_frame(spark, source_dir)
    return _store(spark, "dim_builder").append("dim_builder", gold.dim_builder(props, _empty(spark, "dim_builder")))


def dim_configuration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The configuration dimension after adding the members it lacks."""
    store = _store(spark, "dim_configuration")
    current = store.overwrite("dim_configuration", config_catalog(spark, source_dir))
    configs = silver.silver_configurations(bronze_frame(spark, source_dir).configs)
    return store.append("dim_configuration", gold.dim_configuration(configs, current))


def dim_amenities(spark: SparkSession, source_dir: str) -> DataFrame:
    amen = silver.silver_amenities(bronze_frame(spark, source_dir).amenities)
    return _store(spark, "dim_amenities").append(
        "dim_amenities", gold.dim_amenities(amen, _empty(spark, "dim_amenities")))


def fact_listing_measures(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = _silver_frames(spark, source_dir)
    return gold.fact_listing_measures(s["properties"], s["property_configurations"], as_of)


def fact_nearby_places(spark: SparkSession, source_dir: str) -> DataFrame:
    places = silver.silver_places(bronze_frame(spark, source_dir).places)
    return _store(spark, "fact_nearby_places").overwrite(
        "fact_property_nearby_places", gold.fact_nearby_places(places))


def _star(spark: SparkSession, source_dir: str, job: str, as_of: dt.date = AS_OF) -> TableStore:
    store = _store(spark, job)
    star.listings_to_star(listing_docs(spark, source_dir), config_catalog(spark, source_dir), store, as_of)
    return store


def listings_to_star(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The whole main chain; returns (table_name, row_count) per gold table."""
    store = _store(spark, "listings_to_star")
    return star.listings_to_star(listing_docs(spark, source_dir), config_catalog(spark, source_dir),
                                 store, as_of)


def rerun_star_load(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                    stop_at: str = "dim_builder") -> DataFrame:
    """A run stopped at one step, then a full rerun; returns the final manifest."""
    store = _store(spark, "rerun_star_load")
    return star.rerun_after_stop(listing_docs(spark, source_dir), config_catalog(spark, source_dir),
                                 store, as_of, stop_at)


def incremental_star_load(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                          cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """The star schema of the listings scraped before ``cutoff``, then updated
    with the later ones; rows per gold table before and after the update."""
    store, docs, catalog = _store(spark, "incremental_star_load"), listing_docs(spark, source_dir), config_catalog(spark, source_dir)
    later = F.col("scraped_at") >= F.lit(cutoff).cast("timestamp_ntz")
    star.listings_to_star(docs.filter(~later), catalog, store, as_of)
    before = star_updates.table_counts(store, star.GOLD_TABLES)
    star_updates.add_listings(docs.filter(later), catalog, store, as_of, f"since-{cutoff[:10]}")
    return star_updates.compare_counts(before, store, star.GOLD_TABLES)


def retract_scrape_run(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF,
                       prefix: str = "raw/listings/2025/06/") -> DataFrame:
    """All layers loaded, then the source files under ``prefix`` withdrawn; rows
    per table of each layer before and after."""
    store, catalog = _store(spark, "retract_scrape_run"), config_catalog(spark, source_dir)
    layers = {"bronze": bronze.BRONZE_TABLES, "silver": star.SILVER_TABLES, "gold": star.GOLD_TABLES}
    names = [n for tables in layers.values() for n in tables]
    star.listings_to_star(listing_docs(spark, source_dir), catalog, store, as_of)
    before = star_updates.table_counts(store, names)
    star_updates.withdraw_files(prefix, catalog, store, as_of)
    layer = F.create_map(*[F.lit(x) for layer, tables in layers.items() for n in tables for x in (n, layer)])
    return star_updates.compare_counts(before, store, names).select(layer[F.col("table_name")].alias("layer"), "*")


def fact_listings(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _star(spark, source_dir, "fact_listings", as_of).read("fact_property_listings")


def fact_listing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension keys of each fact row; the facts themselves are not loaded."""
    store = _store(spark, "fact_listing_keys")
    layers = star.load_bronze_silver(listing_docs(spark, source_dir), store)
    dims = star.load_dimensions(layers, config_catalog(spark, source_dir), store)
    grain = gold.fact_grain(layers["properties"], layers["property_configurations"])
    return gold.fact_listing_keys(grain, layers["property_status"], layers["property_amenities"], dims)


def star_integrity_report(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return star.star_integrity_report(_star(spark, source_dir, "star_integrity_report", as_of), as_of)


def property_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts, projects and price span of each property type of the loaded star schema."""
    store = _star(spark, source_dir, "property_type_summary", AS_OF)
    return star_reports.property_type_summary(store.read("dim_property_type"), store.read("fact_property_listings"))


def fact_listings_by_locality(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly facts, projects and average price per locality of the loaded star schema."""
    store = _star(spark, source_dir, "fact_listings_by_locality", as_of)
    return star_reports.fact_listings_by_locality(store.read("fact_property_listings"), store.read("dim_locality"))


def listing_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension with the projects posted and due for possession each day."""
    calendar = _store(spark, "listing_calendar").overwrite("dim_date", gold.dim_date(spark))
    return star_reports.listing_calendar(calendar, silver_properties_frame(spark, source_dir))


def namesake_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locality names that several cities share."""
    store = _store(spark, "namesake_localities")
    props = store.overwrite("properties", silver_properties_frame(spark, source_dir))
    cities = store.append("dim_city", gold.dim_city(props, _empty(spark, "dim_city")))
    localities = store.append("dim_locality", gold.dim_locality(props, cities, _empty(spark, "dim_locality")))
    return star_reports.namesake_localities(localities, cities, props)


def locality_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past and current price per square foot of each locality with both."""
    current = audits.kept_before_fill(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties)
    return market_reports.locality_price_growth(listing_history(spark, source_dir), current)


def comparable_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's price per square foot against its ten nearest rated neighbours."""
    return comparables.comparable_projects(
        audits.kept_before_fill(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties))


def estimate_project_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fair price for every project, learned from the other projects."""
    b = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS)
    return price_estimates.estimate_prices(silver.silver_properties(b.properties, lenient=True),
                                           silver.silver_status(b.tags), silver.silver_amenities(b.amenities))


def market_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects and prices by city, tier, status and configuration, with every subtotal."""
    s = _silver_frames(spark, source_dir)
    return market_reports.market_cube(s["properties"], s["property_status"], s["property_configurations"])


def listing_versions(spark: SparkSession, source_dir: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Dated versions of every project: the later listings first, then the
    earlier ones as late arrivals."""
    store, parent = _store(spark, "listing_versions"), bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties
    later = F.col("scraped_at") >= F.lit(cutoff).cast("timestamp_ntz")
    versions.add_versions(parent.filter(later), store, "later")
    return versions.add_versions(parent.filter(~later), store, "earlier")


def scrape_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields and value types found in the raw scraped files."""
    return scrape.field_profile(scrape_files(spark, source_dir))


def stale_listings(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Projects not scraped for more than ``days`` days before the reference date."""
    as_of = dt.datetime.combine(AS_OF, dt.time())
    return star_reports.stale_listings(read_input(spark, source_dir, "listing_docs"), as_of, days)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five bronze and five silver tables after a load."""
    from estateflow.operators.quality import row_counts

    store = _store(spark, "layer_row_counts")
    star.load_bronze_silver(listing_docs(spark, source_dir), store)
    return row_counts({n: store.read(n) for n in bronze.BRONZE_TABLES + star.SILVER_TABLES})


def locality_accessibility(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver_frames(spark, source_dir)
    return reports.locality_accessibility(s["properties"], gold.fact_nearby_places(s["property_nearby_places"]))


# ---- history ----------------------------------------------------------------

def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_input(spark, source_dir, "listing_history"))


def history_filter_city(spark: SparkSession, source_dir: str, city: str = history.DEFAULT_CITY) -> DataFrame:
    """Adverts of one city, also written as CSV with a header."""
    selected = materialize(history.filter_city(listing_history(spark, source_dir), city))
    files.sink_csv(selected, fresh_run_root(spark, "history_filter_city") + "/selected")
    return selected


def history_clean(spark: SparkSession, source_dir: str, city: str = history.DEFAULT_CITY) -> DataFrame:
    cleaned = materialize(history.clean_history(history.filter_city(listing_history(spark, source_dir), city)))
    files.sink_csv(cleaned, fresh_run_root(spark, "history_clean") + "/cleaned")
    return cleaned


def history_listings(spark: SparkSession, source_dir: str, city: str = history.DEFAULT_CITY) -> DataFrame:
    out = materialize(history.history_listings(listing_history(spark, source_dir), city))
    files.sink_csv(out, fresh_run_root(spark, "history_listings") + "/history_listings")
    return out


def history_locality_trend(spark: SparkSession, source_dir: str, city: str = history.DEFAULT_CITY) -> DataFrame:
    return reports.history_locality_trend(history.history_listings(listing_history(spark, source_dir), city))


def load_history_files(spark: SparkSession, source_dir: str, pattern: str = ".*") -> DataFrame:
    """Staged CSV files matching ``pattern`` appended to the history table."""
    staged = spread(read_input(spark, source_dir, "history_files"))
    return history.load_history_files(staged, _store(spark, "load_history_files"), pattern)


# ---- scraped files ------------------------------------------------------------

def scrape_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(read_input(spark, source_dir, "scrape_files"))


def parse_scrape_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat rows of every valid scraped file; invalid files go to a quarantine table."""
    rows, quarantine = scrape.parse_scrape_files(scrape_files(spark, source_dir))
    store = _store(spark, "parse_scrape_files")
    store.overwrite("scrape_quarantine", quarantine)
    return store.overwrite("scraped_listings", rows)


def head_listing_records(spark: SparkSession, source_dir: str, n: int = 900) -> DataFrame:
    return scrape.head_records(scrape_files(spark, source_dir), n)


# ---- streaming ----------------------------------------------------------------

def _input_glob(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing documents ingested as a stream into the flat listing table."""
    root = fresh_run_root(spark, "stream_bronze_ingest")
    stream = ingest.read_stream(spark, _input_glob(source_dir, "listing_docs"), ingest.LISTING_STREAM_SCHEMA)
    ingest.run_to_end(ingest.ingest_listings(stream, f"{root}/flat_listings", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/flat_listings")


def stream_scrape_files(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_run_root(spark, "stream_scrape_files")
    store = TableStore(spark, root)
    stream = ingest.read_stream(spark, _input_glob(source_dir, "scrape_files"), ingest.SCRAPE_FILE_SCHEMA)
    ingest.run_to_end(ingest.ingest_scrape_files(stream, store, f"{root}/_checkpoint"))
    return store.read("scraped_listings")


def stream_latest_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    root = fresh_run_root(spark, "stream_latest_listings")
    store = TableStore(spark, root)
    stream = ingest.read_stream(spark, _input_glob(source_dir, "listing_docs"), ingest.LISTING_STREAM_SCHEMA)
    ingest.run_to_end(ingest.maintain_latest(stream, store, f"{root}/_checkpoint"))
    return ingest.read_latest(store)


def upsert_latest_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All listing versions merged into the keyed current-listings table."""
    store = _store(spark, "upsert_latest_listings")
    parent = bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties
    return upsert.merge_latest(store, "current_listings", parent)


def price_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.price_change_log(listing_docs(spark, source_dir))


# ---- quality and alternative rules -------------------------------------------------

def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from estateflow.operators.quality import duplicate_report as report

    return report(listing_docs(spark, source_dir), "id", "listing_docs").unionByName(
        report(listing_history(spark, source_dir), "Property_id", "listing_history"))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from estateflow.operators.quality import null_profile as profile

    return profile(bronze_frame(spark, source_dir).properties)


def row_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_funnel(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties)


def audit_unparsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.audit_unparsed(bronze_frame(spark, source_dir).properties)


def column_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.silver_column_medians(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties)


def filter_price_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_properties_frame(spark, source_dir, lenient=True)


def impute_by_type(spark: SparkSession, source_dir: str,
                   as_of: dt.datetime = dt.datetime.combine(AS_OF, dt.time())) -> DataFrame:
    return audits.impute_by_type(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties, as_of)


def impute_price_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.impute_price_bounds(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties)


def possession_from_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.possession_from_tags(bronze_frame(spark, source_dir).tags)


def purge_city_properties(spark: SparkSession, source_dir: str, city: str = audits.DEFAULT_PURGED_CITY) -> DataFrame:
    """Silver properties without one city, written to a new location that
    becomes the properties table."""
    store = _store(spark, "purge_city_properties")
    current = store.overwrite("properties", silver_properties_frame(spark, source_dir))
    return store.overwrite("properties", audits.purge_city(current, city))


# ---- files and tables ---------------------------------------------------------------

def publish_by_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat listings as JSON and the history chain as CSV under csv/ and json/;
    the raw history (Parquet) is skipped."""
    datasets = {
        "flat_listings": (flat_listings(spark, source_dir), "json"),
        "history_listings": (history.history_listings(listing_history(spark, source_dir)), "csv"),
        "listing_history": (listing_history(spark, source_dir), "parquet"),
    }
    return files.publish_by_format(spark, datasets, fresh_run_root(spark, "publish_by_format"))


def infer_listing_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat listing JSON read back with the schema inferred from the data."""
    path = files.sink_json(flat_listings(spark, source_dir), fresh_run_root(spark, "infer_listing_schema") + "/json")
    return files.scan_json_inferred(spark, path)


def create_layer_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the silver and gold tables in a new catalog database and fill them
    from a star load; returns (table_name, location, columns, row_count)."""
    from estateflow.sources import catalog

    store, database = _star(spark, source_dir, "create_layer_tables"), "estateflow_" + run_id().replace("-", "_")
    declared = catalog.create_layer_tables(spark, f"{store.root}/declared", database)
    return catalog.fill_layer_tables(spark, declared, database, {n: store.read(n) for n in star.SILVER_TABLES + star.GOLD_TABLES})


def seller_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builder, agent, owner and other seller shares per city and price tier."""
    return reports.seller_type_mix(silver_properties_frame(spark, source_dir))


def locality_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly median price per sq ft per locality, from real rates only."""
    kept = audits.kept_before_fill(bronze_frame(spark, source_dir, LISTING_SOURCE_COLUMNS).properties)
    return reports.locality_rate_trend(kept)
