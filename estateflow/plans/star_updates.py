"""Keeping a loaded star schema up to date without loading it anew.

New listings and withdrawn files touch some projects. Only those are flattened,
parsed and cleaned again, from the flat listings that the first load kept;
the rows of all other projects are carried over. Dimensions keep their members
and keys. Facts are worked out again for projects whose own rows changed, for
those whose filled gaps moved with the medians, and for those that lacked a
dimension member or lost it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.operators import nested
from estateflow.operators.keys import UNKNOWN_KEY, clustered_keys, match_rows
from estateflow.operators.quality import row_counts
from estateflow.plans import bronze, gold, silver, star
from estateflow.session import materialize, run_concurrently, spread
from estateflow.sources.tables import TableStore

# Each looked-up dimension with its key in the listing fact.
FACT_KEYS = {
    "dim_locality": "locality_key", "dim_property_type": "property_type_key", "dim_property_status": "status_key",
    "dim_builder": "builder_key", "dim_configuration": "config_key", "dim_amenities": "amenity_key",
}
SEED_KEYS = {"dim_property_status": gold.STATUS_SEED_KEYS, "dim_amenities": (gold.AMENITY_DEFAULT_KEY,)}


def replace_rows(store: TableStore, name: str, changed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the rows of the ``changed`` projects in a table by ``fresh`` ones."""
    kept = match_rows(store.read(name), changed, "left_anti")
    return store.overwrite(name, kept.unionByName(fresh.select(*kept.columns)))


def refresh_silver(store: TableStore, listings: DataFrame, changed: DataFrame,
                   replace_bronze: bool) -> dict[str, DataFrame]:
    """Bring the silver tables (and the bronze ones, if asked) to the state of
    the flat ``listings``, working out only the ``changed`` projects."""
    flat = materialize(match_rows(listings, changed, "left_semi"))
    parts = bronze.bronze_tables(flat)
    parent = nested.bronze_parent(flat, star.SOURCE_COLUMNS)

    def properties() -> DataFrame:
        cleaned = replace_rows(store, star.CLEANED_TABLE, changed, silver.latest_cleaned(parent))
        return store.overwrite("properties", silver.keep_and_fill(cleaned))

    children = {
        "property_configurations": lambda: silver.silver_configurations(parts.configs),
        "property_status": lambda: silver.silver_status(parts.tags),
        "property_amenities": lambda: silver.silver_amenities(parts.amenities),
        "property_nearby_places": lambda: silver.silver_places(parts.places),
    }
    tasks = {n: (lambda n=n, build=build: replace_rows(store, n, changed, build())) for n, build in children.items()}
    if replace_bronze:
        tasks |= {n: (lambda n=n, df=df: replace_rows(store, n, changed, df)) for n, df in parts.by_name().items()}
    done = run_concurrently({"properties": properties, **tasks})
    return {n: done[n] for n in star.SILVER_TABLES}


def prune_dimensions(store: TableStore, silver_tables: dict[str, DataFrame], catalog: DataFrame) -> dict[str, DataFrame]:
    """Drop dimension members that no silver row supports; the others keep
    their keys. Returns the keys that are gone, by dimension."""
    props = silver_tables["properties"]
    config = schemas.DIM_CONFIGURATION.fieldNames()
    members = {
        "dim_city": lambda: gold.city_members(props),
        "dim_builder": lambda: gold.builder_members(props),
        "dim_property_status": lambda: gold.status_members(silver_tables["property_status"]),
        "dim_amenities": lambda: gold.amenity_members(silver_tables["property_amenities"]),
        "dim_configuration": lambda: gold.configuration_members(silver_tables["property_configurations"]).unionByName(
            catalog.select(*config[1:])),
        # Localities name the key of their city, so cities go first.
        "dim_locality": lambda: gold.locality_members(props, store.read("dim_city")),
    }

    def prune(name: str) -> DataFrame:
        current, key = store.read(name), star.DIM_SCHEMAS[name].fieldNames()[0]
        seeds = F.col(key).isin(*SEED_KEYS.get(name, ()))
        kept = current.filter(seeds).unionByName(match_rows(current.filter(~seeds), members[name](), "left_semi"))
        return match_rows(current.select(key), store.overwrite(name, kept).select(key), "left_anti")

    gone = run_concurrently({n: (lambda n=n: prune(n)) for n in members if n != "dim_locality"})
    return {**gone, "dim_locality": prune("dim_locality")}


def update_facts(store: TableStore, before: DataFrame, changed: DataFrame, silver_tables: dict[str, DataFrame],
                 dims: dict[str, DataFrame], as_of: dt.date, gone: dict[str, DataFrame] | None = None) -> None:
    """Replace the facts of the projects that an update touches; all other facts
    keep their rows and keys. ``before`` are the silver properties before the
    update and ``gone`` the dropped dimension keys."""
    facts, props = store.read("fact_property_listings"), silver_tables["properties"]
    # Projects that are not in ``changed`` can differ in their filled gaps alone.
    filled = F.struct(*silver.MEDIAN_FILLED)
    old = before.select("id", filled.alias("_old"))
    moved = props.select("id", filled.alias("_new")).join(old, "id").filter(~F.col("_new").eqNullSafe(F.col("_old")))
    unresolved = [F.col(k) == UNKNOWN_KEY for k in FACT_KEYS.values()]
    touched = [changed, moved.select("id"), facts.filter(F.greatest(*unresolved)).select(F.col("property_id").alias("id"))]
    touched += [match_rows(facts, keys, "left_semi").select(F.col("property_id").alias("id"))
                for name, keys in (gone or {}).items() if name in FACT_KEYS]
    ids = touched[0]
    for more in touched[1:]:
        ids = ids.unionByName(more)
    ids = materialize(ids.distinct())
    fresh = gold.fact_rows(match_rows(props, ids, "left_semi"), silver_tables["property_configurations"],
                           silver_tables["property_status"], silver_tables["property_amenities"], dims, as_of)
    last = facts.agg(F.max("listing_key")).first()[0] or 0
    kept = match_rows(facts, ids.withColumnRenamed("id", "property_id"), "left_anti")
    rows = kept.unionByName(fresh.withColumn("listing_key", F.lit(None).cast("bigint")).select(*kept.columns))
    store.overwrite("fact_property_listings",
                    clustered_keys(rows, "listing_key", star.FACT_LAYOUT, start_after=max(last, UNKNOWN_KEY)))


def _refresh(store: TableStore, listings: DataFrame, changed: DataFrame, catalog: DataFrame, as_of: dt.date,
             withdrawn: bool) -> None:
    before = store.read("properties")
    silver_tables = refresh_silver(store, listings, changed, replace_bronze=withdrawn)
    dims, gone = star.load_dimensions(silver_tables, catalog, store), None
    if withdrawn:
        # New members come first, so that none takes over the key of one that goes.
        gone = prune_dimensions(store, silver_tables, catalog)
        dims = {name: store.read(name) for name in star.DIMENSIONS}
    places = silver_tables["property_nearby_places"]
    last = {
        "fact_property_listings": lambda: update_facts(store, before, changed, silver_tables, dims, as_of, gone),
        "fact_property_nearby_places": lambda: store.overwrite("fact_property_nearby_places", gold.fact_nearby_places(places)),
    }
    if withdrawn:
        last[star.FLAT_TABLE] = lambda: store.overwrite(star.FLAT_TABLE, listings)
    run_concurrently(last)


def add_listings(raw: DataFrame, catalog: DataFrame, store: TableStore, as_of: dt.date, batch: str) -> None:
    """Bring a loaded star schema up to date with newly scraped listings.

    ``batch`` names the delivery: its rows are added to the flat and bronze
    tables once, however often it is applied, and applying it again changes
    nothing. Late rows compete with loaded versions like any other.
    """
    fresh = materialize(nested.flatten_listings(spread(raw), star.SOURCE_COLUMNS))
    store.append_once(star.FLAT_TABLE, fresh, batch)
    run_concurrently({name: (lambda name=name, df=df: store.append_once(name, df, batch))
                      for name, df in bronze.bronze_tables(fresh).by_name().items()})
    _refresh(store, store.read(star.FLAT_TABLE), fresh.select("id").distinct(), catalog, as_of, withdrawn=False)


def withdraw_files(prefix: str, catalog: DataFrame, store: TableStore, as_of: dt.date) -> None:
    """Take the listings of all source files whose name starts with ``prefix``
    out of every layer, as if they had never been loaded.

    Projects fall back to their best remaining version or disappear, as do
    dimension members that nothing else supports; the others keep their keys.
    A prefix that matches no file changes nothing.
    """
    flat = store.read(star.FLAT_TABLE)
    bad = F.coalesce(F.col("source_file").startswith(prefix), F.lit(False))
    changed = materialize(flat.filter(bad).select("id").distinct())
    if changed.isEmpty():
        return
    _refresh(store, flat.filter(~bad), changed, catalog, as_of, withdrawn=True)


def table_counts(store: TableStore, names: list[str]) -> dict[str, int]:
    """Rows of each table; one number per table."""
    return {r["table_name"]: r["row_count"] for r in row_counts({n: store.read(n) for n in names}).collect()}


def compare_counts(before: dict[str, int], store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, rows_before, rows_after) of tables counted before an update."""
    after = table_counts(store, names)
    return store.spark.createDataFrame([(n, before[n], after[n]) for n in names],
                                       "table_name string, rows_before bigint, rows_after bigint")
