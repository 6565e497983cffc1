"""Declared layer tables in the session catalog.

The silver and gold tables are created as external Parquet tables over a
table root, with column defaults for flags, audit timestamps and scores, so
``INSERT INTO t (columns) ...`` fills the rest. The listing fact is declared
bucketed and sorted by its layout keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estateflow import schemas
from estateflow.operators.quality import row_counts
from estateflow.session import run_id

SILVER_DDL = {
    "properties": schemas.SILVER_PROPERTIES,
    "property_configurations": schemas.SILVER_CONFIGURATIONS,
    "property_status": schemas.SILVER_STATUS,
    "property_amenities": schemas.SILVER_AMENITIES,
    "property_nearby_places": schemas.SILVER_PLACES,
}
GOLD_DDL = {
    "dim_date": schemas.DIM_DATE,
    "dim_city": schemas.DIM_CITY,
    "dim_locality": schemas.DIM_LOCALITY,
    "dim_property_type": schemas.DIM_PROPERTY_TYPE,
    "dim_configuration": schemas.DIM_CONFIGURATION,
    "dim_property_status": schemas.DIM_PROPERTY_STATUS,
    "dim_builder": schemas.DIM_BUILDER,
    "dim_amenities": schemas.DIM_AMENITIES,
    "fact_property_listings": schemas.FACT_PROPERTY_LISTINGS,
    "fact_property_nearby_places": schemas.FACT_NEARBY_PLACES,
}
# Column defaults applied when an insert names only some columns.
DEFAULTS = {
    "created_timestamp": "current_timestamp()",
    "updated_timestamp": "current_timestamp()",
    "is_verified": "false",
    "is_holiday": "false",
    "reputation_score": "3",
    "currency": "'INR'",
    "is_active_property": "true",
    "is_most_contacted": "false",
    **{c: "false" for c in schemas.STATUS_FLAGS + schemas.AMENITY_FLAGS},
}
# Defaults of the listing fact; silver columns of these names have none.
FACT_DEFAULTS = ("currency", "is_active_property", "is_most_contacted")
FACT_LAYOUT = ("date_key", "locality_key")
FACT_BUCKETS = 64


def column_ddl(schema: T.StructType, table: str) -> str:
    cols = []
    for f in schema.fields:
        d = DEFAULTS.get(f.name)
        if f.name in FACT_DEFAULTS and table != "fact_property_listings":
            d = None
        cols.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {d}" if d else ""))
    return ", ".join(cols)


def create_layer_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create the five silver and ten gold tables under ``root`` in a new
    database (replacing tables of the same name there)."""
    db = database or "estateflow_" + run_id().replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root.rstrip('/')}/_database'")
    rows = []
    for name, schema in {**SILVER_DDL, **GOLD_DDL}.items():
        location = f"{root.rstrip('/')}/{name}"
        layout = ""
        if name == "fact_property_listings":
            keys = ", ".join(FACT_LAYOUT)
            layout = f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {FACT_BUCKETS} BUCKETS"
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` ({column_ddl(schema, name)}) USING parquet"
                  f"{layout} LOCATION '{location}'")
        rows.append((name, location, len(schema.fields)))
    return spark.createDataFrame(rows, "table_name string, location string, columns int")


def fill_layer_tables(spark: SparkSession, declared: DataFrame, database: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Insert loaded layer tables into their declared ones, leaving the audit
    times to the declared defaults; returns ``declared`` with ``row_count``."""
    for name, df in tables.items():
        append_with_defaults(spark, f"`{database}`.`{name}`", df.drop("created_timestamp", "updated_timestamp"))
    counts = row_counts({name: spark.table(f"`{database}`.`{name}`") for name in tables})
    return declared.join(counts, "table_name", "left")


def append_with_defaults(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Insert the columns ``df`` has into a declared table; the table's column
    defaults (audit timestamps, flags, scores) fill the others."""
    view = "_append_" + run_id().replace("-", "_")
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    try:
        spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
