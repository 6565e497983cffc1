"""Data-quality measurements: counts, NULL profiles, cleaning funnels,
unparsed values and duplicate reports. Each is one aggregate pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def audit_unparsed(raw: DataFrame, parsed: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Rows (id, field, raw_value) where text is present but parsing gave NULL.

    ``parsed`` maps a field name to (raw text, parse-failed condition).
    """
    checks = F.array(*[
        F.struct(F.lit(name).alias("field"), text.alias("raw_value"),
                 (text.isNotNull() & failed).alias("bad"))
        for name, (text, failed) in parsed.items()
    ])
    return (raw.select("id", F.explode(F.filter(checks, lambda c: c["bad"])).alias("c"))
            .select("id", "c.field", "c.raw_value"))


def duplicate_report(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Repeated rows and repeated keys of one table, before deduplication.

    Distinct whole rows are counted with their multiplicity first, then per
    key, then overall, so no step holds more than one group per key.
    """
    rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    k = F.col(key)
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.sum("_versions").cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(k.isNotNull()).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("_versions") >= 2)).alias("shared_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_keys", "distinct_keys", "shared_keys",
    )


def duplicate_report_sql(table: str, key: str) -> str:
    """Reference SQL (DuckDB) of :func:`duplicate_report` for one table."""
    return f"""
SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
  (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
                         GROUP BY {key} HAVING count(*) >= 2)) AS shared_keys
"""


# Both raw listing tables, as the duplicate report job reads them.
DUPLICATE_REPORT_SQL = (duplicate_report_sql("listing_docs", "id") + " UNION ALL "
                        + duplicate_report_sql("listing_history", "Property_id"))


def null_profile_sql(relation: str, columns: list[str]) -> str:
    """Reference SQL (DuckDB) of :func:`null_profile` over ``relation``."""
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns)
    return (f"UNPIVOT (SELECT {counts} FROM ({relation})) ON {', '.join(columns)} "
            f"INTO NAME column_name VALUE null_count")


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """A few rows of a table for a look, ordered by ``order`` (a top-n) so the
    preview is repeatable; without an order, any ``n`` rows."""
    return (df.orderBy(*order) if order else df).limit(n)
