"""Keeping a current-listings table keyed by id.

A merge unions the incoming versions with the current table and keeps the
latest version per id. The ranking is a total order (posting text, scrape
time, source file, then every other column), so merging is idempotent and
independent of batch order and split: the table after any sequence of merges
equals one merge of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.operators.dedupe import latest_per_key, listing_version_order
from estateflow.sources.tables import TableStore


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per non-NULL id: its latest version."""
    return latest_per_key(rows, ["id"], listing_version_order())


def append_versions(store: TableStore, table: str, incoming: DataFrame) -> None:
    """Add listing versions to ``table`` without resolving them: a write of
    the batch only. Appending the same rows twice changes nothing once read
    through :func:`current_listings`."""
    store.append(table, incoming.filter(F.col("id").isNotNull()))


def current_listings(store: TableStore, table: str, schema=None) -> DataFrame:
    """The latest version per id over everything appended to ``table``."""
    return latest_versions(store.read(table, schema))


def compact(store: TableStore, table: str) -> DataFrame:
    """Replace ``table`` by its latest versions (one row per id)."""
    return store.overwrite(table, current_listings(store, table))


def merge_latest(store: TableStore, table: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` listing versions into ``table``; returns the new table."""
    rows = incoming.filter(F.col("id").isNotNull())
    if store.exists(table):
        rows = store.read(table, incoming.schema).unionByName(rows)
    return store.overwrite(table, latest_versions(rows))


def _latest_listings_sql() -> str:
    from estateflow.plans.bronze import BRONZE_PROPERTIES_WITH_SOURCE_SQL
    from estateflow.plans.silver import _TIEBREAK

    return f"""
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TIEBREAK}) AS _rank
  FROM ({BRONZE_PROPERTIES_WITH_SOURCE_SQL}) WHERE id IS NOT NULL) WHERE _rank = 1
"""


# Reference SQL (DuckDB) of the current-listings table after merging every
# listing version: the latest version of each non-NULL id.
LATEST_LISTINGS_SQL = _latest_listings_sql()
