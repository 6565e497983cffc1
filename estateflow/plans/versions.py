"""The full history of every scraped project as dated versions.

Every scrape of a project is an observation. Neighbouring observations that are
alike form one version, valid until the next one begins. Observations are kept,
so that rows which arrive late can split or merge versions where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.operators.dedupe import latest_per_key
from estateflow.operators.keys import assign_keys, match_rows
from estateflow.plans.star_updates import replace_rows
from estateflow.session import materialize
from estateflow.sources.tables import TableStore

OBSERVATIONS, VERSIONS = "listing_observations", "listing_versions"


def _neighbour(rows: DataFrame, step: int, value, name: str) -> DataFrame:
    """Add ``value`` of the same project's row ``step`` places on.

    Rows are numbered along (id, time) and joined on the number, which is
    unique: a project scraped very often spreads over many tasks.
    """
    placed = assign_keys(rows, "_at", ["id", "scraped_at"], reserved=-1)
    other = placed.select("id", (F.col("_at") - step).alias("_at"), value.alias(name))
    return placed.join(other, ["id", "_at"], "left").drop("_at")


def dated_versions(listings: DataFrame) -> DataFrame:
    """Bronze listings with ``scraped_at`` and ``source_file`` as versions: their
    columns, ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``.

    Of several rows of a project from the same time the one of the greatest
    source file counts, then of the greatest posting text. Rows without an id
    are left out.
    """
    seen = latest_per_key(listings, ["id", "scraped_at"], [F.col(c).desc_nulls_last() for c in ("source_file", "posted_date")]).drop("source_file")
    state = F.struct(*schemas.FLAT_SCALARS)
    begins = _neighbour(seen, -1, state, "_before").filter(~state.eqNullSafe(F.col("_before"))).drop("_before")
    return _neighbour(begins, 1, F.col("scraped_at"), "valid_to").select(
        *schemas.FLAT_SCALARS, F.col("scraped_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def add_versions(listings: DataFrame, store: TableStore, batch: str) -> DataFrame:
    """Bring the version table up to date with more listings, late ones included.

    Only the projects among them are worked out again. ``batch`` names the
    delivery, which is added once however often it is applied.
    """
    fresh = materialize(listings.filter(F.col("id").isNotNull()))
    store.append_once(OBSERVATIONS, fresh, batch)
    changed = fresh.select("id").distinct()
    versions = dated_versions(match_rows(store.read(OBSERVATIONS), changed, "left_semi"))
    return replace_rows(store, VERSIONS, changed, versions) if store.exists(VERSIONS) else store.overwrite(VERSIONS, versions)
