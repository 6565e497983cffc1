"""Grouped flags and median fills.

All of these are hash aggregates with map-side partial aggregation, so a hot
key is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions.text import trim_spaces

# Status tags and the flag each one sets.
STATUS_TAGS = {
    "is_rera_approved": "RERA Approved",
    "is_new_booking": "New Booking",
    "is_under_construction": "Under Construction",
    "is_ready_to_move": "Ready to Move",
    "has_project_tag": "Project",
}
# Society amenities and the flag each one sets.
TRACKED_AMENITIES = {
    "has_gated_community": "Gated Community",
    "has_gym": "Gym",
    "has_lift": "Lift",
    "has_parking": "Parking",
    "has_pool": "Pool",
}
# Accuracy of the approximate medians: relative rank error 1 / accuracy.
MEDIAN_ACCURACY = 10_000


def value_flags(df: DataFrame, key: str, value: str, flags: Mapping[str, str] | None = None,
                prefix: str = "has_") -> DataFrame:
    """Per key, one flag per wanted value: true when some trimmed value equals
    it exactly. This is a pivot over fixed values, so no pass is needed to
    discover them. With ``flags=None`` the values are discovered first (one
    distinct aggregate, whose size is the number of distinct values) and each
    gets a column ``prefix + value``."""
    v = trim_spaces(value)
    if flags is None:
        seen = [r[0] for r in df.select(v.alias("v")).filter("v IS NOT NULL").distinct().orderBy("v").collect()]
        flags = {prefix + s: s for s in seen}
    aggs = [F.bool_or(v.eqNullSafe(F.lit(want))).alias(name) for name, want in flags.items()]
    return df.groupBy(key).agg(*aggs)


def column_medians(df: DataFrame, columns: Sequence[str], prefix: str = "median_",
                   accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row: the approximate median of each column over its non-NULL values,
    all in one aggregate. An all-NULL column gives NULL."""
    return df.agg(*[
        F.percentile_approx(F.col(c), 0.5, accuracy).cast("double").alias(prefix + c) for c in columns
    ])


def median_values(df: DataFrame, columns: Sequence[str],
                  accuracy: int = MEDIAN_ACCURACY) -> dict[str, float | None]:
    """The medians as numbers: one aggregate job whose result is one row."""
    row = column_medians(df, columns, "", accuracy).first()
    return {c: row[c] for c in columns}


def fill_with_medians(df: DataFrame, columns: Sequence[str],
                      accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Replace NULLs in ``columns`` by the column medians over ``df``.

    The medians are computed first (one job, one-row result) and then applied
    as constants in a narrow projection; ``df`` is scanned twice, so callers
    pass a materialised frame.
    """
    med = median_values(df, columns, accuracy)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(med[c]).cast(df.schema[c].dataType)) for c in columns
    })
