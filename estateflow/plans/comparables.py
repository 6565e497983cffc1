"""Nearest priced projects of every project, found exactly on a grid of cubes.

The earth is laid in cubes of eleven sizes, each four times as wide as the last,
so poles and the date line need no special care. A place searches cubes of the
smallest size whose own cube holds enough rated projects: these lie no farther
than its farthest corner, so nothing beyond that can be among the nearest. Dense
cities therefore search metres and lone villages many kilometres. A rated project
meets only places whose own smaller cube holds few rated ones, so work grows with
the rows as long as projects without a rate lie among those with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estateflow.session import materialize

EARTH_M = 6_371_000.0
SMALLEST_CUBE_M = 25.0
WIDEST = 10  # cubes of this level hold the whole earth
# Few places search cubes this wide, but these may hold most projects: each is
# dealt into parts, and the places visit all of them.
DEALT_FROM, PARTS = 7, 32
_AXES = ("x", "y", "z")


def _side(level: str = "level") -> Column:
    return F.lit(SMALLEST_CUBE_M) * F.pow(F.lit(4.0), level)


def _position() -> dict[str, Column]:
    """Metres along three axes from a corner of the cube around the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_M + EARTH_M, "y": F.cos(lat) * F.sin(lon) * EARTH_M + EARTH_M, "z": F.sin(lat) * EARTH_M + EARTH_M}


def _cube_key(*index: Column) -> Column:
    """One number for a level and three indexes below 2^19."""
    key = F.col("level").cast("bigint")
    for i in index:
        key = key * 2 ** 19 + i
    return key


def _on_all_levels(places: DataFrame) -> DataFrame:
    levelled = places.withColumns(_position()).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(WIDEST))))
    return levelled.withColumn("cube", _cube_key(*[F.floor(F.col(a) / _side()) for a in _AXES]))


def _parts() -> Column:
    return F.when(F.col("level") >= DEALT_FROM, PARTS).otherwise(1)


def _searched_cubes(places: DataFrame) -> DataFrame:
    """The cubes within each place's ``reach`` that the earth's surface crosses."""
    gap, inner, outer = [], [], []
    cubes = places
    for a in _AXES:
        last = F.floor(F.lit(2 * EARTH_M) / _side())
        lowest, highest = (F.floor((F.col(a) + s * F.col("reach")) / _side()) for s in (-1, 1))
        cubes = cubes.withColumn(f"i{a}", F.explode(F.sequence(F.greatest(lowest, F.lit(0)), F.least(highest, last))))
        low, high = F.col(f"i{a}") * _side(), (F.col(f"i{a}") + 1) * _side()
        gap.append(F.greatest(low - F.col(a), F.col(a) - high, F.lit(0.0)))
        inner.append(F.greatest(low - EARTH_M, EARTH_M - high, F.lit(0.0)))
        outer.append(F.greatest(F.abs(low - EARTH_M), F.abs(high - EARTH_M)))
    length = lambda parts: F.sqrt(sum(p * p for p in parts))
    near = cubes.filter((length(gap) <= F.col("reach")) & (length(inner) <= EARTH_M + 1) & (length(outer) >= EARTH_M - 1))
    return near.select("latitude", "longitude", *_AXES, "reach", _cube_key(*[F.col(f"i{a}") for a in _AXES]).alias("cube"),
                       F.explode(F.sequence(F.lit(0), _parts() - 1)).alias("part"))


def _metres(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.round(2 * EARTH_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def nearest_rated(projects: DataFrame, count: int) -> DataFrame:
    """For every distinct place of ``projects`` (id, latitude, longitude, rate) the
    ``count`` nearest projects with a rate, as ``nearest``: an array of (metres,
    id, rate) by distance, then id. Places have no row where no project has a rate.
    """
    # Projects at one place are equally far from any other, so its first ids stand for all.
    by_id = Window.partitionBy("latitude", "longitude").orderBy("id")
    rated = (projects.filter("rate IS NOT NULL").withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= count).drop("_n"))
    targets = _on_all_levels(rated)
    full = targets.groupBy("cube").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= count)
    places = (_on_all_levels(projects.select("latitude", "longitude").distinct()).select("latitude", "longitude", "level", "cube")
              .join(full, "cube", "left").groupBy("latitude", "longitude")
              .agg(F.coalesce(F.min(F.when(F.col("held").isNotNull(), F.col("level"))), F.lit(WIDEST)).alias("level")))
    # Two metres more keep projects whose rounded distance ties with the last one's.
    corner = F.sqrt(sum(F.pow(F.greatest(F.pmod(F.col(a), _side()), _side() - F.pmod(F.col(a), _side())), F.lit(2.0)) for a in _AXES))
    reach = F.least(corner, F.lit(2 * EARTH_M)) + 2
    searched = _searched_cubes(places.withColumns(_position()).withColumn("reach", reach))
    found = targets.select("cube", F.pmod(F.xxhash64("id"), _parts()).cast("int").alias("part"), "id", "rate",
                           *[F.col(c).alias(f"to_{c}") for c in ("latitude", "longitude", *_AXES)])
    met = (searched.join(found, ["cube", "part"])
           .filter(sum(F.pow(F.col(a) - F.col(f"to_{a}"), 2) for a in _AXES) <= F.pow("reach", F.lit(2.0)))
           .select("latitude", "longitude", _metres("latitude", "longitude", "to_latitude", "to_longitude").alias("metres"), "id", "rate"))
    by_distance = Window.partitionBy("latitude", "longitude").orderBy("metres", "id")
    return (met.withColumn("_n", F.row_number().over(by_distance)).filter(F.col("_n") <= count)
            .groupBy("latitude", "longitude").agg(F.array_sort(F.collect_list(F.struct("metres", "id", "rate"))).alias("nearest")))


def comparable_projects(properties: DataFrame, count: int = 10) -> DataFrame:
    """Each project's price per square foot against the mean of its ``count``
    nearest other projects with a published rate.

    ``properties`` are silver properties before their gaps are filled, one per
    id. Projects off the globe are left out; a project without a rate still
    gets its comparables.
    """
    projects = materialize(properties.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
                           .select("id", "latitude", "longitude", F.col("avg_price_per_sqft").alias("rate")))
    # One more than asked for, since a rated project finds itself.
    near = nearest_rated(projects, count + 1)
    others = F.slice(F.filter("nearest", lambda n: n["id"] != F.col("id")), 1, count)
    compared = projects.join(near, ["latitude", "longitude"], "left").select(
        "id", "rate", F.coalesce(others, F.array().cast("array<struct<metres:bigint,id:string,rate:double>>")).alias("others"))
    total = F.aggregate("others", F.lit(0.0), lambda s, n: s + n["rate"])
    summed = compared.select("id", F.col("rate").alias("price_per_sqft"), F.size("others").alias("comparables"),
                             F.try_element_at("others", F.lit(-1))["metres"].alias("farthest_m"),
                             (total / F.nullif(F.size("others"), F.lit(0))).alias("comparable_rate"))
    return summed.withColumn("price_ratio", F.col("price_per_sqft") / F.nullif("comparable_rate", F.lit(0.0)))
