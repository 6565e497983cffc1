"""Fair prices of projects, learned from the other projects.

A hedonic regression: the logarithm of the price is explained by sizes, rooms,
place, amenities and status. Projects are dealt into folds by id, and those of
a fold are estimated by a model that has seen only the other folds, so a
project's own price never reaches its estimate.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.schemas import SILVER_AMENITIES, SILVER_STATUS
from estateflow.session import materialize, run_concurrently

SIZES = ("min_size", "max_size", "property_area_sqft")
COUNTS = ("bedrooms", "bathrooms")
PLACES = ("city", "locality", "region", "state", "seller_type")
FLAGS = tuple(n for s in (SILVER_STATUS, SILVER_AMENITIES) for n in s.fieldNames() if n != "id")
HASHED_COLUMNS = 512
FOLDS = 4
# With fewer priced projects than this in the other folds, their mean is the estimate.
LEAST_TO_FIT = 50


def _features(properties: DataFrame, status: DataFrame, amenities: DataFrame) -> DataFrame:
    """One row per project: its price, its fold and what explains the price."""
    price = (F.col("min_price_val") + F.col("max_price_val")) / 2
    usable = lambda c: F.col(c).between(1, 1e9)
    numbers = {f"log_{c}": F.when(usable(c), F.log(F.col(c))).otherwise(0.0) for c in SIZES}
    numbers |= {f"known_{c}": F.coalesce(usable(c), F.lit(False)).cast("double") for c in SIZES}
    numbers |= {f"log_{c}": F.log1p(F.when(F.col(c).between(0, 1000), F.col(c)).otherwise(0).cast("double")) for c in COUNTS}
    numbers |= {c: F.coalesce(F.col(c), F.lit(False)).cast("double") for c in FLAGS}
    names = {c: F.coalesce(F.lower(F.trim(c)), F.lit("")) for c in PLACES}
    return (properties.join(status, "id", "left").join(amenities, "id", "left")
            .select("id", price.alias("price"), F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
                    *[c.alias(n) for n, c in (numbers | names).items()])
            .withColumn("log_price", F.when(F.col("price") > 0, F.log("price"))))


def _as_vectors(described: DataFrame) -> DataFrame:
    numbers = [c for c, kind in described.dtypes if kind == "double" and c not in ("price", "log_price")]
    hashed = FeatureHasher(inputCols=list(PLACES), outputCol="places", numFeatures=HASHED_COLUMNS).transform(described)
    return VectorAssembler(inputCols=[*numbers, "places"], outputCol="features").transform(hashed)


def estimate_prices(properties: DataFrame, status: DataFrame, amenities: DataFrame) -> DataFrame:
    """Each project's ``price``, the middle of its bounds, and an ``estimate`` in
    rupees made without it, for projects without a price too.

    ``properties`` has one row per id. The estimate is NULL only where no other
    project has a price above 0. Estimates stay within the prices learned from,
    however odd a project's sizes are.
    """
    described = materialize(_features(properties, status, amenities))
    priced = described.filter("log_price IS NOT NULL")
    # One row per fold and the two first priced projects come to the driver.
    folds = {r["fold"]: r for r in priced.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("total"), F.min("log_price").alias("low"), F.max("log_price").alias("high")).collect()}
    first = priced.orderBy("id").select("id", "price").limit(2).collect()
    rows = _as_vectors(described)
    regression = LinearRegression(labelCol="log_price", regParam=0.01, solver="normal")

    def estimated(fold: int) -> DataFrame:
        own, others = rows.filter(F.col("fold") == fold), [r for f, r in folds.items() if f != fold]
        count = sum(r["n"] for r in others)
        if count >= LEAST_TO_FIT:
            model = regression.fit(rows.filter((F.col("fold") != fold) & F.col("log_price").isNotNull()))
            low, high = min(r["low"] for r in others), max(r["high"] for r in others)
            estimate = F.exp(F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction"))))
            return model.transform(own).select("id", "price", estimate.alias("estimate"))
        if count:
            estimate = F.lit(sum(r["total"] for r in others) / count)
            return own.select("id", "price", F.exp(estimate).alias("estimate"))
        # All priced projects share this fold: the first other one speaks for them.
        estimate = F.lit(None).cast("double")
        for r in reversed(first):
            estimate = F.when(F.col("id") != r["id"], F.lit(r["price"])).otherwise(estimate)
        return own.select("id", "price", estimate.alias("estimate"))

    parts = run_concurrently({fold: lambda fold=fold: estimated(fold) for fold in range(FOLDS)})
    result = parts[0]
    for fold in range(1, FOLDS):
        result = result.unionByName(parts[fold])
    return result
