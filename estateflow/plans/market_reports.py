"""Reports that set projects against their market: past and present rates per
locality, and a price cube with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.functions import amounts, labels, text


def _place(city: str, locality: str) -> dict:
    return {"city": F.lower(text.strip_unicode(city)), "locality": F.lower(text.strip_unicode(locality))}


def locality_price_growth(history: DataFrame, properties: DataFrame) -> DataFrame:
    """Mean historical and current price per square foot of each locality that
    has both, and the growth between them.

    ``properties`` are silver properties before their gaps are filled, so that
    only published rates count. Names match without outer white space and case.
    """
    past = (amounts.with_clean_numeric(history, ["Price_per_unit_area"])
            .select(*[c.alias(n) for n, c in _place("City_name", "Locality_Name").items()], F.col("Price_per_unit_area").alias("rate"))
            .groupBy("city", "locality").agg(F.count("rate").alias("past_adverts"), F.avg("rate").alias("past_rate")))
    now = (properties.select(*[c.alias(n) for n, c in _place("city", "locality").items()], F.col("avg_price_per_sqft").alias("rate"))
           .groupBy("city", "locality").agg(F.count("rate").alias("current_projects"), F.avg("rate").alias("current_rate")))
    # Joined by equality, names that are NULL match nothing.
    return past.filter("past_adverts > 0").join(now.filter("current_projects > 0"), ["city", "locality"]).select(
        "city", "locality", "past_adverts", "current_projects", "past_rate", "current_rate",
        (F.col("current_rate") / F.nullif("past_rate", F.lit(0.0)) - 1).alias("growth"))


def market_cube(properties: DataFrame, status: DataFrame, configurations: DataFrame) -> DataFrame:
    """Projects and prices by city, price tier, construction status and
    configuration type, for each of the 16 subsets of these columns.

    ``level`` adds 8, 4, 2 and 1 for the columns totalled, in this order. A
    project has one row for each configuration type, which is unique, and one
    where types are totalled; so it counts once everywhere without counting
    distinct ids.
    """
    named = status.select("id", labels.status_name("is_under_construction", "is_ready_to_move").alias("status_name"))
    projects = properties.join(named, "id", "left").select(
        "id", "city", labels.price_tier("max_price_val").alias("tier"), F.coalesce("status_name", F.lit(labels.UNKNOWN)).alias("status_name"),
        "min_price_val", "max_price_val")
    typed = projects.join(configurations.select("id", "config_type").distinct(), "id", "left")
    measures = [F.count(F.lit(1)).alias("projects"), F.min("min_price_val").alias("min_price"), F.max("max_price_val").alias("max_price"),
                F.avg((F.col("min_price_val") + F.col("max_price_val")) / 2).alias("avg_price")]
    columns = ["city", "tier", "status_name"]
    subsets = [[c for k, c in enumerate(columns) if not n >> k & 1] for n in range(8)]
    detailed = typed.groupingSets([[*s, "config_type"] for s in subsets], *columns, "config_type").agg(F.grouping_id().cast("int").alias("level"), *measures)
    totalled = projects.cube(*columns).agg((F.grouping_id() * 2 + 1).cast("int").alias("level"), *measures).withColumn("config_type", F.lit(None).cast("string"))
    # An empty table has a grand total of its own accord.
    return detailed.unionByName(totalled).filter("projects > 0").select(
        "level", *columns, "config_type", "projects", "min_price", "max_price", "avg_price")
