"""Cleans a corpus of documents and lays it out for training.

Documents in no known language go, one of each group of near duplicates
stays, documents that share passages with the benchmark go, sources are mixed
to their target weights, and the result is cut into shards.

Each stage takes the session, the documents the previous stage kept, and the
folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.llm.curve_sharding import document_dimensions, shard_by_curve, text_size
from estateflow.llm.decontamination import remove_contaminated
from estateflow.llm.inputs import read_table
from estateflow.llm.language_id import identify_languages
from estateflow.llm.near_duplicates import drop_near_duplicates
from estateflow.llm.source_mixing import apply_mix, cyclic_weights
from estateflow.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known with enough confidence, with their own
    columns whatever these are called."""
    whole = docs.select(F.struct("*").alias("document"))
    return identify_languages(whole, text_col="document.text", declared_col="document.lang", host_col="document.source").filter(
        "accepted").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return apply_mix(docs, cyclic_weights(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot, in the order of the shards."""
    return shard_by_curve(docs, document_dimensions(size=text_size(F.col("text"))), ["source", "lang", "n_chars", "doc_id"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents after all stages; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
