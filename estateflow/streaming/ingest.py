"""Structured Streaming ingestion of scraped listings and scraped files.

Appends use Spark's file sink: its commit log under the checkpoint location
records which files every micro-batch wrote, so a restart neither loses a
batch nor writes one twice, and batch readers of the sink folder only see
committed files. The current-listings table is kept up to date by a
``foreachBatch`` merge that is idempotent: replaying a batch after a restart
merges the same rows again and gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estateflow import schemas
from estateflow.operators import nested
from estateflow.plans import scrape
from estateflow.plans.upsert import append_versions, compact, current_listings
from estateflow.sources.tables import TableStore

SOURCE_COLUMNS = ("scraped_at", "source_file")
LISTING_STREAM_SCHEMA = T.StructType(
    schemas.RAW_LISTING.fields
    + [T.StructField("scraped_at", T.TimestampNTZType(), True),
       T.StructField("source_file", T.StringType(), True)])
SCRAPE_FILE_SCHEMA = schemas.flat_schema(
    "file_id bigint, file_name string, fetched_at timestamp_ntz, payload string")


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream.

    ``path`` is a folder that receives files; a single file is streamed as
    its folder restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_listings(stream: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Flatten each arriving listing and append it, with its scrape time and
    source file, to the flat listing table at ``sink``. Late rows are ordinary
    rows here: nothing is aggregated, so nothing waits for a watermark."""
    flat = nested.flatten_listings(stream, SOURCE_COLUMNS)
    return _start(flat, sink, checkpoint, available_now)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave a stream when it first used ``checkpoint``; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]


def ingest_scrape_files(stream: DataFrame, store: TableStore, checkpoint: str, rows: str = "scraped_listings",
                        quarantine: str = "scrape_quarantine", available_now: bool = True) -> StreamingQuery:
    """Parse arriving scraped files once per micro-batch: flat rows to the
    ``rows`` table, invalid payloads to the ``quarantine`` table. Both appends
    are tagged with the stream's id and the batch id, so a batch replayed after
    a restart is not written twice, a file's rows appear once, and several
    streams can fill one table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = scrape.check_payloads(batch).persist()
        try:
            docs, bad = scrape.split_checked(checked)
            token = f"{_stream_id(batch.sparkSession, checkpoint)}-batch{batch_id:012d}"
            store.append_once(rows, scrape.flatten_documents(docs), token)
            store.append_once(quarantine, bad, token)
        finally:
            checked.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def maintain_latest(stream: DataFrame, store: TableStore, checkpoint: str, table: str = "current_listings",
                    available_now: bool = True, compact_every: int = 10,
                    on_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Keep the keyed ``table`` up to date from a stream of listings.

    Each micro-batch appends its versions (a write of the batch only) and the
    table is read through :func:`read_latest`, which keeps the latest version
    per id; every ``compact_every`` batches the table is rewritten as one row
    per id. A replayed batch appends rows already present, which the latest
    version rule absorbs, so restarts neither lose nor double-count.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = nested.bronze_parent(nested.flatten_listings(batch, SOURCE_COLUMNS), SOURCE_COLUMNS)
        append_versions(store, table, incoming)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(store, table)
        if on_batch is not None:
            on_batch(batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest(store: TableStore, table: str = "current_listings") -> DataFrame:
    """The current-listings table: latest version per id."""
    return current_listings(store, table)


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait until available-now queries have processed everything."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
