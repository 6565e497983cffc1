"""Raw scraped JSON files: one payload per file, a JSON array of documents.

Payloads are parsed with an explicit schema inside the executors, one file
per row, so files spread over tasks however many arrive. A payload that is
not one valid JSON array goes to a quarantine with the reason instead of
failing the job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow import schemas
from estateflow.functions.json_text import is_json, quote_numbers
from estateflow.operators import nested
from estateflow.operators.quality import row_counts
from estateflow.plans import star
from estateflow.plans.bronze import BRONZE_TABLES
from estateflow.session import materialize
from estateflow.sources.files import scan_files
from estateflow.sources.tables import TableStore

REASON_NOT_ARRAY = "payload is not a JSON array"
REASON_INVALID = "payload is not valid JSON"
REASON_NOT_DOCUMENTS = "array elements are not listing documents"
# Where a document was found.
PLACE = ("file_name", "file_id", "doc_index")


def check_json(files: DataFrame) -> DataFrame:
    """Files with ``_problem``: why the payload is not one valid JSON array, else NULL."""
    payload = F.col("payload")
    shaped = payload.rlike(r"^[ \t\r\n]*\[") & payload.rlike(r"\][ \t\r\n]*$")
    return files.withColumn("_problem", F.when(~F.coalesce(shaped, F.lit(False)), F.lit(REASON_NOT_ARRAY))
                            .when(~is_json(payload), F.lit(REASON_INVALID)))


def check_payloads(files: DataFrame) -> DataFrame:
    """Files with their parsed documents (``_parsed``) and rejection reason
    (``_problem``), NULL when the payload is one valid JSON array.

    Numbers are read as text in the payload's own spelling.
    """
    parsed = check_json(files).withColumn("_parsed", F.when(
        F.col("_problem").isNull(), F.from_json(quote_numbers(F.col("payload")), schemas.RAW_PAYLOAD)))
    return parsed.withColumn("_problem", F.coalesce("_problem", F.when(F.col("_parsed").isNull(), F.lit(REASON_NOT_DOCUMENTS))))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine) of checked files."""
    docs = (checked.filter(F.col("_problem").isNull())
            .select("file_id", "file_name", F.posexplode("_parsed").alias("doc_index", "doc")))
    quarantine = checked.filter(F.col("_problem").isNotNull()).select(
        "file_id", "file_name", F.col("_problem").alias("reason"))
    return docs, quarantine


def split_payloads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine): documents are (file_id, file_name, doc_index,
    doc) for valid payloads; quarantine is (file_id, file_name, reason)."""
    return split_checked(check_payloads(files))


def flatten_documents(docs: DataFrame, keep: tuple[str, ...] = ("file_id", "doc_index")) -> DataFrame:
    """Flat listing rows of parsed documents, after the ``keep`` columns."""
    doc = F.col("doc")
    cols = {**nested.scalar_columns(doc), **nested.nested_columns(doc)}
    cols["min_price"] = doc["min_price"].try_cast("bigint")
    cols["max_price"] = doc["max_price"].try_cast("bigint")
    out = docs.select(*keep, *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("doc_index", F.col("doc_index").cast("int")) if "doc_index" in keep else out


def parse_scrape_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flat listings keyed by file_id and doc_index, quarantine). The payloads
    are parsed once and written, so both results read the parsed documents."""
    docs, quarantine = split_checked(materialize(check_payloads(files).drop("payload")))
    return flatten_documents(docs), quarantine


def scan_scraped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped JSON files below ``folder``, which holds each file under a folder
    named by the file's number: ``<file_id>/<file_name>``."""
    name = F.col("file_name")
    return scan_files(spark, folder).select(
        F.substring_index(name, "/", 1).try_cast("bigint").alias("file_id"),
        F.regexp_replace(name, "^[^/]*/", "").alias("file_name"), F.col("content").cast("string").alias("payload"))


def files_to_star(spark: SparkSession, folder: str, catalog: DataFrame, store: TableStore, as_of: dt.date) -> DataFrame:
    """The whole main chain from scraped JSON files to the gold star schema.

    Files that are not valid go to the ``scrape_quarantine`` table with the
    reason. Of several versions of a project with the same posting text, the
    one in the greatest file name, file number and position counts. Returns
    (layer, table_name, row_count) of all tables.
    """
    docs, quarantine = split_checked(materialize(check_payloads(scan_scraped_files(spark, folder)).drop("payload")))
    store.overwrite("scrape_quarantine", quarantine)
    silver_tables = star.load_layers(flatten_documents(docs, PLACE), store, source=PLACE)
    star.load_gold(silver_tables, catalog, store, as_of)
    layers = {"bronze": BRONZE_TABLES, "silver": star.SILVER_TABLES, "gold": star.GOLD_TABLES}
    counts = [row_counts({n: store.read(n) for n in names}).select(F.lit(layer).alias("layer"), "table_name", "row_count")
              for layer, names in layers.items()]
    counts.append(row_counts({"quarantine": store.read("scrape_quarantine")}).select(F.lit("quarantine").alias("layer"), "table_name", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def head_records(files: DataFrame, n: int = 900) -> DataFrame:
    """The first ``n`` parsed documents ordered by file name, file id and
    position in the file.

    The files are first counted by the length of their arrays alone, and only
    those that hold the first ``n`` documents are parsed in full. Should some
    of them turn out invalid, so that documents are missing, all files are.
    """
    length = F.json_array_length("payload")
    first = (files.select("file_name", "file_id", length.alias("documents")).filter("documents > 0")
             .orderBy("file_name", "file_id").limit(n).collect())
    last, held = None, 0
    for last in first:
        held += last["documents"]
        if held >= n:
            break
    if held >= n:
        name, number = F.col("file_name"), F.col("file_id")
        needed = files.filter((name < last["file_name"]) | ((name == last["file_name"]) & (number <= last["file_id"])))
        head = materialize(_first_records(needed, n))
        if head.count() == n:
            return head
    return _first_records(files, n)


def _first_records(files: DataFrame, n: int) -> DataFrame:
    flat = flatten_documents(split_payloads(files)[0], PLACE)
    return flat.orderBy(*PLACE).limit(n)


def _json_type(value: object) -> str:
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds.get(type(value), "number")


def document_fields(document: dict) -> set[tuple[str, str]]:
    """(path, JSON type) of every value inside a document, at any depth."""
    found, left = set(), [("", document)]
    while left:
        path, value = left.pop()
        inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value]
        for key, child in inner:
            at = f"{path}[]" if isinstance(value, list) else f"{path}.{key}" if path else key
            found.add((at, _json_type(child)))
            if isinstance(child, (dict, list)):
                left.append((at, child))
    return found


def field_profile(files: DataFrame) -> DataFrame:
    """The fields found in scraped files, by path and JSON type: documents and
    files that have them, and when such files were first and last fetched.

    Files that are not JSON arrays and elements that are not objects are left out. Each
    file is read in its task and gives one row per field.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for payload, fetched in zip(batch["payload"].to_pylist(), batch["fetched_at"], strict=True):
                counts = Counter(f for d in json.loads(payload) if isinstance(d, dict) for f in document_fields(d))
                rows += [(path, kind, n, fetched.as_py()) for (path, kind), n in counts.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["path", "json_type", "n", "fetched_at"])

    valid = check_json(files).filter(F.col("_problem").isNull()).select("payload", "fetched_at")
    found = valid.mapInArrow(profile, "path string, json_type string, n bigint, fetched_at timestamp_ntz")
    return found.groupBy("path", "json_type").agg(
        F.sum("n").alias("documents"), F.count(F.lit(1)).alias("files"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
