"""Input tables and the layer table store.

Layer tables are plain file folders (Parquet by default) under one root. Each write goes to a
new segment folder, and a segment only counts once Spark's job commit has
written its ``_SUCCESS`` marker, so a stopped or failed write never leaves a
partial table visible. An overwrite writes a ``base`` segment that hides
everything before it (the switch to a new location); an append writes an
``add`` segment on top. Readers see the latest base plus later adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estateflow.session import run_id


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class _Fs:
    """The Hadoop file system of a path, reached through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path) if s.isDirectory())

    def has(self, *names: str) -> bool:
        p = self._path
        for n in names:
            p = self._jvm.org.apache.hadoop.fs.Path(p, n)
        return bool(self._fs.exists(p))


class TableStore:
    """Named tables under ``root`` with atomic replace and append, stored in
    ``fmt`` (Parquet by default, any file format Spark writes)."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def segments(self, name: str) -> list[str]:
        """Committed segment folders of the current version, oldest first."""
        fs = _Fs(self.spark, self.path(name))
        committed = [s for s in fs.children() if s.split("-", 1)[0] in ("base", "add")
                     and fs.has(s, "_SUCCESS")]
        committed.sort(key=lambda s: s.split("-", 1)[1])
        bases = [i for i, s in enumerate(committed) if s.startswith("base-")]
        start = bases[-1] if bases else 0
        return [f"{self.path(name)}/{s}" for s in committed[start:]]

    def exists(self, name: str) -> bool:
        return bool(self.segments(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed data under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(paths)

    def _write(self, name: str, df: DataFrame, kind: str) -> str:
        target = f"{self.path(name)}/{kind}-{run_id()}"
        df.write.mode("errorifexists").format(self.fmt).save(target)
        return target

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table: write a new location, then it becomes current."""
        self._write(name, df, "base")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        self._write(name, df, "add")
        return self.read(name, df.schema)

    def append_once(self, name: str, df: DataFrame, token: str) -> None:
        """Append ``df`` unless a committed segment tagged ``token`` exists.

        Streaming micro-batches pass their batch id: a batch replayed after a
        restart finds its committed segment and writes nothing, while an
        attempt that never committed stays invisible and is written anew.
        """
        fs = _Fs(self.spark, self.path(name))
        done = any(s.startswith("add-") and s.endswith(f"-{token}") and fs.has(s, "_SUCCESS")
                   for s in fs.children())
        if not done:
            target = f"{self.path(name)}/add-{run_id()}-{token}"
            df.write.mode("errorifexists").format(self.fmt).save(target)

    def write_clustered(self, name: str, df: DataFrame, keys: list[str],
                        partitions: int | None = None) -> DataFrame:
        """Replace the table laid out by ``keys``: range-partitioned and sorted
        within files, so min/max statistics let readers skip row groups."""
        n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        return self.overwrite(name, laid_out)
