"""Spark session set-up and the folders a job writes to.

Jobs never pick a machine-local folder themselves: tables go under the
warehouse directory of the session (``spark.estateflow.warehouse.dir`` if set, else
``spark.sql.warehouse.dir``) and lineage cuts under the session's checkpoint
directory (``spark.checkpoint.dir``), both shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.estateflow.warehouse.dir"

# Settings the jobs are planned for: adaptive execution re-plans joins and
# coalesces or splits partitions from runtime sizes, and wall-clock timestamps
# are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "estateflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; settings already made win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run of a job."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def fresh_run_root(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the warehouse."""
    return f"{warehouse_root(spark)}/estateflow/{job}/{run_id()}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    target = sc.getConf().get("spark.checkpoint.dir", None)
    if target is None:
        target = f"{warehouse_root(spark)}/estateflow/_checkpoints"
        if not sc.master.startswith("local") and target.startswith("file:"):
            raise ValueError(f"executors may not share {target}: set spark.checkpoint.dir to shared storage")
    sc.setCheckpointDir(target)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it once as a Parquet table in the
    shared checkpoint directory and reading it back.

    Used where a plan would otherwise run twice (an aggregate over a result
    that is then reused) or where later steps must see fixed rows, such as
    surrogate keys numbered per partition. Unlike an eager ``checkpoint()``,
    which computes the lineage once for the action and again to write it,
    the write computes it once; a lost executor does not lose the rows.
    """
    spark = df.sparkSession
    target = f"{checkpoint_dir(spark).rstrip('/')}/estateflow-{run_id()}"
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when it arrives in fewer, such as one large file
    with few row groups. Inputs already split finer are returned unchanged,
    so large scans pay no extra shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def run_concurrently(tasks: dict, hook=None, workers: int = 8) -> dict:
    """Run independent jobs (name -> callable) as concurrent Spark jobs on one
    session; small jobs then share the cores instead of queueing. The first
    failure is raised after the others finish."""
    from concurrent.futures import ThreadPoolExecutor

    def run(name):
        if hook is not None:
            hook(name)
        return tasks[name]()

    with ThreadPoolExecutor(max_workers=min(workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(run, name) for name in tasks}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
