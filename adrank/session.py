"""Spark session setup, shared scratch space and concurrent execution of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adrank.monitoring import logger
from adrank.sources.files import SCRATCH_PARQUET_OPTIONS, Location

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording call sites costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same plans, so cache the generated code and share it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    # Splitting a skewed partition is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid the sort when all partitions of one side fit in this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Counts per product overflow the small first-level hash map, which then only adds a probe.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. The tuning does not affect their results.

    ``SQL_DEFAULTS`` apply only to keys not set by ``settings`` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("adrank").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size, unless the session sets it explicitly.

    A partitioned write sorts each task's rows first. A compressed split of the default size
    decompresses to gigabytes and would spill to disk in full.
    """
    key = "spark.sql.files.maxPartitionBytes"
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, "16m")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="adrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/adrank-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a shared Parquet table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    location, materialized_df = _write_scratch(rows)
    location.delete_on_exit()
    return materialized_df


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit so streams do not accumulate files."""
    location, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        location.delete()


def _write_scratch(rows: DataFrame) -> tuple[Location, DataFrame]:
    spark = rows.sparkSession
    location = Location(spark, new_scratch_dir(spark, "step"))
    rows.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(location.uri)
    return location, spark.read.schema(rows.schema).parquet(location.uri)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Outcome], items: Iterable[Item]
) -> dict[Item, Outcome]:
    """Run ``job`` in one thread per item. All jobs finish before any failure is raised."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    failures = [error for future in futures.values() if (error := future.exception())]
    for error in failures[1:]:
        logger.error(
            "a job failed beside the one whose error is raised", exc_info=error
        )
    return {item: future.result() for item, future in futures.items()}
