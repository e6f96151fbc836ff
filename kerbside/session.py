"""Spark session setup, shared scratch space, and helpers for checkpointing, caching and concurrent jobs."""

import operator
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.storage import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BYTES_PER_SHUFFLE_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than letting larger partitions spill.
MAX_SHUFFLE_PARTITIONS = 200_000

# Applied whenever the library writes or persists data, including in externally created sessions.
WRITE_SETTINGS = {
    # The default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # This is also the minimum split size. The default of 4 MB can hold millions of well-compressed readings.
    "spark.sql.files.openCostInBytes": "524288",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, AQE cannot coalesce a cached plan's shuffle partitions, however small they are.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# None of these affect results; every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One update cycle generates more classes than the default cache size of 100, and later cycles reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **WRITE_SETTINGS,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with default settings. Master and memory come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("kerbside")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Set the shuffle partition count from the input size, with at least one per core, unless already configured.

    Adaptive query execution coalesces small shuffle partitions but never adds partitions to an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        num_partitions = min(
            get_input_bytes() // BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring any changed values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if previous_values[key] != value
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path in the shared directory. Its contents last until the application exits."""
    shared_dir = shared_folder(spark)
    return f"{FileSystem(spark, shared_dir).new_temporary_folder(shared_dir)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory and on disk, and unpersist on exit. Lost blocks are recomputed."""
    with session_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``task`` to independent items in a thread pool so that large tables don't block small ones."""
    # Apply the settings around the whole pool so the first task to finish doesn't revert them for the others.
    with session_settings(spark, WRITE_SETTINGS), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables with ``map_concurrently``."""
    return map_concurrently(spark, operator.call, tasks)
