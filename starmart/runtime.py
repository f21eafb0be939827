"""Spark session setup, shared scratch storage and helpers for materializing intermediate results."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Rows of count data that one task can sort or aggregate in a few hundred megabytes.
ROWS_PER_TASK = 500_000

# The equivalent limit for rows that are each unpivoted into nine before sorting.
PACKED_ROWS_PER_TASK = 200_000

# Static configs that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites doubles the time it takes to build a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default SQL configs for the jobs. Values already set on the session take precedence.
SQL_DEFAULTS = {
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A feed row is about ten bytes in Parquet, so even half a megabyte justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Each aggregated row is unpivoted into nine after the shuffle, so small partitions are still expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state grows over time, so it must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default SQL configs without overriding values already set on the session."""
    for key, value in (
        SQL_DEFAULTS | (_local_defaults(spark) if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_folder(spark)}/starmart-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Like a checkpoint, the copy survives executor loss. Downstream queries also benefit from size
    statistics and column pruning.
    """
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across several writes and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for an explicit repartition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return a task count targeting ``rows_per_task`` rows each, with at least one task per core.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory used by small count values.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch scan that has fewer partitions than cores; larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's final tasks overlap with the next job.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        # A streaming query opens one state store per partition, and 200 are far too many for one machine.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # On a local file system the default manager spawns several shell commands per file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
