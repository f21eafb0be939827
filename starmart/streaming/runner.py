"""Helpers for running streaming queries and replaying static tables through them."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.runtime import ROWS_PER_TASK, new_scratch_folder
from starmart.sinks.folders import Folder


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame, the ``foreachBatch`` writer for its new or changed rows, and its checkpoint location."""

    rows: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    progress_folder: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With a trigger interval such as ``"1 minute"`` it keeps running; otherwise it processes available data and stops.
        """
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.progress_folder).start()


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = 100 * 2**30,
) -> DataFrame:
    """Recursively read the Parquet files under ``folder`` as a stream.

    A backlog is processed in batches of about ``batch_bytes``, which limits reprocessing after a failure.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(folder)


def run_available_now(streams: Sequence[Stream]) -> None:
    """Run streams concurrently until all available data is processed."""
    with _managed_queries(streams, None) as queries:
        for query in queries:
            query.awaitTermination()


def run_at_interval(streams: Sequence[Stream], every: str) -> None:
    """Run streams concurrently at the given trigger interval until one fails or is stopped."""
    with _managed_queries(streams, every) as queries:
        while not any(query.awaitTermination(1) for query in queries):
            continue


def replay(
    df: DataFrame,
    build_streams: Callable[[DataFrame], Sequence[Stream]],
    num_batches: int = 3,
) -> None:
    """Replay a static DataFrame through the streams returned by ``build_streams`` to backfill their tables.

    Consecutive rows are written straight to files, so no task has to buffer or sort them. The files are split
    round-robin into ``num_batches`` batches and moved to an inbox one batch at a time. The streams stop after each
    and resume from their checkpoints, as they would under a periodic trigger. Large inputs get more state partitions.
    """
    spark, row_count = df.sparkSession, df.count()
    folder = Folder(spark, new_scratch_folder(spark))
    rows_per_file = max(
        math.ceil(row_count / (num_batches * max(df.rdd.getNumPartitions(), 1))), 1
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder / "waiting")

    folder.make_folder("inbox")
    streams = build_streams(read_inbox(spark, folder / "inbox", df.schema))
    # Empty input still produces one file and therefore one batch, so the streams create their tables.
    staged_files = [
        name for name in folder.names("waiting") if name.startswith("part-")
    ]
    for batch_index in range(min(num_batches, len(staged_files))):
        folder.make_folder(f"inbox/{batch_index}")
        for name in staged_files[batch_index::num_batches]:
            folder.move(f"waiting/{name}", f"inbox/{batch_index}/{name}")
        with _state_partitions(
            spark, math.ceil(row_count / (num_batches * ROWS_PER_TASK))
        ):
            run_available_now(streams)


@contextmanager
def _state_partitions(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Give streams first started in this context at least ``min_partitions``, since AQE never resizes state."""
    # Without unloadOnCommit, an executor keeps write buffers for all its state stores, not just those of running tasks.
    overrides = {
        "spark.sql.shuffle.partitions": str(min_partitions),
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    needs_more_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) < min_partitions
    )
    original_conf = {
        name: spark.conf.get(name, None) for name in overrides if needs_more_partitions
    }
    try:
        for name in original_conf:
            spark.conf.set(name, overrides[name])
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def _managed_queries(
    streams: Sequence[Stream], every: str | None
) -> Iterator[list[StreamingQuery]]:
    queries = []
    try:
        for stream in streams:
            queries.append(stream.start(every))
        yield queries
    finally:
        for query in queries:
            query.stop()
