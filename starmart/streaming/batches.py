"""Exactly-once sinks for streaming micro-batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import interval
from starmart.operators.keyed import latest_per_key
from starmart.operators.reshape import union_by_name
from starmart.runtime import ROWS_PER_TASK, estimate_task_count
from starmart.sinks.tables import Table


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping the write if an earlier run wrote it but stopped before checkpointing."""
    if table.has_load(_batch_tag(batch_id)):
        # The batch must still be evaluated to advance the streaming state.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, _batch_tag(batch_id))


def get_time_range(
    batch: DataFrame, start: str, end: str, margin: timedelta
) -> tuple[Column, Column]:
    """Return the batch's time range, widened by ``margin``, as literals that allow file skipping."""
    bounds = batch.agg(F.min(start).cast("string"), F.max(end).cast("string")).first()
    earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return earliest - interval(margin), latest + interval(margin)


class BatchLog:
    """An append-only table written by a stream.

    Batches are grouped into sub-tables (volumes) of ``volume_batches`` each. An append checks only its own
    volume, no matter how long the stream has run.
    """

    def __init__(self, table: Table, volume_batches: int = 1000):
        self.table = table
        self.volume_batches = volume_batches

    def append(self, rows: DataFrame, batch_id: int) -> None:
        append_once(
            self.table.inner(f"volume-{batch_id // self.volume_batches:06d}"),
            rows,
            batch_id,
        )

    def folders(self) -> list[str]:
        return [
            folder
            for name in self.table.inner_names()
            for folder in self.table.inner(name).folders()
        ]

    def read(self) -> DataFrame:
        return self.table.spark.read.parquet(*self.folders())


class KeyedTable:
    """A merge-on-read table with one row per ``key``, upserted by a stream.

    Each batch appends only its changed rows as a delta. After ``merge_after`` batches the deltas are
    compacted. The base table (``settled``) is rewritten only once the deltas reach a quarter of its row
    count, which keeps the write cost proportional to the changes.
    """

    def __init__(self, table: Table, key: Sequence[str], merge_after: int = 10):
        self.table = table
        self.settled = table.inner("settled")
        self.key = key
        self.merge_after = merge_after

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``predicate`` filters row versions during the scan. If it matches one version of a key, it must
        also match all later versions, as any predicate on the key columns does.
        """
        return self._current(predicate).drop("_batch", "_deleted")

    def upsert(
        self, rows: DataFrame, batch_id: int, deleted: str | None = None
    ) -> None:
        """Upsert ``rows``. ``deleted`` optionally names a boolean column that marks keys for deletion."""
        changes = (
            rows.withColumnRenamed(deleted, "_deleted")
            if deleted
            else rows.withColumn("_deleted", F.lit(False))
        )
        append_once(
            self.table,
            changes.withColumn("_batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
        if len(self.table.folders()) > self.merge_after:
            self._merge(batch_id)

    def _merge(self, batch_id: int) -> None:
        # Prune first so that the previous version's files remain available to in-flight readers.
        self.table.prune()
        deltas = latest_per_key(self.table.read(), self.key, ["_batch"])
        if (
            not self.settled.exists()
            or 4 * deltas.count() >= self.settled.read().count()
        ):
            self.settled.prune()
            self.settled.replace(self._current())
            deltas = deltas.limit(0)
        self.table.replace(deltas, _batch_tag(batch_id))

    def _current(self, predicate: Column | None = None) -> DataFrame:
        versions = union_by_name(
            [
                self.table.read(),
                *([self.settled.read()] if self.settled.exists() else []),
            ]
        )
        filtered = versions if predicate is None else versions.filter(predicate)
        # Each key has few versions, so repartition a large table before sorting instead of sorting in the scan tasks.
        if (
            num_tasks := estimate_task_count(filtered, ROWS_PER_TASK)
        ) > self.table.spark.sparkContext.defaultParallelism:
            filtered = filtered.repartition(num_tasks, *self.key)
        return latest_per_key(filtered, self.key, ["_batch"]).filter("NOT _deleted")


def _batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"
