"""Streaming jobs that ingest incoming data into append-only raw tables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.runtime import cached
from starmart.sinks.warehouse import Warehouse
from starmart.sources import api
from starmart.streaming.batches import BatchLog
from starmart.streaming.runner import Stream

RAW_RECORDS = "raw_records"
UPDATE_LOG = "update_log"


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> list[Stream]:
    """Append records from valid responses to the raw table, and quarantine invalid responses."""

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            records = api.flatten_records(decoded, "response_id", "fetched_at")
            rows = records.selectExpr(
                "response_id", "record_no", "fetched_at", *api.feed_columns()
            )
            BatchLog(warehouse.live(RAW_RECORDS)).append(rows, batch_id)
            BatchLog(warehouse.quarantine(RAW_RECORDS)).append(
                api.filter_unusable_responses(decoded), batch_id
            )

    return [
        Stream(
            api.decode_responses(responses),
            write_batch,
            warehouse.stream_folder(RAW_RECORDS),
        )
    ]


def raw_records(warehouse: Warehouse) -> DataFrame:
    """Read the table written by :func:`ingest_responses`."""
    return BatchLog(warehouse.live(RAW_RECORDS)).read()


def log_updates(updates: DataFrame, warehouse: Warehouse) -> list[Stream]:
    """Append each message of the at-least-once update feed to the log exactly once."""
    write_batch = BatchLog(warehouse.live(UPDATE_LOG)).append
    return [
        Stream(
            deduplicate_updates(updates),
            write_batch,
            warehouse.stream_folder(UPDATE_LOG),
        )
    ]


def update_log(warehouse: Warehouse) -> DataFrame:
    """Read the log written by :func:`log_updates`."""
    return BatchLog(warehouse.live(UPDATE_LOG)).read()


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep the first row per ``update_id``, no matter how late a duplicate arrives. The state holds only ids.

    A streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated message would skew one
    task. To limit this, each Arrow batch is deduplicated before the shuffle.
    """
    return updates.mapInArrow(
        _deduplicate_arrow_batches, updates.schema
    ).dropDuplicates(["update_id"])


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["update_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
