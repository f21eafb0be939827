"""Streaming job that groups each province's updates into upload sessions.

Spark's session windows must either drop late rows or rewrite every session on each batch, and they
process all of a province's rows in one task. Instead, each batch is pre-aggregated to one session fragment per
province and time bucket, and the fragments are merged with existing sessions within the session gap.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import interval, time_bucket
from starmart.runtime import materialize
from starmart.sinks.warehouse import Warehouse
from starmart.streaming.batches import KeyedTable, get_time_range
from starmart.streaming.ingest import deduplicate_updates
from starmart.streaming.runner import Stream

UPLOAD_SESSIONS = "upload_sessions"


def keep_upload_sessions(
    updates: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
) -> list[Stream]:
    """Maintain sessions that end after more than ``gap`` of inactivity. A late update may merge two sessions."""
    sessions = _sessions_table(warehouse)
    events = updates.selectExpr(
        "update_id", "received_at", "kode_prov AS province_id"
    ).dropna()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Updates in the same bucket are at most one gap apart, so they all belong to one session.
        buckets = batch.groupBy(
            "province_id", time_bucket("received_at", gap).alias("slot")
        ).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("updates"),
        )
        fragments = materialize(buckets.drop("slot").withColumn("stored", F.lit(False)))
        if sessions.table.exists():
            earliest, latest = get_time_range(
                fragments, "session_start", "session_end", margin=gap
            )
            overlapping = sessions.read(
                (F.col("session_end") >= earliest) & (F.col("session_start") <= latest)
            )
            fragments = fragments.unionByName(
                overlapping.withColumn("stored", F.lit(True))
            )
        sessions.upsert(
            _merge_session_fragments(fragments, gap), batch_id, deleted="absorbed"
        )

    return [
        Stream(
            deduplicate_updates(events),
            write_batch,
            warehouse.stream_folder(UPLOAD_SESSIONS),
        )
    ]


def upload_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the sessions maintained by :func:`keep_upload_sessions`."""
    return _sessions_table(warehouse).read()


def _merge_session_fragments(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated sessions, plus tombstones (``absorbed``) for existing sessions merged into them."""
    # Break ties on start time in favor of the existing session so that it keeps its key.
    province_window = Window.partitionBy("province_id").orderBy(
        "session_start", F.desc("stored")
    )
    gap_cutoff = F.max("session_end").over(
        province_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    numbered = fragments.withColumn(
        "opens", F.coalesce(F.col("session_start") > gap_cutoff, F.lit(True))
    ).withColumn(
        "session_no",
        F.count_if("opens").over(
            province_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    session_window = Window.partitionBy("province_id", "session_no")
    merged = numbered.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "updates": F.sum("updates").over(session_window),
            "untouched": F.bool_and("stored").over(session_window),
        }
    )
    return merged.filter("NOT untouched AND (opens OR stored)").selectExpr(
        "province_id",
        "session_start",
        "session_end",
        "updates",
        "NOT opens AS absorbed",
    )


def _sessions_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(UPLOAD_SESSIONS), ["province_id", "session_start"])
