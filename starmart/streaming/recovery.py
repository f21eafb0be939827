"""Streaming job that matches each failed fetch to the next successful fetch of the same URL.

A stream-stream join would pair every failure with every nearby success, and could only report a
failure as unrecovered by dropping late rows. Instead, fetches are written to a day-partitioned log next to
the checkpoint. Each batch reads only the relevant partitions and recomputes matches only for the
affected URLs and time buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import interval, time_bucket
from starmart.operators.keyed import join_lookup
from starmart.runtime import materialize
from starmart.sinks.folders import Folder
from starmart.sinks.warehouse import Warehouse
from starmart.streaming.batches import KeyedTable
from starmart.streaming.runner import Stream

FETCH_LOG = "fetch_log"
FETCH_RECOVERIES = "fetch_recoveries"

_DAY = timedelta(days=1)


def keep_fetch_recoveries(
    responses: DataFrame,
    warehouse: Warehouse,
    recovery_window: timedelta = timedelta(minutes=10),
) -> list[Stream]:
    """Match each failed response to the earliest subsequent success within ``recovery_window``, if any."""
    log_path = warehouse.stream_folder(FETCH_LOG)
    recoveries = _recoveries_table(warehouse)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        by_day = batch.withColumn("day", time_bucket("fetched_at", _DAY))
        by_day.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
            log_path
        )
        # An affected bucket and its candidate successes lie within two buckets of a new fetch.
        candidates = filter_log_near_batch(batch, log_path, margin=2 * recovery_window)
        affected_keys = (
            _assign_time_buckets(batch, recovery_window)
            .select("url", "slot")
            .distinct()
        )
        # A retried batch is appended to the log again, so deduplicate here.
        fetches = materialize(
            join_lookup(
                _assign_time_buckets(candidates, recovery_window),
                affected_keys,
                ["url", "slot"],
                "left_semi",
            ).distinct()
        )
        recoveries.upsert(_match_next_success(fetches, recovery_window), batch_id)

    return [
        Stream(
            responses.drop("body"),
            write_batch,
            warehouse.stream_folder(FETCH_RECOVERIES),
        )
    ]


def fetch_recoveries(warehouse: Warehouse) -> DataFrame:
    """Read the matches maintained by :func:`keep_fetch_recoveries`."""
    return _recoveries_table(warehouse).read()


def filter_log_near_batch(
    batch: DataFrame, log_path: str, margin: timedelta
) -> DataFrame:
    """Read the log's day partitions within ``margin`` of the batch. The driver collects only one row per day."""
    spark = batch.sparkSession
    fetched_at = F.col("fetched_at")
    bounds = batch.select(
        (fetched_at - interval(margin)).alias("first"),
        (fetched_at + interval(margin)).alias("last"),
    )
    days = bounds.select(
        F.explode(F.sequence(time_bucket("first", _DAY), time_bucket("last", _DAY)))
    ).distinct()
    folder = Folder(spark, log_path)
    partitions = sorted(
        {f"day={day}" for (day,) in days.collect()}.intersection(folder.names())
    )
    return (
        spark.read.schema(batch.schema).parquet(*[folder / name for name in partitions])
        if partitions
        else batch.limit(0)
    )


def _assign_time_buckets(fetches: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Assign fetches to time buckets, copying successes into the previous bucket so they can match its failures."""
    bucket = time_bucket("fetched_at", bucket_size)
    succeeded = F.col("status_code").eqNullSafe(200)
    buckets = F.when(succeeded, F.array(bucket, bucket - 1)).otherwise(F.array(bucket))
    return fetches.select(
        "*", succeeded.alias("succeeded"), F.explode(buckets).alias("slot")
    )


def _match_next_success(fetches: DataFrame, recovery_window: timedelta) -> DataFrame:
    """Match failures to the next success by backward-filling over the distinct timestamps of each URL and bucket."""
    join_keys = ["url", "slot", "fetched_at"]
    per_timestamp = fetches.groupBy(*join_keys).agg(
        F.expr("min(response_id) FILTER (WHERE succeeded)").alias("recovery_id")
    )
    success = F.when(
        F.isnotnull("recovery_id"),
        F.struct(F.col("fetched_at").alias("recovered_at"), "recovery_id"),
    )
    next_success = F.min(success).over(
        Window.partitionBy("url", "slot").orderBy(F.desc("fetched_at"))
    )
    within_window = next_success["recovered_at"] <= F.col("fetched_at") + interval(
        recovery_window
    )
    matches = per_timestamp.select(
        *join_keys, F.when(within_window, next_success).alias("recovery")
    )
    return join_lookup(fetches.filter("NOT succeeded"), matches, join_keys).selectExpr(
        "response_id",
        "url",
        "fetched_at AS failed_at",
        "status_code",
        "recovery.recovery_id",
        "recovery.recovered_at",
    )


def _recoveries_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(FETCH_RECOVERIES), ["response_id"])
