"""Streaming job that maintains hourly data quality counts for the update feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    reporting_lag_days,
    time_bucket_start,
    parse_date_strict,
)
from starmart.runtime import materialize
from starmart.sinks.warehouse import Warehouse
from starmart.streaming.batches import KeyedTable, get_time_range
from starmart.streaming.ingest import deduplicate_updates
from starmart.streaming.runner import Stream

FEED_HEALTH = "feed_health"


def keep_feed_health(
    updates: DataFrame, warehouse: Warehouse, districts: DataFrame, grace_days: int = 3
) -> list[Stream]:
    """Count deduplicated updates by hour received, classifying each under the first matching state.

    The states are ``no_key``, ``unknown_district`` (not in ``districts``), ``late`` (received more than
    ``grace_days`` after its date) and ``on_time``.
    """
    health_table = _feed_health_table(warehouse)
    lookup = districts.select("district_id", F.lit(True).alias("known"))
    timeliness = (
        F.when(F.isnull("kode_kab") | F.isnull("date"), "no_key")
        .when(reporting_lag_days() > grace_days, "late")
        .otherwise("on_time")
    )
    classified = updates.withColumn("date", parse_date_strict()).select(
        "update_id",
        time_bucket_start("received_at", timedelta(hours=1)).alias("hour_start"),
        F.col("kode_kab").alias("district_id"),
        timeliness.alias("state"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so the dimension join sees only a few rows per district and hour, regardless of skew.
        per_district = (
            batch.groupBy("hour_start", "state", "district_id")
            .count()
            .join(lookup, "district_id", "left")
        )
        state = F.expr(
            "IF(state = 'no_key' OR known, state, 'unknown_district')"
        ).alias("state")
        counts = per_district.groupBy("hour_start", state).agg(
            F.sum("count").alias("updates")
        )
        if health_table.table.exists():
            counts = materialize(counts)
            hour_filter = F.col("hour_start").between(
                *get_time_range(counts, "hour_start", "hour_start", timedelta())
            )
            joined = counts.join(
                health_table.read(hour_filter).withColumnRenamed("updates", "earlier"),
                health_table.key,
                "left",
            )
            counts = joined.selectExpr(
                *health_table.key, "updates + coalesce(earlier, 0) AS updates"
            )
        health_table.upsert(counts, batch_id)

    return [
        Stream(
            deduplicate_updates(classified),
            write_batch,
            warehouse.stream_folder(FEED_HEALTH),
        )
    ]


def feed_health(warehouse: Warehouse) -> DataFrame:
    """Read the counts maintained by :func:`keep_feed_health`."""
    return _feed_health_table(warehouse).read()


def _feed_health_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(FEED_HEALTH), ["hour_start", "state"])
