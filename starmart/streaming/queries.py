"""Query entry points that run the streaming jobs against a data directory.

Each takes ``(spark, data_dir)``, replays an input table through its job in several batches, restarting
the stream between batches, and returns the output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.warehouse import Warehouse
from starmart.sources.datasets import read_dataset
from starmart.streaming import dimensions, facts, health, ingest, recovery, sessions
from starmart.streaming.runner import Stream, replay


def stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they arrive, appending each record to the raw table exactly once."""
    return ingest.raw_records(
        _replay_into_warehouse(
            spark, data_dir, "api_responses", ingest.ingest_responses
        )
    )


def stream_dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once update feed into a log with one row per message."""
    return ingest.update_log(
        _replay_into_warehouse(spark, data_dir, "feed_updates", ingest.log_updates)
    )


def stream_daily_province_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily province totals from the feed, including late-arriving rows."""
    return facts.daily_totals(
        _replay_into_warehouse(
            spark, data_dir, "staged_counts", facts.keep_daily_totals
        )
    )


def stream_revised_monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly district totals, with each revision superseding the previous report."""
    return facts.revised_totals(
        _replay_into_warehouse(
            spark, data_dir, "feed_updates", facts.keep_revised_totals
        )
    )


def stream_sliding_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each province's total over a seven-day sliding window on report date."""
    return facts.week_totals(
        _replay_into_warehouse(spark, data_dir, "staged_counts", facts.keep_week_totals)
    )


def stream_district_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new districts and name or province changes into the district dimension."""
    districts = read_dataset(spark, data_dir, "stored_districts")
    return dimensions.current_districts(
        _replay_into_warehouse(
            spark, data_dir, "feed_updates", dimensions.keep_districts, districts
        )
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-key, unknown-district, late and on-time updates per hour."""
    districts = read_dataset(spark, data_dir, "stored_districts")
    return health.feed_health(
        _replay_into_warehouse(
            spark, data_dir, "feed_updates", health.keep_feed_health, districts
        )
    )


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each province's updates to detect when an upload is complete."""
    return sessions.upload_sessions(
        _replay_into_warehouse(
            spark, data_dir, "feed_updates", sessions.keep_upload_sessions
        )
    )


def stream_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed fetch to its first successful retry within the recovery window, if any."""
    return recovery.fetch_recoveries(
        _replay_into_warehouse(
            spark, data_dir, "api_responses", recovery.keep_fetch_recoveries
        )
    )


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., list[Stream]],
    *lookups: DataFrame
) -> Warehouse:
    """Replay all of ``table_name`` through ``job`` and return the new scratch warehouse holding the output."""
    warehouse = Warehouse.scratch(spark)
    replay(
        read_dataset(spark, data_dir, table_name),
        lambda source: job(source, warehouse, *lookups),
    )
    return warehouse
