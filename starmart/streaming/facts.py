"""Streaming jobs that maintain fact table totals.

Each job is a single streaming aggregation that partially aggregates a batch before updating the state store
and emits only the changed totals. Totals are stored in wide format, with one column per case status.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import ARRIVAL_ORDER, CASE_COLUMNS
from starmart.functions.counts import row_sum
from starmart.operators.constraints import undated_rows
from starmart.operators.reshape import unpivot_cases
from starmart.operators.totals import filter_dated_rows, label_period, period_totals
from starmart.sinks.warehouse import Warehouse
from starmart.star import (
    DAILY_PROVINCE,
    DAY,
    DISTRICT,
    MONTH,
    MONTHLY_DISTRICT,
    PROVINCE,
)
from starmart.streaming.batches import BatchLog, KeyedTable
from starmart.streaming.runner import Stream

LIVE_DAILY = "daily_province"
LIVE_MONTHLY = "monthly_district"
LIVE_WEEKS = "sliding_weeks"

WINDOW_DAYS = 7


def keep_daily_totals(feed: DataFrame, warehouse: Warehouse) -> list[Stream]:
    """Add incoming feed rows to the daily province totals, and quarantine those without a valid date."""
    write_quarantine = BatchLog(warehouse.quarantine(LIVE_DAILY)).append
    return [
        Stream(
            period_totals(feed, [PROVINCE], DAY),
            _daily_table(warehouse).upsert,
            warehouse.stream_folder(LIVE_DAILY),
        ),
        Stream(
            undated_rows(feed),
            write_quarantine,
            warehouse.stream_folder(f"{LIVE_DAILY}_quarantine"),
        ),
    ]


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Read the fact table maintained by :func:`keep_daily_totals`."""
    return unpivot_cases(
        _daily_table(warehouse).read(), ["province_id", "date"]
    ).select(*DAILY_PROVINCE.grain, "total")


def keep_revised_totals(updates: DataFrame, warehouse: Warehouse) -> list[Stream]:
    """Maintain monthly district totals from each day's latest report, so revisions supersede earlier reports.

    The state for each district and month holds the latest report per day, so an out-of-order
    update never overwrites a newer one.
    """
    counts = F.array(*[F.coalesce(name, F.lit(0)) for name in CASE_COLUMNS]).alias(
        "counts"
    )
    reports = filter_dated_rows(updates, [DISTRICT]).select(
        "district_id",
        MONTH.start(F.col("date")).alias("date"),
        F.day("date").alias("day"),
        F.struct(*ARRIVAL_ORDER, counts).alias("report"),
    )
    daily_aggs = ", ".join(
        f"max(IF(day = {day}, report, NULL))" for day in range(1, 32)
    )
    monthly = reports.groupBy("district_id", "date").agg(
        F.expr(f"array_compact(array({daily_aggs}))").alias("reports")
    )
    totals = label_period(monthly, MONTH).selectExpr(
        "district_id",
        "month",
        "bigint(size(reports)) AS days_reported",
        *[
            f"aggregate(reports, 0L, (so_far, report) -> so_far + report.counts[{index}]) AS {name}"
            for index, name in enumerate(CASE_COLUMNS)
        ],
    )
    return [
        Stream(
            totals,
            _monthly_table(warehouse).upsert,
            warehouse.stream_folder(LIVE_MONTHLY),
        )
    ]


def revised_totals(warehouse: Warehouse) -> DataFrame:
    """Read the fact table maintained by :func:`keep_revised_totals`."""
    unpivoted = unpivot_cases(
        _monthly_table(warehouse).read(), ["district_id", "month", "days_reported"]
    )
    return unpivoted.select(*MONTHLY_DISTRICT.grain, "total", "days_reported")


def keep_week_totals(feed: DataFrame, warehouse: Warehouse) -> list[Stream]:
    """Maintain each province's row count and case total over a seven-day sliding window on report date."""
    windowed = filter_dated_rows(feed, [PROVINCE]).select(
        "province_id",
        F.window(
            F.col("date").cast("timestamp_ntz"), f"{WINDOW_DAYS} days", "1 day"
        ).alias("span"),
        row_sum(CASE_COLUMNS).alias("amount"),
    )
    totals = windowed.groupBy(
        "province_id", F.col("span.start").cast("date").alias("first_day")
    ).agg(F.count("*").alias("row_count"), F.sum("amount").alias("total"))
    return [
        Stream(
            totals,
            _sliding_weeks_table(warehouse).upsert,
            warehouse.stream_folder(LIVE_WEEKS),
        )
    ]


def week_totals(warehouse: Warehouse) -> DataFrame:
    """Read the totals maintained by :func:`keep_week_totals`."""
    last_day = F.date_add("first_day", WINDOW_DAYS - 1).alias("last_day")
    return (
        _sliding_weeks_table(warehouse)
        .read()
        .select("province_id", "first_day", last_day, "row_count", "total")
    )


def _daily_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(LIVE_DAILY), ["province_id", "date"])


def _monthly_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(LIVE_MONTHLY), ["district_id", "month"])


def _sliding_weeks_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(LIVE_WEEKS), ["province_id", "first_day"])
