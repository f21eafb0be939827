"""Jobs that update fact tables incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import ARRIVAL_ORDER, CASE_COLUMNS, CODE_COLUMNS
from starmart.operators.facts import fact_totals
from starmart.operators.merge import (
    changed_totals,
    validate_update_keys,
    latest_reports,
    assign_next_ids,
    upsert_reports,
    upsert_totals,
)
from starmart.operators.reshape import unpivot_cases
from starmart.operators.totals import period_totals
from starmart.runtime import PACKED_ROWS_PER_TASK, materialize, estimate_task_count
from starmart.sinks.tables import Table
from starmart.sinks.warehouse import Warehouse
from starmart.star import DAILY_PROVINCE, DAY, MONTH, MONTHLY_DISTRICT, PROVINCE, Fact

DAILY_BY_MONTH = "daily_province_by_month"


def add_missing_totals(
    feed: DataFrame, warehouse: Warehouse, fact: Fact = MONTHLY_DISTRICT
) -> None:
    """Append totals whose key is not yet in the fact table. Existing ids, totals and data files are unchanged."""
    existing = warehouse.read(fact.table)
    missing = fact_totals(feed, fact).join(existing, fact.grain, "left_anti")
    warehouse.table(fact.name).append(assign_next_ids(missing, existing, fact))


def merge_totals(
    feed: DataFrame, warehouse: Warehouse, fact: Fact = MONTHLY_DISTRICT
) -> DataFrame:
    """Upsert the feed's totals into the fact table, preserving existing ids.

    Returns the written rows from their checkpoint, each with its merge ``action``.
    """
    merged = upsert_totals(warehouse.read(fact.table), fact_totals(feed, fact), fact)
    warehouse.load(fact.table, merged.drop("action"))
    return merged


def store_daily_fact_by_month(feed: DataFrame, warehouse: Warehouse) -> None:
    """Write the daily province totals partitioned by month, for :func:`refresh_affected_months`."""
    _store_months(feed, warehouse.table(DAILY_BY_MONTH))


def refresh_affected_months(
    snapshot: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute the month partitions in which ``updates`` replace or add a report, and return the changed totals.

    ``updates`` must contain every update since ``snapshot``. Other partitions are not recomputed or
    rewritten. Only the distinct months are collected to the driver, so the date range bounds the result size.
    """
    columns = [*CODE_COLUMNS, "tanggal", *CASE_COLUMNS]
    reports = latest_reports(
        validate_update_keys(updates).accepted.select(*columns, *ARRIVAL_ORDER)
    )
    month = F.substring("tanggal", 1, MONTH.label_length)
    months = sorted(row[0] for row in reports.select(month).distinct().collect())

    table = warehouse.table(DAILY_BY_MONTH)
    previous = table.read(months)
    if months:
        # The range predicate is pushed down for file skipping; isin then drops unaffected months within the range.
        month_filter = F.col("tanggal").between(
            f"{months[0]}-01", f"{months[-1]}-31"
        ) & month.isin(months)
        _store_months(
            upsert_reports(snapshot.filter(month_filter).select(*columns), reports),
            table,
            months,
        )
    return changed_totals(previous, table.read(months), DAILY_PROVINCE)


def _store_months(
    feed: DataFrame, table: Table, months: list[str] | None = None
) -> None:
    # The writer sorts each task's unpivoted rows by month, so range-partition by date to bound the sort size.
    wide = materialize(period_totals(feed, [PROVINCE], DAY))
    partitioned = wide.repartitionByRange(
        estimate_task_count(wide, PACKED_ROWS_PER_TASK), "date", "province_id"
    )
    unpivoted = unpivot_cases(
        partitioned.withColumn("month", MONTH.label(F.col("date"))),
        ["province_id", "date", "month"],
    )
    table.replace_parts(
        unpivoted.select(*DAILY_PROVINCE.grain, "total", "month"), "month", months
    )
