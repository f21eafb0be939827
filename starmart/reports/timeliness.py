"""Reporting delays and the effect of late-arriving data on totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import ARRIVAL_ORDER, CASE_COLUMNS
from starmart.functions.counts import row_sum
from starmart.functions.dates import reporting_lag_days
from starmart.operators.keyed import first_per_key
from starmart.operators.totals import filter_dated_rows
from starmart.star import LEVELS


def compute_totals_by_horizon(
    updates: DataFrame, horizons: Sequence[int] = (0, 1, 3, 7, 14)
) -> DataFrame:
    """Compute each province's daily total as of each horizon, in days after the report date.

    A single aggregation selects each report's latest update for all horizons.
    """
    version = F.struct(
        *ARRIVAL_ORDER, "province_id", row_sum(CASE_COLUMNS).alias("amount")
    )
    versions = filter_dated_rows(updates, LEVELS).withColumns(
        {"version": version, "delay": reporting_lag_days()}
    )
    latest_sql = ", ".join(
        f"struct({days} AS horizon_days, max(version) FILTER (WHERE delay <= {days}) AS known)"
        for days in horizons
    )
    reports = versions.groupBy("district_id", "date").agg(
        F.expr(f"array({latest_sql})").alias("horizons")
    )
    as_of_versions = reports.select("date", F.inline("horizons")).filter(
        "known IS NOT NULL"
    )
    return as_of_versions.groupBy("known.province_id", "date", "horizon_days").agg(
        F.count("*").alias("districts"), F.sum("known.amount").alias("total")
    )


def compute_delay_percentiles(
    updates: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the delay in days until a report first arrives, per province.

    Percentiles are derived from a histogram of delays, which stays small regardless of the number of reports.
    """
    arrivals = filter_dated_rows(updates, LEVELS).select(
        "district_id", "date", "province_id", *ARRIVAL_ORDER
    )
    first_reports = first_per_key(arrivals, ["district_id", "date"], ARRIVAL_ORDER)
    histogram = first_reports.groupBy(
        "province_id", reporting_lag_days().alias("delay")
    ).count()
    window = Window.partitionBy("province_id")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("delay")),
            "in_all": F.sum("count").over(window),
        }
    )
    return cumulative.groupBy("province_id").agg(
        F.sum("count").alias("reports"),
        F.expr("sum(delay * count) / sum(count)").alias("mean_days"),
        *[
            F.expr(f"min(delay) FILTER (WHERE up_to * 100 >= in_all * {p})").alias(
                f"p{p}_days"
            )
            for p in percentiles
        ],
        F.max("delay").alias("max_days"),
    )
