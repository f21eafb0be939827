"""Time series reports on case counts.

Each window partition holds one place's daily or monthly totals, so its size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, CASES, DEFAULT_COUNT_COLUMN
from starmart.functions.counts import clamp_non_negative, safe_ratio
from starmart.operators.reshape import unpivot_cases
from starmart.operators.totals import (
    filter_dated_rows,
    daily_series,
    label_period,
    period_totals,
    sum_by_period,
)
from starmart.star import DAY, DISTRICT, MONTH, PROVINCE


def compute_daily_trend(feed: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per province and case, with a running total and seven-day moving average.

    Days without a report are filled with 0. The nine cases stay in wide format to share a single window pass.
    """
    window_sql = "PARTITION BY province_id ORDER BY date"
    spans = period_totals(feed, [PROVINCE], DAY).selectExpr(
        "*", f"coalesce(datediff(lead(date) OVER ({window_sql}), date), 1) AS days"
    )
    gap_filled = spans.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS later"
    ).selectExpr(
        "province_id",
        "date_add(date, later) AS date",
        "later = 0 AS reported",
        *[f"IF(later = 0, {name}, 0) AS {name}" for name in CASE_COLUMNS],
    )
    metrics_sql = ", ".join(
        f"struct({case_id} AS case_id, {name} AS total,"
        f" sum({name}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS running_total,"
        f" sum({name}) OVER ({window_sql} ROWS 6 PRECEDING) AS week_total)"
        for case_id, _, name in CASES
    )
    wide = gap_filled.selectExpr(
        "*",
        f"row_number() OVER ({window_sql}) AS day_no",
        f"array({metrics_sql}) AS cases",
    )
    return wide.select("*", F.inline("cases")).selectExpr(
        "province_id",
        "case_id",
        "date",
        "reported",
        "total",
        "running_total",
        "IF(day_no >= 7, week_total / 7, NULL) AS mean_7d",
    )


def compare_monthly_totals(feed: DataFrame) -> DataFrame:
    """Compare monthly province totals month over month and year over year, where the earlier month was reported."""
    wide = sum_by_period(
        filter_dated_rows(feed, [PROVINCE]), [PROVINCE], MONTH, CASE_COLUMNS
    )
    window = Window.partitionBy("province_id", "case_id").orderBy(
        F.year("date") * 12 + F.month("date")
    )
    comparison = unpivot_cases(wide, ["province_id", "date"]).select(
        "province_id",
        "case_id",
        "date",
        "total",
        F.max("total").over(window.rangeBetween(-1, -1)).alias("previous_total"),
        F.max("total").over(window.rangeBetween(-12, -12)).alias("last_year_total"),
    )
    previous = F.col("previous_total")
    return label_period(comparison, MONTH).withColumn(
        "change_ratio", safe_ratio(F.col("total") - previous, previous)
    )


def backfill_corrections(feed: DataFrame) -> DataFrame:
    """Deduct negative corrections from preceding days and return the days whose count changes.

    A day's cleaned running total is the minimum reported running total from that day onward, floored at 0.
    Only series that contain a negative count can change, so only those are unpivoted.
    """
    negative_mask_sql = " | ".join(
        f"IF({case.status_detail} < 0, {1 << case.case_id}, 0)" for case in CASES
    )
    daily = period_totals(feed, [DISTRICT], DAY).selectExpr(
        "*", f"bit_or({negative_mask_sql}) OVER (PARTITION BY district_id) AS corrected"
    )
    series = unpivot_cases(
        daily.filter("corrected != 0"),
        ["district_id", "date", "corrected"],
        value="reported",
    )
    window = Window.partitionBy("district_id", "case_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_totals = (
        series.filter("getbit(corrected, case_id) = 1")
        .withColumn("running", F.sum("reported").over(window.orderBy("date")))
        .withColumn("floor", F.min("running").over(window.orderBy(F.desc("date"))))
    )
    previous_floor = F.least(F.col("running") - F.col("reported"), "floor")
    cleaned = (clamp_non_negative("floor") - clamp_non_negative(previous_floor)).alias(
        "cleaned"
    )
    return running_totals.select(
        "district_id", "case_id", "date", "reported", cleaned
    ).filter("cleaned != reported")


def detect_surge_episodes(
    feed: DataFrame,
    column: str = DEFAULT_COUNT_COLUMN,
    baseline_days: int = 28,
    min_reports: int = 7,
    min_value: int = 10,
    factor: int = 2,
) -> DataFrame:
    """Find runs of consecutive days on which a district's count exceeds ``factor`` times its rolling mean.

    The mean covers the reports in the preceding ``baseline_days`` and requires at least ``min_reports`` of them.
    """
    window = Window.partitionBy("district_id").orderBy(F.unix_date("date"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    daily = daily_series(feed, column, keep_negative=True).withColumns(
        {
            "reports": F.count("*").over(baseline_window),
            "baseline_total": F.sum("value").over(baseline_window),
        }
    )
    # Cross-multiply as decimals so the comparison with the mean is exact and cannot overflow.
    exceeds_threshold = f"CAST(value AS DECIMAL(19)) * reports > CAST(baseline_total AS DECIMAL(19)) * {factor}"
    surge_days = daily.filter(
        f"value >= {min_value} AND reports >= {min_reports} AND {exceeds_threshold}"
    )
    episodes = surge_days.withColumn(
        "episode", F.unix_date("date") - F.row_number().over(window)
    )
    return (
        episodes.groupBy("district_id", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
            F.min_by("date", F.struct(-F.col("value"), "date")).alias("peak_date"),
        )
        .drop("episode")
    )
