"""Anomaly scores for detecting data entry errors in daily district reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS
from starmart.functions.counts import sum_aggregates
from starmart.operators.keyed import find_hot_keys, join_lookup
from starmart.operators.totals import filter_dated_rows, aggregate_place_days
from starmart.runtime import ROWS_PER_TASK, materialize, estimate_task_count
from starmart.star import DISTRICT, PROVINCE, WEEK

# Lower bound on scatter (mean absolute deviation). Without it, every rare event, such as a death, would be an outlier.
MIN_SCATTER = 0.4

# Caps on one deviation's contribution to the district scatter and to the province-wide effect, so that
# an extreme outlier neither masks itself nor inflates the scores of other districts.
MAX_SCATTER, MAX_SHARED = 1.5, 4.0

# Score penalty for a negative count, in units of the district's scatter.
NEGATIVE_PENALTY = 4

_PROVINCE_DAY_KEY = ["province_id", "date"]


def anomaly_scores(
    feed: DataFrame, half_window_days: int = 14, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per district and day, with an anomaly ``score`` and the most anomalous count.

    Counts are compared on the ``asinh`` scale, which is logarithmic for large values and also handles
    zeros and negatives. The expected value is the district's mean over ``half_window_days`` on either
    side, adjusted by that day's deviations in the province's other districts, so a province-wide wave
    or holiday is not flagged. The score is the largest residual among the nine counts, as a multiple of
    the district's mean absolute deviation. ``status_detail``, ``reported`` and ``expected`` describe
    that count, and ``row_count`` shows whether the day was reported more than once.

    If the window has no other days, the baseline falls back to the rest of the district's history, then to
    the province's other districts on the same day. If neither exists, the deviation is zero.
    """
    deviations = _compute_district_deviations(feed, half_window_days, rows_per_task)
    clipped_exprs = {
        name: f"least(greatest(coalesce({name}_off, 0), -{MAX_SHARED}D), {MAX_SHARED}D)"
        for name in CASE_COLUMNS
    }
    aggregates = {
        "senders": F.count("*"),
        **{
            f"{name}_shared": F.sum(F.expr(clipped_exprs[name]))
            for name in CASE_COLUMNS
        },
        **{f"{name}_levels": F.sum(F.asinh(name)) for name in CASE_COLUMNS},
    }
    hot_keys = find_hot_keys(
        filter_dated_rows(feed, [PROVINCE]), _PROVINCE_DAY_KEY, more_than=rows_per_task
    )
    residuals = _with_province_sums(
        deviations, aggregates, estimate_task_count(feed, rows_per_task), hot_keys
    ).withColumns(
        {
            f"{name}_off": F.coalesce(
                F.expr(
                    f"{name}_off - coalesce(({name}_shared - {clipped_exprs[name]}) / (senders + 1), 0)"
                ),
                F.expr(
                    f"asinh({name}) - try_divide({name}_levels - asinh({name}), senders - 1)"
                ),
                F.lit(0.0),
            )
            for name in CASE_COLUMNS
        }
    )
    score_structs = ", ".join(
        f"struct(abs({name}_off) / greatest({name}_scatter, {MIN_SCATTER}D) + IF({name} < 0, {NEGATIVE_PENALTY}, 0)"
        f" AS score, '{name}' AS status_detail, {name} AS reported, {name}_off AS off)"
        for name in CASE_COLUMNS
    )
    return residuals.withColumn(
        "worst", F.expr(f"greatest({score_structs})")
    ).selectExpr(
        "district_id",
        "date",
        "province_id",
        "worst.score",
        "worst.status_detail",
        "worst.reported",
        "greatest(sinh(asinh(worst.reported) - worst.off), 0) AS expected",
        "row_count",
    )


def _with_province_sums(
    daily_df: DataFrame,
    aggregates: Mapping[str, Column],
    num_partitions: int,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``aggregates`` over each row's province and day. A district with a null province forms its own group.

    Rows are shuffled once, partitioned by province and week so that values a district repeats daily compress well.
    The province-days in ``hot_keys`` are too large for one task, so they are aggregated separately and joined back.
    """
    if hot_keys is not None:
        daily_df = materialize(daily_df)
        hot_df, regular_df = (
            daily_df.join(hot_keys, _PROVINCE_DAY_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        hot_totals = hot_df.groupBy(*_PROVINCE_DAY_KEY).agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        return _with_province_sums(regular_df, aggregates, num_partitions).unionByName(
            join_lookup(hot_df, hot_totals, _PROVINCE_DAY_KEY)
        )
    partition_keys = {
        "_week": WEEK.start(F.col("date")),
        "_alone": F.when(F.isnull("province_id"), F.col("district_id")),
    }
    partitioned_df = daily_df.withColumns(partition_keys).repartition(
        num_partitions, "province_id", *partition_keys
    )
    window = Window.partitionBy(*_PROVINCE_DAY_KEY, *partition_keys)
    return partitioned_df.withColumns(
        {name: value.over(window) for name, value in aggregates.items()}
    ).drop(*partition_keys)


def _compute_district_deviations(
    feed: DataFrame, half_window_days: int, rows_per_task: int
) -> DataFrame:
    """Compute each count's deviation from its district's leave-one-out mean, if any, and the district's scatter."""
    reports = feed.withColumns(
        {"province_id": F.col("kode_prov"), "row_count": F.lit(1)}
    )
    aggregates = [
        F.min("province_id").alias("province_id"),
        *sum_aggregates(["row_count", *CASE_COLUMNS]),
    ]
    daily_df = aggregate_place_days(reports, [DISTRICT], aggregates, rows_per_task)

    def window_sum_sql(value: str | int) -> str:
        """Build a rolling sum excluding the current row, from two cumulative sums that each cost O(1) per row."""
        frame_prefix = "PARTITION BY district_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND"
        sum_through_end = (
            f"sum({value}) OVER ({frame_prefix} {half_window_days} FOLLOWING)"
        )
        sum_before_start = (
            f"sum({value}) OVER ({frame_prefix} {half_window_days + 1} PRECEDING)"
        )
        return f"{sum_through_end} - coalesce({sum_before_start}, 0) - {value}"

    def history_sum_sql(value: str | int) -> str:
        return f"sum({value}) OVER (PARTITION BY district_id) - {value}"

    def baseline_sql(value: str) -> str:
        return f"coalesce({', '.join(f'try_divide({sum_sql(value)}, {sum_sql(1)})' for sum_sql in (window_sum_sql, history_sum_sql))})"

    def scatter_sql(deviation_col: str) -> str:
        return f"avg(least(abs({deviation_col}), {MAX_SCATTER}D)) OVER (PARTITION BY district_id)"

    scaled_df = daily_df.selectExpr(
        "*",
        "unix_date(date) AS day",
        *[f"asinh({name}) AS {name}_y" for name in CASE_COLUMNS],
    )
    deviation_exprs = [
        f"{name}_y - {baseline_sql(name + '_y')} AS {name}_off" for name in CASE_COLUMNS
    ]
    scatter_exprs = [
        f"{scatter_sql(name + '_off')} AS {name}_scatter" for name in CASE_COLUMNS
    ]
    return scaled_df.selectExpr(*daily_df.columns, *deviation_exprs).selectExpr(
        "*", *scatter_exprs
    )
