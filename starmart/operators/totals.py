"""Aggregate the feed by place and period, the first step of nearly every fact table and report.

Counts are summed in wide format, before unpivoting, so the shuffle carries one row per place and period
rather than one per case. After aggregation a place has at most one row per calendar day, however skewed
the input, which makes it safe to partition windows by place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, DEFAULT_COUNT_COLUMN
from starmart.functions.counts import clamp_non_negative, sum_aggregates
from starmart.functions.dates import parse_date_strict
from starmart.functions.evaluation import evaluate_once
from starmart.operators.keyed import find_hot_keys
from starmart.operators.reshape import union_by_name
from starmart.runtime import ROWS_PER_TASK, estimate_task_count
from starmart.star import DISTRICT, Level, Period


def filter_dated_rows(
    feed: DataFrame, levels: Sequence[Level] = (), date_column: str = "tanggal"
) -> DataFrame:
    """Keep the rows with a valid date and a code for each of ``levels``, and add ``date`` and id columns."""
    ids = {level.id_column: F.col(level.code) for level in levels}
    dated_df = feed.withColumns(ids).withColumn(
        "date", evaluate_once(parse_date_strict(date_column))
    )
    return dated_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("date", *ids))
    )


def sum_by_period(
    dated_df: DataFrame,
    levels: Sequence[Level],
    period: Period,
    count_columns: Sequence[str],
) -> DataFrame:
    """Sum ``count_columns`` per place and period. ``date`` is truncated to the period's first day."""
    keys = [
        *[level.id_column for level in levels],
        period.start(F.col("date")).alias("date"),
    ]
    return dated_df.groupBy(*keys).agg(*sum_aggregates(count_columns))


def label_period(totals: DataFrame, period: Period) -> DataFrame:
    """Replace the period start in ``date`` with the period's label column."""
    return totals.withColumn("date", period.label(F.col("date"))).withColumnRenamed(
        "date", period.column
    )


def period_totals(
    feed: DataFrame,
    levels: Sequence[Level],
    period: Period,
    count_columns: Sequence[str] = CASE_COLUMNS,
) -> DataFrame:
    """Return one row per reported place and period, with the level ids, period label and summed ``count_columns``."""
    return label_period(
        sum_by_period(filter_dated_rows(feed, levels), levels, period, count_columns),
        period,
    )


def aggregate_place_days(
    feed: DataFrame,
    levels: Sequence[Level],
    aggregates: Sequence[Column],
    rows_per_task: int,
) -> DataFrame:
    """Aggregate to one row per place and day, partitioned by place with about ``rows_per_task`` rows per task.

    Later windows and aggregations by place need no further shuffle. Places with more rows than that are
    pre-aggregated before the shuffle, so each of ``aggregates`` must keep its input column's name and be
    safe to reapply to partial results, like a sum or a minimum.
    """
    id_columns = [level.id_column for level in levels]
    code_columns = [level.code for level in levels]

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*id_columns, "date").agg(*aggregates)

    dated_df = filter_dated_rows(feed, levels)
    hot_keys = find_hot_keys(
        feed.dropna(subset=code_columns), code_columns, more_than=rows_per_task
    )
    if hot_keys is not None:
        dated_df = union_by_name(
            [
                dated_df.join(hot_keys, code_columns, "left_anti"),
                aggregate_daily(dated_df.join(hot_keys, code_columns, "left_semi")),
            ]
        )
    return aggregate_daily(
        dated_df.repartition(estimate_task_count(feed, rows_per_task), *id_columns)
    )


def daily_series(
    feed: DataFrame,
    count_column: str = DEFAULT_COUNT_COLUMN,
    levels: Sequence[Level] = (DISTRICT,),
    keep_negative: bool = False,
) -> DataFrame:
    """Return daily sums of ``count_column`` as ``value``. Negative sums are clamped to 0 unless ``keep_negative``."""
    daily_totals = aggregate_place_days(
        feed, levels, sum_aggregates([count_column]), ROWS_PER_TASK
    ).withColumnRenamed(count_column, "value")
    return (
        daily_totals
        if keep_negative
        else daily_totals.withColumn("value", clamp_non_negative("value"))
    )
