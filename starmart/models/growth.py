"""Growth rates and short-term forecasts per district, both fitted on log1p-transformed counts."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import DEFAULT_COUNT_COLUMN
from starmart.operators.totals import daily_series, label_period
from starmart.star import MONTH

FORECAST_DAYS = 7

# A district's level tracks the last few days, while its weekly seasonality tracks the last few months.
LEVEL_HALF_LIFE_DAYS = 4
PATTERN_HALF_LIFE_DAYS = 180

# Number of zero-effect pseudo-observations used to shrink each weekday effect.
PATTERN_PRIOR_REPORTS = 2


def growth_rates(
    feed: DataFrame, count_col: str = DEFAULT_COUNT_COLUMN, min_days: int = 7
) -> DataFrame:
    """Fit a least-squares line to the log counts of each district-month with at least ``min_days`` reports.

    ``intercept`` is the fitted value on the first of the month and ``growth_rate`` the daily slope.
    """
    points = daily_series(feed, count_col).selectExpr(
        "district_id", "date", "day(date) - 1 AS x", "log1p(value) AS y"
    )
    slope_sql = "IF(min(y) = max(y), 0D, try_divide(covar_pop(x, y), var_pop(x)))"
    monthly_fits = points.groupBy(
        "district_id", MONTH.start(F.col("date")).alias("date")
    ).agg(
        F.count("*").cast("int").alias("days"),
        F.expr(f"avg(y) - {slope_sql} * avg(x)").alias("intercept"),
        F.expr(slope_sql).alias("growth_rate"),
    )
    return label_period(monthly_fits, MONTH).filter(F.col("days") >= min_days)


def forecast_week(
    feed: DataFrame,
    train_end_date: datetime.date,
    count_col: str = DEFAULT_COUNT_COLUMN,
    recent_days: int = 28,
    min_reports: int = 7,
) -> DataFrame:
    """Forecast the week after ``train_end_date``, including actual values where available.

    The forecast is an exponentially weighted level plus a weekday effect. It covers districts with at
    least ``min_reports`` in the last ``recent_days``. The full history is aggregated into a few weighted
    sums per district and weekday, which exclude rows after ``train_end_date``.
    """
    age, is_training = F.col("age"), F.col("age") >= 0

    def decay_weight(half_life: int) -> Column:
        return F.when(is_training, F.pow(0.5, age / half_life))

    def sum_over_district(expression: str) -> Column:
        return F.sum(F.expr(expression)).over(Window.partitionBy("district_id"))

    daily_df = daily_series(feed, count_col).withColumn(
        "age", F.datediff(F.lit(train_end_date), "date")
    )
    # Identify each weekday by its forecast horizon: the days from the training end date to its next occurrence.
    horizon = (F.pmod(-age - 1, F.lit(FORECAST_DAYS)) + 1).alias("ahead")
    weekday_stats = (
        daily_df.filter(age >= -FORECAST_DAYS)
        .groupBy("district_id", horizon)
        .agg(
            F.sum(decay_weight(LEVEL_HALF_LIFE_DAYS)).alias("fast_weight"),
            F.sum(decay_weight(LEVEL_HALF_LIFE_DAYS) * F.log1p("value")).alias(
                "fast_sum"
            ),
            F.sum(decay_weight(PATTERN_HALF_LIFE_DAYS)).alias("slow_weight"),
            F.sum(decay_weight(PATTERN_HALF_LIFE_DAYS) * F.log1p("value")).alias(
                "slow_sum"
            ),
            F.count_if(is_training & (age < recent_days)).alias("recent"),
            F.max(F.when(~is_training, F.col("value"))).alias("actual"),
        )
    )
    baseline = F.try_divide(
        sum_over_district("slow_sum"), sum_over_district("slow_weight")
    )
    weekday_effect = (F.col("slow_sum") - baseline * F.col("slow_weight")) / (
        F.col("slow_weight") + PATTERN_PRIOR_REPORTS
    )
    models = (
        weekday_stats.withColumn("effect", weekday_effect)
        .groupBy("district_id")
        .agg(
            F.sum("recent").alias("recent"),
            F.expr(
                "try_divide(sum(fast_sum - effect * fast_weight), sum(fast_weight))"
            ).alias("level"),
            F.expr(
                "map_from_entries(collect_list(struct(ahead, struct(effect, actual))))"
            ).alias("week"),
        )
        .filter(F.col("recent") >= min_reports)
    )
    return models.selectExpr(
        "*", f"explode(sequence(1, {FORECAST_DAYS})) AS ahead"
    ).select(
        "district_id",
        F.date_add(F.lit(train_end_date), "ahead").alias("date"),
        F.expr("expm1(greatest(level + coalesce(week[ahead].effect, 0), 0))").alias(
            "predicted"
        ),
        F.expr("week[ahead].actual").alias("actual"),
    )
