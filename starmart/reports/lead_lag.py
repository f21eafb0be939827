"""Lead-lag correlation between each district and the rest of its province."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import DEFAULT_COUNT_COLUMN
from starmart.operators.keyed import join_lookup
from starmart.operators.totals import daily_series
from starmart.star import LEVELS


def compute_lagged_correlations(
    feed: DataFrame,
    column: str = DEFAULT_COUNT_COLUMN,
    lags: Sequence[int] = (-14, -7, 0, 7, 14),
    min_pairs: int = 28,
) -> DataFrame:
    """Correlate each district's daily count with that of the rest of its province at each lag, in days.

    A high correlation at a positive lag makes the district a leading indicator. The rest of the province is
    computed as the province total minus the district's value, which avoids a self-join of districts.
    """
    district_keys = ["province_id", "district_id"]

    def get_lagged_values(name: str, partition_keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy("day")
        return F.array(
            *[F.max(name).over(window.rangeBetween(lag, lag)) for lag in lags]
        )

    daily = daily_series(feed, column, LEVELS, keep_negative=True).withColumn(
        "day", F.unix_date("date")
    )
    province_daily = daily.groupBy("province_id", "date").agg(
        F.unix_date("date").alias("day"),
        F.sum("value").alias("total"),
        F.count("*").alias("senders"),
    )
    lagged = province_daily.select(
        "province_id",
        "date",
        *[
            get_lagged_values(name, ["province_id"]).alias(name)
            for name in ("total", "senders")
        ]
    )
    joined = join_lookup(daily, lagged, ["province_id", "date"]).withColumn(
        "own", get_lagged_values("value", district_keys)
    )
    pairs = (
        joined.select("*", F.posexplode(F.lit(list(lags))).alias("i", "lag_days"))
        .filter("senders[i] > IF(own[i] IS NULL, 0, 1)")
        .selectExpr(
            *district_keys,
            "lag_days",
            "value",
            "total[i] - coalesce(own[i], 0) AS rest"
        )
    )
    # Floating-point error can give a constant series a tiny variance, so detect it from the integer min and max.
    correlation = F.expr(
        """CASE WHEN min(value) < max(value) AND min(rest) < max(rest)
           THEN try_divide(covar_pop(value, rest), stddev_pop(value) * stddev_pop(rest)) END"""
    )
    stats = pairs.groupBy(*district_keys, "lag_days").agg(
        F.count("*").alias("pairs"), correlation.alias("correlation")
    )
    return stats.filter(F.col("pairs") >= min_pairs)
