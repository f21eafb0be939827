"""Province totals adjusted for missing reports from active districts.

A district's daily count is modelled as the district's *weight* times the day's *factor*. The two
are estimated alternately, by iterative proportional fitting, on the reported days. A district is
active from its first report to its last.

Each district is stored as one row with an array of its days, and each province's factors as one array; both are
bounded by the number of dates. A province's districts are hashed into blocks, and the factors are replicated to each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import DEFAULT_COUNT_COLUMN
from starmart.operators.keyed import join_lookup
from starmart.operators.totals import daily_series
from starmart.runtime import materialize, get_task_count
from starmart.star import LEVELS

_DAY_KEY = ["province_id", "day"]


def adjusted_totals(
    feed: DataFrame,
    count_col: str = DEFAULT_COUNT_COLUMN,
    num_iterations: int = 10,
    reports_per_block: int = 50_000,
) -> DataFrame:
    """Return each province's reported and coverage-adjusted totals for every day on which it has a report."""
    daily_df = materialize(daily_series(feed, count_col, LEVELS))
    province_window = Window.partitionBy("province_id")
    province_days = materialize(
        daily_df.groupBy("province_id", "date")
        .agg(F.sum("value").alias("reported_total"), F.count("*").alias("reports"))
        .withColumn("day", F.row_number().over(province_window.orderBy("date")) - 1)
        .withColumn(
            "blocks", F.ceil(F.sum("reports").over(province_window) / reports_per_block)
        )
    )
    districts = materialize(
        join_lookup(
            daily_df,
            province_days.select(*_DAY_KEY, "date", "blocks"),
            ["province_id", "date"],
        )
        .groupBy(
            "province_id",
            "district_id",
            F.pmod(F.xxhash64("district_id"), "blocks").alias("block"),
        )
        .agg(F.sum("value").alias("total"), F.collect_list("day").alias("days"))
    ).repartition(get_task_count(feed.sparkSession), "province_id", "block")

    def compute_day_factors(weights_df: DataFrame) -> DataFrame:
        reporting_weights = province_days.join(
            _weight_per_day(weights_df, F.col("days"), "present"), _DAY_KEY
        )
        return reporting_weights.withColumn(
            "factor", _divide_or_zero("reported_total", F.col("present"))
        )

    weights_df = districts.withColumn("weight", F.col("total") / F.size("days"))
    for _ in range(num_iterations - 1):
        sorted_factors = F.sort_array(F.collect_list(F.struct("day", "factor")))[
            "factor"
        ]
        province_factors = materialize(
            compute_day_factors(weights_df)
            .groupBy("province_id", "blocks")
            .agg(sorted_factors.alias("factors"))
        )
        replicated_factors = province_factors.selectExpr(
            "province_id", "factors", "explode(sequence(0, blocks - 1)) AS block"
        )
        exposure = F.expr("aggregate(days, 0D, (so_far, day) -> so_far + factors[day])")
        weights_df = districts.join(
            replicated_factors.hint("shuffle_hash"), ["province_id", "block"]
        ).select(
            "province_id", "days", _divide_or_zero("total", exposure).alias("weight")
        )

    # Sum each day independently: a running sum would lose precision on small weights after adding and removing a huge one.
    active_weights = _weight_per_day(
        weights_df, F.sequence(F.array_min("days"), F.array_max("days")), "active"
    )
    adjusted_df = (
        compute_day_factors(weights_df)
        .join(active_weights, _DAY_KEY)
        .withColumn("adjusted_total", F.expr("factor * active"))
    )
    return adjusted_df.select("province_id", "date", "reported_total", "adjusted_total")


def _weight_per_day(weights_df: DataFrame, days: Column, output_col: str) -> DataFrame:
    exploded_df = weights_df.select(
        "province_id", "weight", F.explode(days).alias("day")
    )
    return exploded_df.groupBy(*_DAY_KEY).agg(F.sum("weight").alias(output_col))


def _divide_or_zero(numerator: str, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
