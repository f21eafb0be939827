"""Cluster districts by the shape of their yearly curve, independent of scale."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import DEFAULT_COUNT_COLUMN
from starmart.functions.counts import clamp_non_negative
from starmart.operators.totals import label_period, period_totals
from starmart.runtime import materialize
from starmart.star import DAY, DISTRICT, YEAR

MONTHS = range(1, 13)

# Run k-means with up to MAX_STARTS seeds, stopping once the fraction of unexplained variance is acceptable.
MAX_STARTS = 5
ACCEPTABLE_COST_RATIO = 0.25


def yearly_profiles(
    feed: DataFrame, count_col: str = DEFAULT_COUNT_COLUMN
) -> DataFrame:
    """Return monthly means normalised to sum to 1, for each district-year with all 12 months and a positive total."""
    # k-means samples its initial centres by row position, so cluster IDs depend on how these rows are partitioned.
    daily_df = period_totals(feed, [DISTRICT], DAY, [count_col]).select(
        "district_id",
        clamp_non_negative(count_col).alias("value"),
        F.month("date").alias("month"),
        "date",
    )
    monthly_means = F.array(
        *[F.expr(f"avg(value) FILTER (WHERE month = {month})") for month in MONTHS]
    )
    yearly_df = daily_df.groupBy(
        "district_id", YEAR.start(F.col("date")).alias("date")
    ).agg(monthly_means.alias("means"))
    # A month without reports makes the sum null, so the filter drops incomplete years.
    complete_years = yearly_df.withColumn(
        "whole", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x)
    ).filter("whole > 0")
    return label_period(complete_years, YEAR).select(
        "district_id",
        "year",
        F.expr("int(array_position(means, array_max(means)))").alias("peak_month"),
        # Round to 12 decimal places so that proportional curves get equal profiles despite floating-point error.
        F.transform("means", lambda mean: F.round(mean / F.col("whole"), 12)).alias(
            "profile"
        ),
    )


def cluster_curves(
    feed: DataFrame, count_col: str = DEFAULT_COUNT_COLUMN, num_clusters: int = 6
) -> DataFrame:
    """Return each district-year's ``peak_month`` and the k-means ``cluster`` of its profile."""
    profiles = materialize(yearly_profiles(feed, count_col))
    variance_sql = " + ".join(f"var_pop(profile[{month - 1}])" for month in MONTHS)
    total_sum_squares, num_distinct_profiles = profiles.agg(
        F.expr(f"({variance_sql}) * count(*)"), F.count_distinct("profile")
    ).first()
    if num_distinct_profiles < 2:
        return profiles.drop("profile").withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("profile", array_to_vector("profile"))
    return (
        _fit_best_kmeans(
            features_df, min(num_clusters, num_distinct_profiles), total_sum_squares
        )
        .transform(features_df)
        .drop("profile")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, total_sum_squares: float
) -> KMeansModel:
    # MLlib fails if initialisation finds fewer than k centres, and each init step may find only one.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters + 1,
        featuresCol="profile",
        predictionCol="cluster",
    )
    models = []
    for seed in range(MAX_STARTS):
        models.append(kmeans.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= ACCEPTABLE_COST_RATIO * total_sum_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
