"""Query entry points that run the models on a data directory. Each takes ``(spark, data_dir)``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models import anomalies, coverage, curves, growth, identity, revisions
from starmart.sources.datasets import read_dataset


def district_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that refer to the same district across code and name changes."""
    return identity.identity_groups(read_dataset(spark, data_dir, "staged_counts"))


def coverage_adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each province's daily count as if all its active districts had reported."""
    return coverage.adjusted_totals(read_dataset(spark, data_dir, "staged_counts"))


def district_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily growth rate for every district and month."""
    return growth.growth_rates(read_dataset(spark, data_dir, "staged_counts"))


def next_week_forecast(
    spark: SparkSession, data_dir: str, train_end_date: date = date(2025, 1, 12)
) -> DataFrame:
    """Forecast the next week for each district, including actual values where available."""
    return growth.forecast_week(
        read_dataset(spark, data_dir, "staged_counts"), train_end_date
    )


def district_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts by the shape of their yearly curve."""
    return curves.cluster_curves(read_dataset(spark, data_dir, "staged_counts"))


def revision_risk_model(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 2, 10)
) -> DataFrame:
    """Estimate the revision probability of each initial report in the week beginning on ``start_date``."""
    return revisions.revision_risk(
        read_dataset(spark, data_dir, "feed_updates"), start_date
    )


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each daily district report for likely data entry errors."""
    return anomalies.anomaly_scores(read_dataset(spark, data_dir, "staged_counts"))
