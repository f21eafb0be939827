"""Query entry points for the reports. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import lead_lag, summaries, timeliness, trends
from starmart.sources.datasets import read_dataset


def star_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored star schema for monthly totals by province, with its name and one column per status."""
    return summaries.pivot_statuses_by_province(
        read_dataset(spark, data_dir, "stored_monthly").withColumnRenamed(
            "month_label", "month"
        ),
        read_dataset(spark, data_dir, "stored_districts"),
        read_dataset(spark, data_dir, "stored_provinces"),
    )


def all_level_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status subtotals at every geographic level and time grain, for drill-down."""
    return summaries.compute_subtotals(read_dataset(spark, data_dir, "staged_counts"))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three districts by total per province, year and case."""
    return summaries.rank_top_districts(read_dataset(spark, data_dir, "staged_counts"))


def death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's monthly share of deaths with that of all provinces."""
    return summaries.compute_death_shares(
        read_dataset(spark, data_dir, "staged_counts")
    )


def province_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per province and case, with a running total and seven-day moving average."""
    return trends.compute_daily_trend(read_dataset(spark, data_dir, "staged_counts"))


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly province totals month over month and year over year."""
    return trends.compare_monthly_totals(read_dataset(spark, data_dir, "staged_counts"))


def negative_correction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduct negative corrections from earlier days so that no published count is negative."""
    return trends.backfill_corrections(read_dataset(spark, data_dir, "staged_counts"))


def district_surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a district's daily count far exceeds its rolling baseline."""
    return trends.detect_surge_episodes(read_dataset(spark, data_dir, "staged_counts"))


def district_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the districts that lead or lag the rest of their province."""
    return lead_lag.compute_lagged_correlations(
        read_dataset(spark, data_dir, "staged_counts")
    )


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each province's daily total as of 0 to 14 days after the report date."""
    return timeliness.compute_totals_by_horizon(
        read_dataset(spark, data_dir, "feed_updates")
    )


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each province's reporting delay, in days."""
    return timeliness.compute_delay_percentiles(
        read_dataset(spark, data_dir, "feed_updates")
    )
