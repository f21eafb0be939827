"""Query entry points for the data quality checks. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.quality import files, integrity, profile, reporting, responses, sketches
from starmart.sinks.warehouse import Warehouse
from starmart.sources.datasets import read_dataset


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify failed, malformed and empty API responses, and flag the responses a load would use."""
    return responses.audit_responses(read_dataset(spark, data_dir, "api_responses"))


def api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types returned by the API, and when each was first seen."""
    return responses.detect_schema_drift(read_dataset(spark, data_dir, "api_responses"))


def api_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which totals the latest fetch of each URL added, removed or changed."""
    return responses.diff_snapshots(read_dataset(spark, data_dir, "api_responses"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the column types that would be inferred for each CSV file without an explicit schema."""
    return files.infer_column_types(read_dataset(spark, data_dir, "csv_files"))


def csv_case_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name-based and position-based case IDs for each CSV header."""
    return files.discover_header_cases(read_dataset(spark, data_dir, "csv_files"))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first five staged rows by date, province and district, with the row count."""
    return profile.preview(
        read_dataset(spark, data_dir, "staged_counts"),
        ["tanggal", "kode_prov", "kode_kab"],
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and range of each staged column."""
    return profile.profile_columns(read_dataset(spark, data_dir, "staged_counts"))


def load_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dimension table constraint violations before anything is written."""
    return profile.build_constraint_report(
        read_dataset(spark, data_dir, "staged_counts")
    )


def repeated_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find district-days reported more than once, and the overcount caused by exact duplicates."""
    return reporting.find_duplicate_reports(
        read_dataset(spark, data_dir, "staged_counts")
    )


def headline_detail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the headline counts against the sums of their case columns."""
    return reporting.check_headline_totals(
        read_dataset(spark, data_dir, "staged_counts")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each district's reporting gaps of three or more consecutive days."""
    return reporting.find_reporting_gaps(read_dataset(spark, data_dir, "staged_counts"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic sample of five district-days per province and month."""
    return reporting.sample_reports(read_dataset(spark, data_dir, "staged_counts"))


def fact_distinct_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct totals in the monthly district fact table and their frequencies."""
    return integrity.count_distinct_totals(
        read_dataset(spark, data_dir, "staged_counts")
    )


def province_district_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which district totals do not sum to their province's total."""
    return integrity.reconcile_levels(read_dataset(spark, data_dir, "staged_counts"))


def warehouse_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored star schema."""
    dataset_names = ("stored_monthly", "stored_districts", "stored_provinces")
    return integrity.find_orphan_keys(
        *[read_dataset(spark, data_dir, name) for name in dataset_names]
    )


def stale_district_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts that are renamed, moved or inactive in the feed, or missing from the stored dimension."""
    feed = read_dataset(spark, data_dir, "staged_counts")
    stored = read_dataset(spark, data_dir, "stored_districts")
    return integrity.find_stale_districts(feed, stored)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per province and month, and use them to estimate distinct districts and district-days."""
    sketch_table = Warehouse.scratch(spark).staging("coverage_sketches")
    sketch_table.replace(
        sketches.build_coverage_sketches(read_dataset(spark, data_dir, "staged_counts"))
    )
    return sketches.estimate_coverage(sketch_table.read())


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate count percentiles per case and month, for setting outlier thresholds."""
    return sketches.estimate_count_quantiles(
        read_dataset(spark, data_dir, "staged_counts")
    )


def approx_frequent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each count column, such as defaults and placeholders."""
    return sketches.find_frequent_values(read_dataset(spark, data_dir, "staged_counts"))


def approx_known_report_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the staged keys and use it to identify updates that are definitely new."""
    filter_table = Warehouse.scratch(spark).staging("staged_key_filter")
    filter_table.replace(
        sketches.build_staged_key_filter(read_dataset(spark, data_dir, "staged_counts"))
    )
    return sketches.screen_updates(
        read_dataset(spark, data_dir, "feed_updates"), filter_table.read()
    )
