"""Load jobs exposed as queries over a data directory.

Each query takes ``(spark, data_dir)``, runs its job against a new warehouse in the session's shared working
directory, and returns the job's output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.feed import CASE_KEYWORDS, CASES, FEED_COLUMNS, Case, discover_cases
from starmart.operators.constraints import bind_by_position
from starmart.operators.dimensions import with_status_detail
from starmart.operators.reshape import explode_variants, union_by_name
from starmart.plans import discovery, facts, handoff, incremental, ingest, staging
from starmart.plans.long_counts import export_long_counts
from starmart.plans.repair import repair_codes, stage_repaired_rows
from starmart.runtime import materialize, run_concurrently, new_scratch_folder
from starmart.sinks.warehouse import SNAPSHOT_TABLE, Warehouse
from starmart.sources.database import session_database
from starmart.sources.datasets import dataset_path, read_dataset
from starmart.star import (
    CASE_TABLE,
    DAILY_PROVINCE,
    DIMENSION_TABLES,
    DISTRICT,
    DISTRICT_FACTS,
    FACTS,
    MONTHLY_DISTRICT,
    MONTHLY_PROVINCE,
    PROVINCE,
    PROVINCE_FACTS,
    WEEK,
    YEARLY_DISTRICT,
    YEARLY_PROVINCE,
    Fact,
    Level,
    Period,
    TableSpec,
)

# Maps each warehouse table to the input dataset that holds its rows from a previous load.
PREVIOUS_LOAD_DATASETS = {
    PROVINCE.table: "stored_provinces",
    DISTRICT.table: "stored_districts",
    MONTHLY_DISTRICT.table: "stored_monthly",
}


def discovered_case_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with every case field in the API responses, and return the facts with their statuses."""
    warehouse = Warehouse.scratch(spark)
    discovery.refresh_with_discovered_cases(
        read_dataset(spark, data_dir, "api_responses"), warehouse
    )
    enriched = facts.read_facts(warehouse, FACTS).join(
        warehouse.read(CASE_TABLE).toDF(*Case._fields), "case_id", "left"
    )
    return enriched.select("fact", "id", "geo_id", *Case._fields, "period", "total")


def api_ingest_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each URL's latest usable response into the staging table."""
    return ingest.stage_responses(
        read_dataset(spark, data_dir, "api_responses"), Warehouse.scratch(spark)
    )


def api_discovered_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every case field in the API responses by province and year, including fields not in the declared schema."""
    return discovery.load_discovered_fact(
        read_dataset(spark, data_dir, "api_responses"), Warehouse.scratch(spark)
    )


def staging_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged feed as CSV, overwriting a previous export of the late updates, and read it back."""
    root = new_scratch_folder(spark)
    staging.export_snapshot(
        read_dataset(spark, data_dir, "feed_updates"), Warehouse(spark, root)
    )
    return staging.export_snapshot(
        read_dataset(spark, data_dir, "staged_counts"), Warehouse(spark, root)
    ).read()


def staging_dimensions_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging place tables from the snapshot, then rerun with the updates, which is a no-op."""
    warehouse = Warehouse.scratch(spark)
    for dataset in ("staged_counts", "feed_updates"):
        staging.create_staging_dimensions(
            read_dataset(spark, data_dir, dataset), warehouse
        )
    return staging.read_staged_places(warehouse)


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every update to the staged snapshot without validation or deduplication."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    staging.append_delivery(
        read_dataset(spark, data_dir, "feed_updates").select(*FEED_COLUMNS), warehouse
    )
    return warehouse.staging().read()


def staging_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each district and day into the staged snapshot."""
    warehouse = _create_staged_warehouse(spark, data_dir)
    staging.merge_updates(read_dataset(spark, data_dir, "feed_updates"), warehouse)
    return warehouse.staging().read().select(*FEED_COLUMNS, "update_id")


def typed_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headline counts into a typed table and return every row with its load outcome."""
    df = read_dataset(spark, data_dir, "staged_counts").select(
        *staging.HEADLINE_SOURCE_COLUMNS
    )
    return staging.load_with_quarantine(
        df, staging.HEADLINE_TABLE, Warehouse.scratch(spark)
    )


def quarantined_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows that the fact load quarantines only because of their date format."""
    warehouse = Warehouse.scratch(spark)
    facts.quarantine_undated(read_dataset(spark, data_dir, "staged_counts"), warehouse)
    return stage_repaired_rows(warehouse.quarantine(facts.UNDATED).read(), warehouse)


def missing_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing province and district codes from the district's earlier reports; return each row's outcome."""
    return repair_codes(
        read_dataset(spark, data_dir, "staged_counts"), Warehouse.scratch(spark)
    )


def long_counts_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged feed as a sorted, numbered table with one count per row."""
    return export_long_counts(
        read_dataset(spark, data_dir, "staged_counts"), Warehouse.scratch(spark)
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-off files into one typed feed with each row's source file and line number."""
    return handoff.scan_files(
        read_dataset(spark, data_dir, "csv_files"), Warehouse.scratch(spark)
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid hand-off files and return each file's first error or row count."""
    return handoff.load_files_strict(
        read_dataset(spark, data_dir, "csv_files"), Warehouse.scratch(spark)
    )


def province_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily, monthly and yearly province facts from the hand-off files."""
    return _load_facts_from_files(spark, data_dir, PROVINCE_FACTS)


def district_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly and yearly district facts from the hand-off files."""
    return _load_facts_from_files(spark, data_dir, DISTRICT_FACTS)


def daily_province_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per province, case status and day."""
    return _load_and_read_fact(spark, data_dir, DAILY_PROVINCE)


def monthly_province_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per province, case status and month."""
    return _load_and_read_fact(spark, data_dir, MONTHLY_PROVINCE)


def yearly_province_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per province, case status and year."""
    return _load_and_read_fact(spark, data_dir, YEARLY_PROVINCE)


def monthly_district_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per district, case status and month."""
    return _load_and_read_fact(spark, data_dir, MONTHLY_DISTRICT)


def yearly_district_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the totals per district, case status and year."""
    return _load_and_read_fact(spark, data_dir, YEARLY_DISTRICT)


def weekly_confirmed_fact(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("confirmation",),
    level: Level = DISTRICT,
    period: Period = WEEK,
) -> DataFrame:
    """Build weekly district totals of confirmed cases, which the standard facts exclude."""
    cases = discover_cases(FEED_COLUMNS, keywords)
    fact = Fact(level, period)
    enriched = with_status_detail(
        _load_and_read_fact(spark, data_dir, fact, cases), cases
    )
    return enriched.select(
        "id", level.id_column, "case_id", "status_detail", period.column, "total"
    )


def yearly_province_legacy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the incorrect legacy yearly province table for migration reconciliation."""
    warehouse = Warehouse.scratch(spark)
    facts.load_legacy_yearly_province(
        read_dataset(spark, data_dir, "staged_counts"), warehouse
    )
    return warehouse.read(YEARLY_PROVINCE.table)


def monthly_fact_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new monthly district totals into the fact table, leaving existing rows unchanged."""
    warehouse = _create_previous_warehouse(spark, data_dir, MONTHLY_DISTRICT.table)
    incremental.add_missing_totals(
        read_dataset(spark, data_dir, "staged_counts"), warehouse
    )
    return warehouse.read(MONTHLY_DISTRICT.table)


def monthly_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed monthly district totals into the fact table, preserving existing ids."""
    warehouse = _create_previous_warehouse(spark, data_dir, MONTHLY_DISTRICT.table)
    return incremental.merge_totals(
        read_dataset(spark, data_dir, "staged_counts"), warehouse
    )


def fact_id_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly district fact and map old ids to new ids, for consumers that reference the old ones."""
    warehouse = _create_previous_warehouse(spark, data_dir, MONTHLY_DISTRICT.table)
    return facts.reload_with_id_map(
        read_dataset(spark, data_dir, "staged_counts"), warehouse, MONTHLY_DISTRICT
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily province fact, refresh the months affected by updates, and return the changed totals."""
    warehouse = Warehouse.scratch(spark)
    snapshot = read_dataset(spark, data_dir, "staged_counts")
    incremental.store_daily_fact_by_month(snapshot, warehouse)
    return incremental.refresh_affected_months(
        snapshot, read_dataset(spark, data_dir, "feed_updates"), warehouse
    )


def _load_and_read_fact(
    spark: SparkSession, data_dir: str, fact: Fact, cases: Sequence[Case] = CASES
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    facts.load_facts(
        read_dataset(spark, data_dir, "staged_counts"), warehouse, [fact], cases
    )
    return warehouse.read(fact.table)


def _load_facts_from_files(
    spark: SparkSession, data_dir: str, level_facts: Sequence[Fact]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    handoff.load_csv_files(
        read_dataset(spark, data_dir, "csv_files"),
        warehouse,
        level_facts,
        dimensions=False,
    )
    return facts.read_facts(
        warehouse, level_facts, place=level_facts[0].level.id_column
    )


def _create_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and write a copy of the snapshot to its staging table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging().replace(read_dataset(spark, data_dir, "staged_counts"))
    return warehouse


def _create_previous_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given tables from the previous load."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(spec: TableSpec) -> None:
        df = read_dataset(spark, data_dir, PREVIOUS_LOAD_DATASETS[spec])
        warehouse.table(spec.name).replace(bind_by_position(df, spec.columns))

    run_concurrently(spark, *[partial(copy_table, spec) for spec in specs])
    return warehouse
