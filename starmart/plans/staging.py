"""Jobs that maintain and export the staging tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from starmart.feed import ARRIVAL_ORDER, FEED_COLUMNS, FEED_SCHEMA, HEADLINE_COLUMNS
from starmart.operators.constraints import (
    bind_by_position,
    cast_to_table,
    validate_for_table,
)
from starmart.operators.merge import (
    validate_update_keys,
    latest_reports,
    upsert_reports,
)
from starmart.operators.reshape import empty_dataframe, union_by_name
from starmart.runtime import run_concurrently
from starmart.sinks.tables import Table
from starmart.sinks.warehouse import SNAPSHOT_TABLE, Warehouse
from starmart.star import CASE_TABLE, DISTRICT, LEVELS, Field, TableSpec

# A typed table of each report's headline counts, and its source columns in the feed.
HEADLINE_TABLE = TableSpec(
    "district_headlines",
    (
        *DISTRICT.table.fields,
        Field("date", DateType()),
        *[Field(name, IntegerType()) for name in HEADLINE_COLUMNS],
    ),
)
HEADLINE_SOURCE_COLUMNS = (*DISTRICT.feed_columns, "tanggal", *HEADLINE_COLUMNS)


def export_snapshot(
    feed: DataFrame, warehouse: Warehouse, schema: StructType = FEED_SCHEMA
) -> Table:
    """Overwrite the CSV export of the staging table. All values round-trip unchanged."""
    export = warehouse.export(SNAPSHOT_TABLE, schema)
    export.replace(feed)
    return export


def export_table(spec: TableSpec, warehouse: Warehouse) -> None:
    """Overwrite the CSV export of a dimension or fact table."""
    warehouse.export(spec.name, spec.schema).replace(warehouse.read(spec))


def create_staging_dimensions(feed: DataFrame, warehouse: Warehouse) -> None:
    """Create the raw place tables and an empty case table in staging if they do not exist.

    Unlike the warehouse dimensions, the place tables keep nulls and every spelling of a name.
    """
    table_dfs = {
        level.table.name: feed.select(*level.feed_columns).distinct()
        for level in LEVELS
    }
    table_dfs[CASE_TABLE.name] = empty_dataframe(warehouse.spark, CASE_TABLE.schema)
    run_concurrently(
        warehouse.spark,
        *[
            partial(warehouse.staging(name).create_if_absent, df)
            for name, df in table_dfs.items()
        ]
    )


def read_staged_places(warehouse: Warehouse) -> DataFrame:
    """Union both staging place tables, with ``table_name`` identifying each row's source."""
    place_dfs = []
    for level in LEVELS:
        df = (
            warehouse.staging(level.table.name)
            .read()
            .withColumnRenamed(level.label, "name")
        )
        place_dfs.append(df.withColumn("table_name", F.lit(level.table.name)))
    return union_by_name(place_dfs).select(
        "table_name", "kode_kab", "kode_prov", "name"
    )


def append_delivery(batch: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch to the staging table by column position, without row validation. Fails on a column count mismatch."""
    warehouse.staging().append(bind_by_position(batch, FEED_COLUMNS).to(FEED_SCHEMA))


def merge_updates(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest update for each district and day into the staging table.

    Merged rows retain their ``update_id`` and ``received_at`` and are deduplicated against later batches, so
    the merge is idempotent and order-independent. Updates with a missing key are appended to the quarantine table.
    """
    staging = warehouse.staging()
    snapshot = staging.read()
    valid, rejected = validate_update_keys(
        updates.select(*FEED_COLUMNS, *ARRIVAL_ORDER)
    )
    if "update_id" in snapshot.columns:
        valid = valid.unionByName(snapshot.filter("update_id IS NOT NULL"))
    run_concurrently(
        warehouse.spark,
        lambda: staging.replace(upsert_reports(snapshot, latest_reports(valid))),
        lambda: warehouse.quarantine("updates").append_missing(rejected),
    )


def load_with_quarantine(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Load the rows that pass validation against ``spec`` and quarantine the rest with their raw values.

    Returns both sets, read back in the table's types, with an ``outcome``: ``loaded`` or the rejection reason.
    """
    target = warehouse.table(spec.name)
    quarantine = warehouse.quarantine(spec.name)
    valid, rejected = validate_for_table(df, spec)
    run_concurrently(
        warehouse.spark,
        partial(target.replace, valid),
        partial(quarantine.replace, rejected),
    )
    return union_by_name(
        [
            target.read().withColumn("outcome", F.lit("loaded")),
            cast_to_table(quarantine.read(), spec).withColumnRenamed(
                "reason", "outcome"
            ),
        ]
    )
