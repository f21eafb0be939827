"""Streaming job that maintains the district dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.dimensions import place_offers
from starmart.runtime import run_concurrently
from starmart.sinks.warehouse import Warehouse
from starmart.star import DISTRICT
from starmart.streaming.batches import BatchLog, KeyedTable
from starmart.streaming.runner import Stream

LIVE_DISTRICTS = "district_table"


def keep_districts(
    updates: DataFrame, warehouse: Warehouse, stored_districts: DataFrame
) -> list[Stream]:
    """Upsert new districts and name or province changes into a copy of ``stored_districts``.

    Each district reflects its latest update, even if updates arrive out of order. Updates that violate the
    dimension's constraints are quarantined.
    """
    dimension = _district_table(warehouse)
    if not dimension.table.exists():
        null_ts = F.lit(None).cast("timestamp_ntz")
        audit_defaults = {
            "first_seen": null_ts,
            "last_seen": null_ts,
            "update_id": F.lit(None).cast("bigint"),
        }
        dimension.upsert(
            stored_districts.withColumns(audit_defaults | {"is_new": F.lit(False)}),
            batch_id=-1,
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = place_offers(batch, DISTRICT)
        audit_exprs = [
            "received_at AS first_seen",
            "received_at AS last_seen",
            "update_id",
        ]
        incoming = valid.selectExpr(
            *DISTRICT.table.columns, *audit_exprs, "true AS is_new"
        )
        min_id, max_id = valid.agg(F.min("district_id"), F.max("district_id")).first()
        existing = dimension.read(F.col("district_id").between(min_id, max_id))
        run_concurrently(
            warehouse.spark,
            lambda: dimension.upsert(_merge(incoming, existing), batch_id),
            lambda: BatchLog(warehouse.quarantine(LIVE_DISTRICTS)).append(
                rejected, batch_id
            ),
        )

    return [Stream(updates, write_batch, warehouse.stream_folder(LIVE_DISTRICTS))]


def current_districts(warehouse: Warehouse) -> DataFrame:
    """Read the dimension maintained by :func:`keep_districts`."""
    return (
        _district_table(warehouse)
        .read()
        .select(*DISTRICT.table.columns, "first_seen", "last_seen", "is_new")
    )


def _merge(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge incoming and existing rows, returning one row per district in ``incoming``."""
    matched = existing.join(
        incoming.select("district_id").distinct(), "district_id", "left_semi"
    )
    merged = (
        incoming.unionByName(matched)
        .groupBy("district_id")
        .agg(
            F.max(
                F.struct("last_seen", "update_id", "province_id", "district_name")
            ).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.bool_and("is_new").alias("is_new"),
        )
    )
    return merged.select("district_id", "latest.*", "first_seen", "is_new")


def _district_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live(LIVE_DISTRICTS), DISTRICT.table.key)
