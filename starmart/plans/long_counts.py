"""Export the feed in long format: one count per row, numbered and globally sorted across files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASES
from starmart.operators.keyed import find_hot_keys
from starmart.operators.numbering import unpack_and_number, partition_in_order
from starmart.runtime import PACKED_ROWS_PER_TASK, get_task_count, estimate_task_count
from starmart.sinks.warehouse import Warehouse

LONG_COUNTS = "long_counts"

# During the sort, ``status`` is the case's index in alphabetical order. Names are looked up afterwards.
_CASES_BY_DETAIL = sorted(CASES, key=lambda case: case.status_detail)
_GROUP_COLUMNS = ("tanggal", "kode_prov")
_SORT_COLUMNS = (*_GROUP_COLUMNS, "status", "kode_kab", "total")


def export_long_counts(
    feed: DataFrame, warehouse: Warehouse, rows_per_task: int = 50_000
) -> DataFrame:
    """Write and return every case count, ordered by date string, province, status, district and count.

    No rows are aggregated or dropped. Each (date, province) group normally goes to one partition, so its rows
    are shuffled with ``totals`` packed in an array and unpivoted afterwards. Hot keys with more than ``rows_per_task``
    rows are split across partitions. The task count scales with the feed so that each task can sort in memory.
    """
    totals = F.array(*[case.status_detail for case in _CASES_BY_DETAIL])
    packed = feed.select(
        *_GROUP_COLUMNS,
        "kode_kab",
        F.lit(0).alias("first_status"),
        totals.alias("totals"),
    )
    hot_keys = find_hot_keys(feed, _GROUP_COLUMNS, more_than=rows_per_task)
    tasks = max(
        get_task_count(feed.sparkSession),
        estimate_task_count(feed, PACKED_ROWS_PER_TASK),
    )
    df = (
        partition_in_order(packed, _GROUP_COLUMNS, tasks)
        if hot_keys is None
        else _split_large_groups(packed, hot_keys, tasks)
    )
    numbered = unpack_and_number(df, F.size("totals"), _explode_counts, "row_no")

    case_columns = [
        F.lit([getattr(case, name) for case in _CASES_BY_DETAIL])[
            F.col("status")
        ].alias(name)
        for name in ("case_id", "status_detail")
    ]
    table = warehouse.staging(LONG_COUNTS)
    table.replace(
        numbered.select("row_no", *_GROUP_COLUMNS, "kode_kab", *case_columns, "total")
    )
    return table.read()


def _split_large_groups(
    packed: DataFrame, hot_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Explode hot keys to one row per count before range partitioning, so their groups can be split at any row."""
    # Join on a struct for null-safe equality on its fields.
    join_key = F.struct(*_GROUP_COLUMNS).alias("group")
    flagged = packed.select("*", join_key).join(
        hot_keys.select(join_key, F.lit(True).alias("large")), "group", "left"
    )
    explode_expr = (
        "posexplode(IF(large, transform(totals, total -> array(total)), array(totals)))"
    )
    exploded = flagged.selectExpr(
        *_GROUP_COLUMNS,
        "kode_kab",
        "large",
        f"{explode_expr} AS (first_status, totals)",
    )

    # Range partitioning balances row counts, so add partitions to keep those with packed rows at their usual size.
    expansion_factor = (
        1 + (len(CASES) - 1) * hot_keys.agg(F.sum("count")).first()[0] / packed.count()
    )
    secondary_keys = [
        F.col("first_status"),
        F.col("kode_kab"),
        F.col("totals")[0],
        F.spark_partition_id(),
    ]
    range_keys = [
        *_GROUP_COLUMNS,
        *[F.when(F.col("large"), key) for key in secondary_keys],
    ]
    return partition_in_order(
        exploded, range_keys, math.ceil(expansion_factor * num_partitions)
    ).drop("large")


def _explode_counts(packed: DataFrame) -> DataFrame:
    counts = packed.select("*", F.posexplode("totals").alias("index", "total"))
    unpivoted = counts.selectExpr(
        *_GROUP_COLUMNS, "first_status + index AS status", "kode_kab", "total"
    )
    return unpivoted.sortWithinPartitions(*map(F.asc_nulls_last, _SORT_COLUMNS))
