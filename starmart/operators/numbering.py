"""Assign consecutive row numbers without a global window.

Rows are range-partitioned, numbered within each partition, and offset by the row count of the preceding
partitions. Range boundaries come from sampling and differ between executions, so the partitions are
checkpointed before they are counted. Only the partition sizes are collected to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's index within its partition.
_INDEX_BITS = 33


def partition_in_order(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by``, ascending with nulls last.

    Pass ``spark_partition_id()`` as the last key to let a large group of tied rows span several partitions.
    """
    keys = {
        f"_key{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(order_by)
    }
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumns(keys)
        .repartitionByRange(*partition_args, *map(F.asc_nulls_last, keys))
        .drop(*keys)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], id_column: str = "id", start: int = 1
) -> DataFrame:
    """Sort by ``order_by``, nulls last, and prepend ``id_column`` with consecutive numbers from ``start``."""
    partitioned = partition_in_order(df, [*order_by, F.spark_partition_id()])
    sorted_df = partitioned.sortWithinPartitions(*map(F.asc_nulls_last, order_by))
    return number_sorted(sorted_df, id_column, start).select(id_column, *df.columns)


def number_sorted(
    df: DataFrame, id_column: str, start: int = 1, series: str | None = None
) -> DataFrame:
    """Number rows that are already sorted within and across partitions, preserving their order.

    ``series`` optionally names a low-cardinality column of series ids 0, 1, ..., each of which is
    numbered separately. Within a partition, the rows of a series must be contiguous.
    """
    checkpointed = materialize(
        df.withColumn(id_column, F.monotonically_increasing_id())
    )
    series_expr = F.col(series) if series else F.lit(0)
    id_ranges = checkpointed.groupBy(
        series_expr.alias("sequence"), _extract_partition_id(id_column)
    ).agg(F.min(id_column), F.count("*"))
    return _make_ids_consecutive(
        checkpointed, id_column, series_expr, id_ranges.collect(), start
    )


def unpack_and_number(
    packed_df: DataFrame,
    size: Column,
    unpack: Callable[[DataFrame], DataFrame],
    id_column: str,
) -> DataFrame:
    """Expand range-partitioned, packed rows and number the resulting rows from 1.

    ``unpack`` must expand each packed row into ``size`` rows and sort them within their partition. Only the
    packed rows are shuffled and checkpointed.
    """
    checkpointed = materialize(packed_df)
    partition_sizes = (
        checkpointed.groupBy(F.spark_partition_id()).agg(F.sum(size)).collect()
    )
    id_ranges = [
        (0, partition_id, partition_id << _INDEX_BITS, num_rows)
        for partition_id, num_rows in partition_sizes
    ]
    return _make_ids_consecutive(
        unpack(checkpointed).withColumn(id_column, F.monotonically_increasing_id()),
        id_column,
        F.lit(0),
        id_ranges,
        start=1,
    )


def _extract_partition_id(id_column: str) -> Column:
    return F.shiftright(id_column, _INDEX_BITS).cast("int")


def _make_ids_consecutive(
    df: DataFrame,
    id_column: str,
    series_expr: Column,
    id_ranges: Iterable[tuple],
    start: int,
) -> DataFrame:
    """Make ``id_column`` consecutive, given each id range's series, partition, first id and row count."""
    offsets = defaultdict(list)
    next_ids = defaultdict(lambda: start)
    for series_id, partition_id, first_id, num_rows in sorted(id_ranges):
        empty_partitions = [0] * (partition_id - len(offsets[series_id]))
        offsets[series_id] += [*empty_partitions, next_ids[series_id] - first_id]
        next_ids[series_id] += num_rows
    # Encode the offsets as JSON so that the plan holds a single literal regardless of the partition count.
    offsets_json = json.dumps(
        [offsets[series_id] for series_id in range(max(offsets, default=0) + 1)]
    )
    offset_lookup = F.from_json(F.lit(offsets_json), "array<array<bigint>>")
    return df.withColumn(
        id_column,
        F.col(id_column) + offset_lookup[series_expr][_extract_partition_id(id_column)],
    )
