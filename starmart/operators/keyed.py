"""Skew-tolerant deduplication, top-N selection and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime import materialize

# Maximum number of keys to broadcast, which takes a few megabytes.
BROADCAST_KEYS = 100_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` (default: all non-key columns) ascending, nulls last.

    This uses an aggregate, so every task reduces a hot key to one row before the shuffle.
    """
    order_by = order_by or [name for name in df.columns if name not in key]
    nulls_last = [expr for name in order_by for expr in (F.isnull(name), name)]
    return _one_per_key(df, key, F.min_by, F.struct(*nulls_last))


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using map-side aggregation like :func:`first_per_key`."""
    return _one_per_key(df, key, F.max_by, F.struct(*order_by))


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark turns the row number filter into a window group limit before the shuffle, so a task emits at
    most ``n`` rows per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly from a
    shuffle. An aggregate on ``key`` does not, since the join would reuse its partitioning, so the lookup
    side is rebalanced first. It is broadcast only if Spark finds it small enough.
    """
    return df.join(lookup_df.hint("rebalance"), list(key), how)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], more_than: int
) -> DataFrame | None:
    """Return the keys with over ``more_than`` rows and their ``count``, or None if there are none.

    The result is counted first and gets a broadcast hint only if it has at most ``BROADCAST_KEYS`` rows.
    """
    hot_keys = materialize(df.groupBy(*key).count().filter(F.col("count") > more_than))
    num_hot_keys = hot_keys.count()
    if num_hot_keys == 0:
        return None
    return F.broadcast(hot_keys) if num_hot_keys <= BROADCAST_KEYS else hot_keys


def exclude_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` with ``keys_df``. Rows with a null key column never match and are kept."""
    return join_lookup(df, keys_df.select(*key), key, "left_anti").select(*df.columns)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    sort_key: Column,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*value_columns), sort_key).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*df.columns)
