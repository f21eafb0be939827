"""Null-safe arithmetic on count columns. Sums treat nulls as zero."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import quote_identifier


def sum_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate per column, aliased to the column name. All-null groups sum to 0."""
    return [
        F.expr(
            f"coalesce(sum({quote_identifier(name)}), 0) AS {quote_identifier(name)}"
        )
        for name in columns
    ]


def row_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of ``columns``, treating nulls as 0."""
    return F.expr(
        " + ".join(f"coalesce({quote_identifier(name)}, 0)" for name in columns)
    )


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)
