"""Build dimension tables: places from the feed's rows, case statuses from its column names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.feed import Case
from starmart.operators.constraints import ValidationResult, validate_for_table
from starmart.operators.keyed import first_per_key
from starmart.star import LEVELS, Level


def distinct_places(feed: DataFrame, levels: Sequence[Level] = LEVELS) -> DataFrame:
    """Return the distinct combinations of codes and names needed to build the place dimensions."""
    return feed.select(
        *dict.fromkeys(name for level in levels for name in level.feed_columns)
    ).distinct()


def build_place_dimension(places: DataFrame, level: Level) -> ValidationResult:
    """Return one row per code of ``level``, and the distinct rows that violate its table's constraints.

    If a code has several parents or names, deduplication picks the smallest parent and then the
    smallest name, so the result does not depend on the feed's row order.
    """
    accepted, rejected = validate_for_table(
        places.select(*level.feed_columns), level.table
    )
    return ValidationResult(
        first_per_key(accepted, level.table.key), rejected.distinct()
    )


def build_case_dimension(spark: SparkSession, cases: Sequence[Case]) -> DataFrame:
    """Build the case dimension, which has at most one row per feed column."""
    columns = {name: [getattr(case, name) for case in cases] for name in Case._fields}
    df = spark.sql(
        "SELECT inline(arrays_zip(:case_id, :status_name, :status_detail))",
        args=columns,
    )
    return df.toDF(*Case._fields)


def with_status_detail(long_df: DataFrame, cases: Sequence[Case]) -> DataFrame:
    """Add ``status_detail`` by broadcast-joining the case dimension, which is bounded by the feed's column count."""
    dimension = build_case_dimension(long_df.sparkSession, cases).select(
        "case_id", "status_detail"
    )
    return long_df.join(F.broadcast(dimension), "case_id")


def contains_any_keyword(field_name: Column, keywords: Sequence[str]) -> Column:
    """Check whether each value of ``field_name`` contains any of ``keywords``, ignoring case."""
    return F.lower(field_name).rlike(
        "|".join(re.escape(keyword.lower()) for keyword in keywords)
    )
