"""Validate rows against a table's constraints and cast them to its schema."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from starmart.functions.dates import parse_date_strict
from starmart.star import Field, TableSpec


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def first_violation(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return the name of the first check whose condition is true, or null if there is none."""
    violation = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, condition in checks:
        violation = violation.when(condition, name)
    return violation


def validate_rows(df: DataFrame, violation: Column) -> ValidationResult:
    """Accept the rows where ``violation`` is null and reject the rest."""
    return ValidationResult(
        df.filter(violation.isNull()),
        df.filter(violation.isNotNull()).withColumn("reason", violation),
    )


def undated_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows excluded from every fact table because their date is missing or malformed."""
    violation = first_violation(
        [
            ("missing_date", F.isnull("tanggal")),
            ("bad_date", parse_date_strict().isNull()),
        ]
    )
    return validate_rows(feed, violation).rejected


def bind_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename the columns of ``df`` to ``columns`` by position, like an ``INSERT`` without a column list."""
    if len(df.columns) != len(columns):
        raise ValueError(
            f"cannot bind {len(df.columns)} columns to the {len(columns)} columns {list(columns)}"
        )
    return df.toDF(*columns)


def table_violation(df: DataFrame, spec: TableSpec) -> Column:
    """Return each row's first constraint violation, or null. ``df`` must already have the table's column names.

    Columns are checked from left to right. The possible violations are ``null_key``, ``null_name``,
    ``name_too_long``, ``bad_date`` and ``out_of_range``.
    """
    checks = []
    for field in spec.fields:
        source_type = df.schema[field.name].dataType
        if field.required:
            checks.append(
                (
                    "null_name" if field.data_type == StringType() else "null_key",
                    F.isnull(field.name),
                )
            )
        if field.max_length is not None:
            checks.append(("name_too_long", F.length(field.name) > field.max_length))
        if source_type != field.data_type:
            cast_failed = F.isnotnull(field.name) & _cast(field, source_type).isNull()
            checks.append(
                (
                    "bad_date" if field.data_type == DateType() else "out_of_range",
                    cast_failed,
                )
            )
    return first_violation(checks)


def cast_to_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to the table's declared types. A value that cannot be cast becomes null."""
    types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            f.name: _cast(f, types[f.name])
            for f in spec.fields
            if types[f.name] != f.data_type
        }
    )


def validate_for_table(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Bind columns by position and validate. Accepted rows are cast; rejected rows keep their raw values."""
    renamed = bind_by_position(df, spec.columns)
    accepted, rejected = validate_rows(renamed, table_violation(renamed, spec))
    return ValidationResult(cast_to_table(accepted, spec), rejected)


def enforce_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind columns by position and cast them, failing the write if any row violates a constraint.

    The assertion is evaluated lazily during the write, so it needs no extra pass over the data.
    """
    renamed = bind_by_position(df, spec.columns)
    violation = table_violation(renamed, spec)
    assertion = F.assert_true(
        violation.isNull(), F.concat(F.lit(f"cannot load {spec.name}: "), violation)
    )
    return cast_to_table(renamed.filter(assertion.isNull()), spec)


def _cast(field: Field, source_type: DataType) -> Column:
    if field.data_type == DateType() and source_type == StringType():
        return parse_date_strict(field.name)
    return F.col(field.name).try_cast(field.data_type)
