"""Helpers for unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.feed import CASES, Case
from starmart.functions.names import quote_identifier


def explode_variants(
    variants: Iterable[Mapping[str, Column | str | int | None]],
) -> Column:
    """Return a generator column that emits one row per mapping of column names to expressions or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in variants
    ]
    return F.inline(F.array(*structs))


def unpivot_cases(
    wide_df: DataFrame,
    id_columns: Sequence[str | Column],
    cases: Sequence[Case] = CASES,
    value: str = "total",
) -> DataFrame:
    """Unpivot to one row per input row and case: ``id_columns``, ``case_id`` and the count, even if null."""
    pairs = ", ".join(
        f"{case.case_id}, CAST({quote_identifier(case.status_detail)} AS BIGINT)"
        for case in cases
    )
    return wide_df.select(
        *id_columns,
        F.expr(f"stack({len(cases)}, {pairs}) AS (case_id, {quote_identifier(value)})"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")
