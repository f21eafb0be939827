"""Data profiling and constraint checks for the staged feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import quote_identifier
from starmart.operators.reshape import explode_variants, union_by_name
from starmart.runtime import materialize
from starmart.star import LEVELS, NAME_LENGTH, Level


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` and then all other columns, with the total row count.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    sort_columns = [*order_by, *[name for name in df.columns if name not in order_by]]
    top_rows = df.orderBy(*[F.asc_nulls_last(name) for name in sort_columns]).limit(
        limit
    )
    sort_key_sql = ", ".join(
        f"isnull({quote_identifier(name)}), {quote_identifier(name)}"
        for name in sort_columns
    )
    collected = top_rows.agg(
        F.expr(f"sort_array(collect_list(struct({sort_key_sql})))").alias("first")
    )
    ranked = collected.select(F.posexplode("first").alias("index", "row")).selectExpr(
        "index + 1 AS position", "row.*"
    )
    return ranked.select(
        "position", *df.columns, df.agg(F.count("*")).scalar().alias("table_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of each integer or string column.

    For strings, the range is of lengths. Pre-aggregating by value collapses duplicates before the shuffle,
    whereas a separate distinct count per column would replicate every row once per column.
    """
    names = df.columns
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    int_cols = [name for name in names if name not in string_cols]

    def count_values(columns: list[str], measure: str) -> DataFrame:
        stack_args = ", ".join(
            f"{names.index(name)}, {quote_identifier(name)}" for name in columns
        )
        values = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (index, value)")
        return (
            values.groupBy("index", "value")
            .count()
            .selectExpr("index", f"bigint({measure}) AS measure", "count")
        )

    zero_counts = df.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS index", "0L AS count"
    )
    value_counts = [
        count_values(*spec)
        for spec in ((int_cols, "value"), (string_cols, "length(value)"))
        if spec[0]
    ]
    return (
        union_by_name([*value_counts, zero_counts])
        .groupBy(F.lit(names)[F.col("index")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE measure IS NULL)").alias("null_count"),
            F.count("measure").alias("distinct_count"),
            F.min("measure").alias("min_value"),
            F.max("measure").alias("max_value"),
        )
    )


def build_constraint_report(feed: DataFrame) -> DataFrame:
    """Count the candidate dimension rows, and their source feed rows, that violate each table constraint.

    Key conflicts do not fail a load, because it deduplicates candidates by key.
    """
    columns = dict.fromkeys(name for level in LEVELS for name in level.feed_columns)
    place_counts = materialize(feed.groupBy(*columns).count())
    return union_by_name(
        _count_rule_violations(place_counts, level) for level in LEVELS
    )


def _count_rule_violations(place_counts: DataFrame, level: Level) -> DataFrame:
    rules = {
        "key_null": f"{level.code} IS NULL",
        "name_null": f"{level.label} IS NULL",
        "name_too_long": f"length({level.label}) > {NAME_LENGTH}",
        "key_conflict": f"{level.code} IS NOT NULL",
    }
    candidates = place_counts.groupBy(*level.feed_columns).agg(
        F.sum("count").alias("count")
    )
    rule_results = candidates.select(
        level.code,
        "count",
        explode_variants(
            {"rule": rule, "applies": F.expr(sql)} for rule, sql in rules.items()
        ),
    )
    violations_per_key = (
        rule_results.filter("applies")
        .groupBy("rule", level.code)
        .agg(F.count("*").alias("violations"), F.sum("count").alias("feed_rows"))
        .filter("rule != 'key_conflict' OR violations > 1")
    )
    zero_counts = place_counts.sparkSession.range(0, 1, numPartitions=1).select(
        explode_variants(
            {"rule": rule, "violations": 0, "feed_rows": 0} for rule in rules
        )
    )
    return (
        union_by_name([violations_per_key, zero_counts])
        .groupBy(F.lit(level.table.name).alias("table_name"), "rule")
        .agg(
            F.sum("violations").alias("violations"),
            F.sum("feed_rows").alias("feed_rows"),
        )
        .withColumn("fails_load", F.expr("violations > 0 AND rule != 'key_conflict'"))
    )
