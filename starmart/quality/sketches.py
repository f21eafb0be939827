"""Approximate statistics from bounded-size sketches, for feeds too large to profile exactly on every load."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASES, COUNT_COLUMNS, REPORT_KEY
from starmart.operators.attendance import explode_day_bitmap, build_monthly_bitmaps
from starmart.operators.bloom import build_filter, probe_filter
from starmart.operators.totals import filter_dated_rows, label_period
from starmart.star import LEVELS, MONTH, YEAR

# A theta sketch keeps the 2^14 smallest hashes (at most 128 KB). It is exact up to that cardinality and has a
# standard error of 0.8% above it. Unlike HyperLogLog, its estimate does not depend on merge order.
THETA_LG_NOM_ENTRIES = 14

# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
KLL_K = 4096

# Merging the sketches from all scan tasks would overload a single task, so pre-merge them in this many buckets.
MERGE_BUCKETS = 512


def build_coverage_sketches(feed: DataFrame) -> DataFrame:
    """Build theta sketches of distinct districts and district-days per province and month, with row counts."""
    district_days = explode_day_bitmap(build_monthly_bitmaps(feed, LEVELS))
    sketches = district_days.groupBy(
        "province_id", F.col("first_day").alias("date")
    ).agg(
        F.expr("sum(row_count) FILTER (WHERE turn = 0)").alias("row_count"),
        F.theta_sketch_agg(
            F.expr("IF(turn = 0, district_id, NULL)"), THETA_LG_NOM_ENTRIES
        ).alias("districts"),
        F.theta_sketch_agg(
            F.xxhash64("district_id", "date"), THETA_LG_NOM_ENTRIES
        ).alias("district_days"),
    )
    return label_period(sketches, MONTH)


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_coverage_sketches` output to years, all time and all provinces (null ``province_id``)."""
    periods = F.array("month", F.substring("month", 1, YEAR.label_length), F.lit("all"))
    by_period = sketches.withColumn("period", F.explode(periods))
    return by_period.groupingSets(
        [["province_id", "period"], ["period"]], "province_id", "period"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(
            F.theta_union_agg("districts", THETA_LG_NOM_ENTRIES)
        ).alias("districts"),
        F.theta_sketch_estimate(
            F.theta_union_agg("district_days", THETA_LG_NOM_ENTRIES)
        ).alias("district_days"),
    )


def estimate_count_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of reported counts per case and month, with the exact value count and range.

    The sketches store 64-bit integers, so every percentile is an actual reported value.
    """
    aggregates_sql = ", ".join(
        f"struct({case_id} AS case_id, count({name}) AS value_count, min({name}) AS min_value,"
        f" max({name}) AS max_value, kll_sketch_agg_bigint({name}, {KLL_K}) AS sketch)"
        for case_id, _, name in CASES
    )
    merged = (
        filter_dated_rows(feed)
        .withColumn("merger", _merge_bucket())
        .groupBy(MONTH.start(F.col("date")).alias("date"), "merger")
        .agg(F.expr(f"array({aggregates_sql})").alias("cases"))
        .select("date", F.inline("cases"))
        .filter("value_count > 0")
        .groupBy("case_id", "date")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.kll_merge_agg_bigint("sketch", KLL_K).alias("sketch"),
        )
    )
    quantiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}"
        for p in percentiles
    ]
    metrics = ["value_count", "min_value", *quantiles, "max_value"]
    return label_period(merged, MONTH).selectExpr("case_id", "month", *metrics)


def find_frequent_values(
    feed: DataFrame, columns: Sequence[str] = COUNT_COLUMNS, support: float = 0.01
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``support``, and none below half of that.

    Each column's frequent-items sketch is accurate to within a fifth of ``support``, so a threshold of
    ``0.75 * support`` satisfies both guarantees in a single pass.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)
    aggregates_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS value_count,"
        f" approx_top_k_accumulate({name}, {max_tracked}) FILTER (WHERE {name} IS NOT NULL) AS sketch)"
        for name in columns
    )
    per_column = (
        feed.withColumn("merger", _merge_bucket())
        .groupBy("merger")
        .agg(F.expr(f"array({aggregates_sql})").alias("columns"))
        .select(F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
            ).alias("top"),
        )
    )
    candidates = per_column.select("*", F.inline("top").alias("value", "occurrences"))
    frequent = candidates.filter(
        F.col("occurrences") >= 0.75 * support * F.col("value_count")
    )
    return frequent.select("column_name", "value", "value_count", "occurrences")


def build_staged_key_filter(feed: DataFrame) -> DataFrame:
    """Build a Bloom filter of the staged (district, date string) keys, sized by their approximate distinct count."""
    keyed_rows = feed.dropna(subset=REPORT_KEY)
    distinct_key_count = keyed_rows.agg(
        F.approx_count_distinct(F.xxhash64(*REPORT_KEY))
    ).first()[0]
    return build_filter(keyed_rows, REPORT_KEY, capacity=distinct_key_count)


def screen_updates(updates: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Compute ``maybe_staged`` for each update with a non-null key. If false, it can be appended without a merge."""
    update_keys = updates.select("update_id", *REPORT_KEY).dropna().distinct()
    return probe_filter(update_keys, REPORT_KEY, key_filter, "maybe_staged")


def _merge_bucket() -> Column:
    return F.spark_partition_id() % MERGE_BUCKETS
