"""Tests for row numbering, per-key selection, constraints, connected components and the Bloom filter."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.bloom import build_filter, probe_filter
from starmart.operators.components import connected_components
from starmart.operators.constraints import (
    bind_by_position,
    validate_for_table,
    undated_rows,
)
from starmart.operators.keyed import (
    first_per_key,
    latest_per_key,
    top_per_key,
    exclude_keys,
)
from starmart.operators.numbering import number_rows
from starmart.star import PROVINCE
from tests.support import (
    MANY_PARTITIONS,
    make_dataframe,
    make_report,
    rows_of,
    settings,
)


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "nullif(hash(id) % 300, 0) AS a", "string(id % 11) AS b"
    )
    with settings(spark, MANY_PARTITIONS):
        numbered_rows = rows_of(number_rows(df, ["a", "b"], start=-3))
    assert numbered_rows == [
        (number, *row) for number, row in enumerate(rows_of(df), -3)
    ]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    with settings(spark, MANY_PARTITIONS):
        numbered_df = number_rows(
            spark.range(2000).selectExpr(
                "java_method('java.util.UUID', 'randomUUID') AS a"
            ),
            ["a"],
        )
    before = rows_of(numbered_df)
    # Unregister all shuffle output to simulate losing every executor. Recomputing would produce different rows.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_of(numbered_df) == before


def test_numbering_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        F.lit("same").alias("a")
    )
    with settings(spark, MANY_PARTITIONS):
        numbered_df = number_rows(duplicates_df, ["a"])
    assert [row.id for row in numbered_df.collect()] == list(range(1, 16_001))
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 3000
    )


def test_per_key_selection_returns_whole_rows_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "z"), (1, 6, None), (2, None, "b")],
        "k int, rank int, v string",
    )
    assert rows_of(first_per_key(df, ["k"])) == [(1, 5, "z"), (2, None, "b")]
    assert rows_of(latest_per_key(df, ["k"], ["rank"])) == [
        (1, 6, None),
        (2, None, "b"),
    ]
    assert rows_of(
        top_per_key(df, ["k"], [F.desc("rank")], 2, "n"), "k", "n", "rank"
    ) == [
        (1, 1, 6),
        (1, 2, 5),
        (2, 1, None),
    ]


def test_exclude_keys_never_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "v string, k int")
    assert rows_of(exclude_keys(df, df.filter("v != 'b'"), ["k"])) == [
        ("b", 2),
        ("c", None),
    ]


def test_rejected_rows_preserve_raw_values(spark):
    df = spark.createDataFrame(
        [("1", "é" * 255), (None, None), ("2", None), ("3", "x" * 256), ("1e30", "")],
        "a string, b string",
    )
    valid_df, rejected_df = validate_for_table(df, PROVINCE.table)
    assert rows_of(valid_df) == [(1, "é" * 255)]
    reasons = [
        ("1e30", "out_of_range"),
        ("2", "null_name"),
        ("3", "name_too_long"),
        (None, "null_key"),
    ]
    assert rows_of(rejected_df, "province_id", "reason") == reasons


def test_bind_by_position_requires_matching_column_count(spark):
    with pytest.raises(ValueError, match="cannot bind 1 columns"):
        bind_by_position(spark.range(1), ["a", "b"])


def test_distinguishes_missing_from_malformed_dates(spark):
    feed_df = make_dataframe(
        spark, [make_report(), make_report("2024-02-30"), make_report(None)]
    )
    assert rows_of(undated_rows(feed_df), "tanggal", "reason") == [
        ("2024-02-30", "bad_date"),
        (None, "missing_date"),
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    cycle = nodes[890:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    with settings(
        spark, MANY_PARTITIONS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ):
        actual = rows_of(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), block_edges=8
            )
        )
    assert actual == sorted(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


def test_connected_components_with_edges_duplicated_across_partitions(spark):
    edges_df = spark.range(8, numPartitions=8).selectExpr(
        "stack(4, 2L, 1L, 2L, 3L, 7L, 9L, 5L, NULL) AS (a, b)"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows_of(connected_components(edges_df)) == [(2, 1), (3, 1), (9, 7)]
    assert rows_of(connected_components(edges_df.filter("a = 7"))) == [(9, 7)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_filter(spark.range(100_000), ["id"], capacity=100_000)
    probed_df = probe_filter(spark.range(200_000), ["id"], bloom, "maybe")
    (_, false_positives), (_, true_positives) = rows_of(
        probed_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe"))
    )
    assert true_positives == 100_000
    assert false_positives < 1000
