"""Tests that sketch and sample estimates stay within their stated error bounds."""

from pathlib import Path

import pytest
from starmart.feed import COUNT_COLUMNS
from starmart.quality import queries, sketches
from starmart.sources.datasets import read_dataset
from tests.support import get_file_mtimes, rows_of


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sketches_ignore_duplicates_even_beyond_capacity(spark):
    feed_df = spark.range(150_000).selectExpr(
        "id div 3 AS kode_kab",
        "IF(id < 90000, 0, id % 40) AS kode_prov",
        "string(DATE '2024-01-30' + int(id % 3)) AS tanggal",
    )
    duplicated_df = feed_df.union(feed_df.filter("kode_prov < 9")).repartition(11)
    baseline, with_duplicates = (
        rows_of(sketches.estimate_coverage(sketches.build_coverage_sketches(df)))
        for df in (feed_df, duplicated_df)
    )
    assert [row[3:] for row in baseline] == [row[3:] for row in with_duplicates]
    assert baseline[-1][2:] == pytest.approx((150_000, 50_000, 150_000), rel=0.03)
    assert rows_of(sketches.build_staged_key_filter(feed_df)) == rows_of(
        sketches.build_staged_key_filter(duplicated_df)
    )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    count_exprs = [f"{2**62} + id AS {name}" for name in COUNT_COLUMNS]
    feed_df = spark.range(300_000, numPartitions=12).selectExpr(
        "'2024-01-01' AS tanggal", *count_exprs
    )
    for row in sketches.estimate_count_quantiles(feed_df).collect():
        ranks = [(value - 2**62) / 300_000 for value in (row.p50, row.p90, row.p99)]
        assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


def test_finds_frequent_values_beyond_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS n"
    )
    (heavy_hitter,) = sketches.find_frequent_values(
        spark.range(500_000, numPartitions=20).selectExpr(value_expr), ["n"]
    ).collect()
    assert heavy_hitter.value == -1 and heavy_hitter.occurrences == pytest.approx(
        5000, abs=1000
    )


def test_key_filter_uses_under_four_bytes_per_row(spark, medium_dir, warehouse):
    feed_df = read_dataset(spark, medium_dir, "staged_counts")
    table = warehouse.staging("keys")
    table.replace(sketches.build_staged_key_filter(feed_df))
    assert (
        sum(Path(file).stat().st_size for file in get_file_mtimes(table))
        < 4 * feed_df.count()
    )
