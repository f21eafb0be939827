"""Tests for shuffle volume and per-task row counts. The feeds are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from starmart.models import anomalies, growth
from starmart.operators import bloom, merge, totals
from starmart.plans import incremental, long_counts
from starmart.streaming import batches as stream_tables
from starmart.streaming import queries as streams
from starmart.streaming.queries import stream_sliding_week_totals
from starmart.streaming.runner import Stream, replay
from tests.support import (
    get_file_mtimes,
    make_dataframe,
    make_report,
    rows_of,
    settings,
    collect_shuffles,
    update,
)

DISTRICTS, DAYS = 60, 30


@pytest.fixture(autouse=True)
def too_large_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def march() -> list[dict]:
    """Return one report per district per day."""
    return [
        make_report(
            f"2024-03-{day:02}", code, code % 3, suspect_diisolasi=(code + 2) * day % 23
        )
        for day in range(1, DAYS + 1)
        for code in range(DISTRICTS)
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_upsert_avoids_shuffling_unchanged_rows(
    spark, march, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", broadcast_keys)
    null_key_rows = [make_report(None), make_report(kode_kab=None)]
    updates = [row | {"suspect": 7} for row in [*march[:50], make_report("2024-04-01")]]
    merged_df = merge.upsert_reports(
        make_dataframe(spark, march * 2 + null_key_rows), make_dataframe(spark, updates)
    )
    assert (
        sum(
            shuffle.rows
            for shuffle in collect_shuffles(merged_df)
            if "suspect" in shuffle.columns
        )
        < 200
    )
    assert rows_of(merged_df) == rows_of(
        make_dataframe(spark, march[50:] * 2 + null_key_rows + updates)
    )


@pytest.mark.parametrize("words", [20, bloom.BROADCAST_WORDS])
def test_broadcast_bloom_filter_has_no_false_negatives_when_saturated_or_key_types_differ(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "BROADCAST_WORDS", words)
    df = spark.range(2000).select(F.col("id").cast("int"))
    candidate_rows, unmatched_rows = map(
        rows_of, bloom.split_by_keys(df, spark.range(500), ["id"], 500)
    )
    assert sorted(candidate_rows + unmatched_rows) == rows_of(df) and min(
        unmatched_rows
    ) >= (500,)


def test_anomaly_scores_shuffle_deviations_once(spark, march):
    shuffles = collect_shuffles(anomalies.anomaly_scores(make_dataframe(spark, march)))
    deviation_shuffles = [
        shuffle
        for shuffle in shuffles
        if any(name.endswith(("_off", "_shared")) for name in shuffle.columns)
    ]
    assert [shuffle.rows for shuffle in deviation_shuffles] == [len(march)] and len(
        shuffles
    ) == 2


def test_anomaly_scores_are_unchanged_when_district_or_province_day_exceeds_task_size(
    spark, march
):
    null_province_rows = [
        make_report("2024-03-05", code, None, suspect_diisolasi=code**2)
        for code in (100, 900)
    ]
    feed_df = make_dataframe(spark, march + march[:1] * 500 + null_province_rows)
    baseline_scores, split_scores = (
        rows_of(
            anomalies.anomaly_scores(feed_df, rows_per_task=size),
            "district_id",
            "date",
            "row_count",
            "score",
        )
        for size in (10_000, 300)
    )
    assert [row[:3] for row in split_scores] == [
        row[:3] for row in baseline_scores
    ] and baseline_scores[0][2] == 501
    assert [row[3] for row in split_scores] == pytest.approx(
        [row[3] for row in baseline_scores], abs=1e-9
    )
    assert [row[3] for row in baseline_scores[-2:]] == [0, 0]


def test_long_counts_export_sorts_with_bounded_task_size(
    spark, march, warehouse, monkeypatch
):
    monkeypatch.setattr(long_counts, "PACKED_ROWS_PER_TASK", 100)
    long_counts.export_long_counts(make_dataframe(spark, march), warehouse)
    files = sorted(get_file_mtimes(warehouse.staging(long_counts.LONG_COUNTS)))
    row_numbers_by_file = [pq.read_table(file)["row_no"].to_pylist() for file in files]
    assert max(map(len, row_numbers_by_file)) <= 9 * 150
    assert [
        number for row_numbers in row_numbers_by_file for number in row_numbers
    ] == list(range(1, 9 * len(march) + 1))


def test_large_month_is_written_and_compared_with_bounded_task_size(
    spark, march, warehouse, monkeypatch
):
    monkeypatch.setattr(incremental, "PACKED_ROWS_PER_TASK", 100)
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 900)
    feed_df = make_dataframe(spark, march).withColumn("kode_prov", F.col("kode_kab"))
    incremental.store_daily_fact_by_month(feed_df, warehouse)
    late_updates_df = make_dataframe(
        spark,
        [update(1, "2025-01-20", "2024-03-01", 0, 0, suspect_diisolasi=50)],
        "feed_updates",
    )
    changes_df = incremental.refresh_affected_months(
        feed_df, late_updates_df, warehouse
    )
    assert (
        max(
            shuffle.rows / shuffle.partitions
            for shuffle in collect_shuffles(changes_df)
        )
        <= 900
    )
    assert rows_of(changes_df, "province_id", "case_id", "old_total", "new_total") == [
        (0, 7, 2, 50)
    ]
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in get_file_mtimes(warehouse.table(incremental.DAILY_BY_MONTH))
    ]
    assert sum(row_counts) == 9 * len(march) and max(row_counts) <= 9 * 150


def test_growth_rates_use_one_shuffle_with_bounded_task_size(spark, march, monkeypatch):
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 100)
    rates_df = growth.growth_rates(make_dataframe(spark, march))
    (shuffle,) = collect_shuffles(rates_df)
    assert len(shuffle.columns) == 3 and shuffle.rows / shuffle.partitions <= 100
    assert rows_of(rates_df, "district_id", "days") == [
        (code, DAYS) for code in range(DISTRICTS)
    ]


def test_daily_series_preaggregates_skewed_district_before_shuffle(
    spark, march, monkeypatch
):
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 500)
    daily_df = totals.daily_series(make_dataframe(spark, march + march[:1] * 3000))
    assert (
        sum(shuffle.rows for shuffle in collect_shuffles(daily_df)) < len(march) + 200
    )
    values = rows_of(daily_df, "district_id", "date", "value")
    assert len(values) == len(march) and values[0][2] == 2 * 3001


@pytest.fixture
def no_sorting_writer(monkeypatch):
    """Fail on DataFrameWriter.partitionBy, since a partitioned write first sorts all rows in each task."""
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("the writer would sort its rows"),
    )


@pytest.mark.parametrize(("count", "sizes"), [(600, [200, 200, 200]), (0, [0])])
def test_replay_delivers_each_row_exactly_once_without_sorting(
    spark, tmp_path, no_sorting_writer, count, sizes
):
    batches = []
    df = spark.range(count, numPartitions=2)
    replay(
        df,
        lambda stream_df: [
            Stream(
                stream_df,
                lambda batch_df, _: batches.append(rows_of(batch_df)),
                str(tmp_path),
            )
        ],
    )
    assert [len(batch) for batch in batches] == sizes
    assert sorted(row for batch in batches for row in batch) == rows_of(df)


def test_large_keyed_table_reads_latest_versions_with_bounded_task_size(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stream_tables, "ROWS_PER_TASK", 100, raising=False)
    table = stream_tables.KeyedTable(warehouse.live("totals"), ["id"])
    for batch_id, count in enumerate((2000, 1000)):
        table.upsert(spark.range(count).withColumn("total", F.lit(batch_id)), batch_id)
    (shuffle,) = collect_shuffles(table.read())
    assert shuffle.rows / shuffle.partitions <= 100
    assert rows_of(table.read()) == [
        (number, int(number < 1000)) for number in range(2000)
    ]
