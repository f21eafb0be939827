"""Tests for streaming jobs with late data, failures and long-running queries."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starmart.sinks.folders import Folder
from starmart.sinks.warehouse import Warehouse
from starmart.sources.datasets import SCHEMAS
from starmart.streaming import dimensions, facts, health, ingest, recovery, sessions
from starmart.streaming.batches import BatchLog, KeyedTable
from starmart.streaming.runner import (
    Stream,
    run_available_now,
    run_at_interval,
    read_inbox,
)
from tests.support import (
    get_file_mtimes,
    make_dataframe,
    write_input_file,
    make_report,
    make_response,
    rows_of,
    update,
)

# Query name -> (input table, job, result reader, whether the job starts from the stored districts).
STREAMS = {
    "stream_api_ingest": (
        "api_responses",
        ingest.ingest_responses,
        ingest.raw_records,
        False,
    ),
    "stream_dedupe_updates": (
        "feed_updates",
        ingest.log_updates,
        ingest.update_log,
        False,
    ),
    "stream_daily_province_fact": (
        "staged_counts",
        facts.keep_daily_totals,
        facts.daily_totals,
        False,
    ),
    "stream_revised_monthly_fact": (
        "feed_updates",
        facts.keep_revised_totals,
        facts.revised_totals,
        False,
    ),
    "stream_sliding_week_totals": (
        "staged_counts",
        facts.keep_week_totals,
        facts.week_totals,
        False,
    ),
    "stream_district_dimension": (
        "feed_updates",
        dimensions.keep_districts,
        dimensions.current_districts,
        True,
    ),
    "stream_feed_health": (
        "feed_updates",
        health.keep_feed_health,
        health.feed_health,
        True,
    ),
    "stream_upload_sessions": (
        "feed_updates",
        sessions.keep_upload_sessions,
        sessions.upload_sessions,
        False,
    ),
    "stream_fetch_recovery": (
        "api_responses",
        recovery.keep_fetch_recoveries,
        recovery.fetch_recoveries,
        False,
    ),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to the inbox and builds the job's streams as if after a restart."""

    def write_and_build_streams(table, job, rows, *lookups) -> list[Stream]:
        stream_df = read_inbox(
            spark, write_input_file(tmp_path / "inbox", table, rows), SCHEMAS[table]
        )
        return job(stream_df, Warehouse(spark, warehouse.root), *lookups)

    return write_and_build_streams


def fail_before_commit(stream: Stream) -> Stream:
    """Wrap a stream so that it fails after writing a batch but before Spark commits it."""

    def write_then_fail(batch_df, batch_id):
        stream.store_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    return Stream(stream.rows, write_then_fail, stream.progress_folder)


def test_totals_update_after_each_batch_and_bad_dates_are_quarantined(
    warehouse, deliver
):
    for expected in (3, 6):
        run_available_now(
            deliver(
                "staged_counts",
                facts.keep_daily_totals,
                [make_report(suspect_diisolasi=3), make_report("2024-3-1")],
            )
        )
        assert rows_of(
            facts.daily_totals(warehouse).filter("case_id = 7"), "total"
        ) == [(expected,)]
    assert (
        rows_of(BatchLog(warehouse.quarantine(facts.LIVE_DAILY)).read(), "tanggal")
        == [("2024-3-1",)] * 2
    )


def test_revision_replaces_previous_report_unless_stale(warehouse, deliver):
    for update_id, received_at, count, expected in [
        (1, "2025-01-21", 10, 10),
        (2, "2025-01-22", 4, 4),
        (3, "2025-01-20", 99, 4),
    ]:
        run_available_now(
            deliver(
                "feed_updates",
                facts.keep_revised_totals,
                [update(update_id, received_at, suspect_diisolasi=count)],
            )
        )
        assert rows_of(
            facts.revised_totals(warehouse).filter("case_id = 7"),
            "total",
            "days_reported",
        ) == [(expected, 1)]


def test_late_update_merges_two_sessions(warehouse, deliver):
    initial_updates = [update(1, "2025-01-20 10:00"), update(2, "2025-01-20 11:00")]
    run_available_now(
        deliver("feed_updates", sessions.keep_upload_sessions, initial_updates)
    )
    assert sessions.upload_sessions(warehouse).count() == 2
    late_updates = [update(3, "2025-01-20 10:30"), update(4, "2025-01-20 10:00")]
    run_available_now(
        deliver("feed_updates", sessions.keep_upload_sessions, late_updates)
    )
    merged_session = (1, datetime(2025, 1, 20, 10), datetime(2025, 1, 20, 11), 4)
    assert rows_of(sessions.upload_sessions(warehouse)) == [merged_session]


def test_recovery_uses_earliest_success_even_if_it_arrives_late(warehouse, deliver):
    for response_id, status, time, expected in [
        (1, 500, "10:05", None),
        (2, 200, "10:15", 2),
        (3, 200, "10:05", 3),
    ]:
        response = make_response(
            response_id,
            None,
            status,
            "https://counts.example.invalid/a",
            f"2024-03-04 {time}",
        )
        run_available_now(
            deliver("api_responses", recovery.keep_fetch_recoveries, [response])
        )
        assert rows_of(
            recovery.fetch_recoveries(warehouse), "response_id", "recovery_id"
        ) == [(1, expected)]


def test_unusable_responses_do_not_stop_ingestion(warehouse, deliver):
    run_available_now(
        deliver("api_responses", ingest.ingest_responses, [make_response(1, "")])
    )
    assert rows_of(
        BatchLog(warehouse.quarantine(ingest.RAW_RECORDS)).read(), "reason"
    ) == [("bad_json",)]


def test_invalid_districts_are_quarantined(spark, warehouse, deliver):
    districts_df = make_dataframe(spark, [], "stored_districts")
    run_available_now(
        deliver(
            "feed_updates",
            dimensions.keep_districts,
            [update(1, "2025-01-20", nama_kab=None)],
            districts_df,
        )
    )
    assert rows_of(
        BatchLog(warehouse.quarantine(dimensions.LIVE_DISTRICTS)).read(), "reason"
    ) == [("null_name",)]


def test_backlog_is_processed_in_multiple_batches(spark, warehouse, tmp_path):
    for update_id in (1, 2, 1):
        inbox = write_input_file(
            tmp_path / "inbox", "feed_updates", [update(update_id, "2025-01-20")]
        )
    run_available_now(
        ingest.log_updates(
            read_inbox(spark, inbox, SCHEMAS["feed_updates"], batch_bytes=1), warehouse
        )
    )
    assert rows_of(ingest.update_log(warehouse), "update_id") == [(1,), (2,)]
    assert len(BatchLog(warehouse.live(ingest.UPDATE_LOG)).folders()) == 3


def test_stream_failure_stops_concurrent_streams(spark, deliver):
    totals_stream, quarantine_stream = deliver(
        "staged_counts", facts.keep_daily_totals, [make_report()]
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_at_interval(
            [quarantine_stream, fail_before_commit(totals_stream)], every="1 second"
        )
    assert spark.streams.active == []


def test_compaction_preserves_table_contents(spark, warehouse):
    keyed_table, expected = (
        KeyedTable(warehouse.live("numbers"), ["k"], merge_after=2),
        {},
    )
    for batch_id in range(7):
        changes = [
            (batch_id % 3, batch_id, False),
            ((batch_id + 1) % 3, batch_id, batch_id % 2 == 0),
            (10 + batch_id, 0, False),
        ]
        for _ in range(2):
            keyed_table.upsert(
                spark.createDataFrame(changes, "k int, v int, gone boolean"),
                batch_id,
                deleted="gone",
            )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert dict(rows_of(keyed_table.read())) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert (
            len(keyed_table.table.folders()) <= 2
            and len(keyed_table.table.expired_folders()) <= 3
        )


def test_small_upserts_do_not_rewrite_base_files(spark, warehouse):
    keyed_table = KeyedTable(warehouse.live("numbers"), ["id"], merge_after=1)
    for batch_id, row_count in enumerate([100, 1]):
        keyed_table.upsert(spark.range(row_count), batch_id)
    base_mtimes = get_file_mtimes(keyed_table.settled)
    for batch_id in (2, 3):
        keyed_table.upsert(
            spark.range(batch_id).selectExpr("id", "true AS gone"),
            batch_id,
            deleted="gone",
        )
    assert (
        base_mtimes
        and get_file_mtimes(keyed_table.settled) == base_mtimes
        and keyed_table.read().count() == 97
    )


def test_directory_listings_stay_bounded_as_batch_log_grows(
    spark, warehouse, monkeypatch
):
    log = BatchLog(warehouse.live("numbers"), volume_batches=4)
    listings = []
    original_names = Folder.names
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "names",
            lambda *args: listings.append(original_names(*args)) or listings[-1],
        )
        for batch_id in [*range(30), 29]:
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert max(map(len, listings)) <= 4 and rows_of(log.read()) == [
        (number,) for number in range(30)
    ]


def test_late_fetch_reads_only_affected_date_partitions(spark, warehouse, deliver):
    daily_failures = [
        make_response(day, None, 500, "a", f"2024-03-{day:02} 23:55")
        for day in range(1, 31)
    ]
    run_available_now(
        deliver("api_responses", recovery.keep_fetch_recoveries, daily_failures)
    )
    late_responses = [
        make_response(31, None, 200, "a", "2024-03-03 00:05"),
        make_response(32, None, 500, "a", "2024-03-31 12:00"),
    ]
    run_available_now(
        deliver("api_responses", recovery.keep_fetch_recoveries, late_responses)
    )
    assert rows_of(
        recovery.fetch_recoveries(warehouse).dropna(), "response_id", "recovery_id"
    ) == [(2, 31)]
    log = warehouse.stream_folder(recovery.FETCH_LOG)
    pruned_df = recovery.filter_log_near_batch(
        make_dataframe(spark, late_responses, "api_responses").drop("body"),
        log,
        timedelta(minutes=20),
    )
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 3
