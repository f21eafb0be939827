"""Tests that incremental loads are idempotent and rewrite as little data as possible."""

from datetime import date

import pytest

from starmart.operators.facts import fact_totals
from starmart.plans import incremental
from starmart.star import DAILY_PROVINCE, MONTHLY_DISTRICT
from tests.support import get_file_mtimes, make_dataframe, make_report, rows_of, update


@pytest.fixture
def feed(spark, warehouse):
    """Return a two-month feed for one district, with March already partially loaded into the warehouse."""
    warehouse.load(
        MONTHLY_DISTRICT.table,
        spark.createDataFrame([(3, 101, 1, "2024-03", 70), (50, 999, 1, "2023-01", 8)]),
    )
    return make_dataframe(
        spark, [make_report(closecontact_dikarantina=4), make_report("2024-04-01")]
    )


def test_missing_totals_are_appended_once(feed, warehouse):
    table = warehouse.table(MONTHLY_DISTRICT.name)
    mtimes_before = get_file_mtimes(table)
    for _ in range(2):
        incremental.add_missing_totals(feed, warehouse)
        rows = rows_of(table.read())
        assert rows[:3] == [
            (3, 101, 1, "2024-03", 70),
            (50, 999, 1, "2023-01", 8),
            (51, 101, 1, "2024-04", 0),
        ]
        assert [row[0] for row in rows[2:]] == list(range(51, 68))
    assert mtimes_before.items() <= get_file_mtimes(table).items()


def test_merge_totals_is_idempotent(feed, warehouse):
    first_merge_df = incremental.merge_totals(feed, warehouse)
    assert rows_of(first_merge_df)[:2] == [
        (3, 101, 1, "2024-03", 4, "updated"),
        (50, 999, 1, "2023-01", 8, "kept"),
    ]
    second_merge_df = incremental.merge_totals(feed, warehouse)
    assert {row.action for row in second_merge_df.collect()} == {"kept", "unchanged"}
    assert rows_of(warehouse.read(MONTHLY_DISTRICT.table)) == rows_of(
        first_merge_df.drop("action")
    )


def test_only_affected_month_partitions_are_rewritten(spark, warehouse):
    january = make_report("2024-01-10", suspect_diisolasi=1)
    march = make_report("2024-03-10", suspect_diisolasi=3)
    snapshot_df = make_dataframe(
        spark, [january, january, make_report("2024-02-10"), march]
    )
    updates = [
        update(1, "2025-01-20", "2024-01-10", suspect_diisolasi=5),
        update(2, "2025-01-20", "2024-03-10", 101, None),
    ]
    updates_df = make_dataframe(spark, updates, "feed_updates")
    table = warehouse.table(incremental.DAILY_BY_MONTH)
    incremental.store_daily_fact_by_month(snapshot_df, warehouse)
    mtimes_before = get_file_mtimes(table)

    changes_df = incremental.refresh_affected_months(snapshot_df, updates_df, warehouse)
    assert rows_of(changes_df.filter("case_id = 7")) == [
        (1, 7, date(2024, 1, 10), 2, 5),
        (1, 7, date(2024, 3, 10), 3, None),
    ]
    unchanged_files = mtimes_before.items() & get_file_mtimes(table).items()
    assert unchanged_files and all("2024-02" in file for file, _ in unchanged_files)
    rebuilt_df = fact_totals(
        make_dataframe(spark, [*updates, make_report("2024-02-10")]), DAILY_PROVINCE
    )
    assert rows_of(table.read()) == rows_of(rebuilt_df)
    assert incremental.refresh_affected_months(
        snapshot_df, updates_df, warehouse
    ).isEmpty()
