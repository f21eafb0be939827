"""Tests for the case dimension and fact builder, using a feed small enough to verify by hand."""

from datetime import date

import pytest
from starmart.feed import CASES, FEED_COLUMNS, Case, discover_cases
from starmart.operators.facts import build_fact, build_facts
from starmart.plans import queries
from starmart.plans.facts import UNDATED, load_facts, load_legacy_yearly_province
from starmart.plans.handoff import load_csv_files
from starmart.star import (
    CASE_TABLE,
    FACTS,
    MONTH,
    MONTHLY_PROVINCE,
    PROVINCE,
    WEEK,
    YEAR,
    YEARLY_PROVINCE,
    Fact,
    Level,
)
from tests.support import make_csv_file, make_dataframe, make_report, rows_of


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        ("2020-08-05", 3204, 1800, 6, 2),
        ("2020-08-05", 3201, 0, 4, 1),
        ("2020-08-05", 3273, 15, 0, 3),
        ("2020-08-06", 3204, 692, 10, 0),
        ("2020-09-01", 3273, 0, 7, 5),
        ("2020-09-31", 3273, 99, 99, 99),
    ]
    count_columns = (
        "closecontact_dikarantina",
        "closecontact_discarded",
        "suspect_diisolasi",
    )
    return make_dataframe(
        spark,
        [
            make_report(
                day, code, 32, confirmation_a=8, **dict(zip(count_columns, counts))
            )
            for day, code, *counts in rows
        ],
    )


def test_case_discovery_ignores_headline_column_position():
    reordered_columns = FEED_COLUMNS[4:] + FEED_COLUMNS[:4]
    assert (
        CASES[0] == (1, "closecontact", "closecontact_dikarantina") and len(CASES) == 9
    )
    assert (
        discover_cases(reordered_columns)
        == CASES
        == discover_cases(FEED_COLUMNS, skip=3)
    )
    assert discover_cases(reordered_columns, skip=3) != CASES


def test_new_column_gets_next_case_id():
    assert discover_cases([*FEED_COLUMNS, "Suspect_a_b"])[-1] == Case(
        10, "Suspect", "Suspect_a_b"
    )


def test_unmatched_keywords_raise_error():
    with pytest.raises(ValueError, match="recovered"):
        discover_cases(FEED_COLUMNS, ["recovered"])


def test_loads_all_five_fact_tables(feed, warehouse):
    load_facts(feed, warehouse, FACTS)
    rows_by_fact = {fact.name: rows_of(warehouse.read(fact.table)) for fact in FACTS}
    assert {name: (len(rows), rows[0]) for name, rows in rows_by_fact.items()} == {
        "daily_province": (27, (1, 32, 1, date(2020, 8, 5), 1815)),
        "monthly_province": (18, (1, 32, 1, "2020-08", 2507)),
        "yearly_province": (9, (1, 32, 1, "2020", 2507)),
        "monthly_district": (36, (1, 3201, 1, "2020-08", 0)),
        "yearly_district": (27, (1, 3201, 1, "2020", 0)),
    }
    for rows in rows_by_fact.values():
        assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
        assert sum(row[-1] for row in rows) == 2545
    assert rows_of(warehouse.quarantine(UNDATED).read(), "tanggal", "reason") == [
        ("2020-09-31", "bad_date")
    ]


def test_weekly_and_yearly_facts_roll_up_from_daily_grain(spark):
    year_boundary_df = make_dataframe(
        spark,
        [
            make_report("2020-12-31", confirmation_a=1),
            make_report("2021-01-01", confirmation_a=2),
        ],
    )
    weekly_df, yearly_df = build_facts(
        year_boundary_df,
        PROVINCE,
        [WEEK, YEAR],
        [Case(1, "confirmation", "confirmation_a")],
    ).values()
    assert rows_of(weekly_df) == [(1, 1, 1, date(2020, 12, 28), 3)]
    assert rows_of(yearly_df) == [(1, 1, 1, "2020", 1), (2, 1, 1, "2021", 2)]


def test_build_fact_accepts_arbitrary_wide_table(spark):
    visits_df = spark.createDataFrame(
        [(7, "2024-01-31", 2, None), (7, "2024-01-01", 3, None)],
        "ward int, day string, `bed_in use` int, bed_free int",
    )
    fact_df = build_fact(
        visits_df,
        Fact(Level("ward", "ward", "ward_name"), MONTH),
        discover_cases(visits_df.columns, ["bed"]),
        "day",
    )
    assert fact_df.columns == ["id", "ward_id", "case_id", "month", "total"]
    assert rows_of(fact_df) == [(1, 7, 1, "2024-01", 5), (2, 7, 2, "2024-01", 0)]


def test_facts_use_case_ids_from_stored_dimension(spark, feed, warehouse):
    cases = [
        (40, "closecontact", "closecontact_discarded"),
        (20, "suspect", "suspect_diisolasi"),
        (30, "gone", "gone_since"),
    ]
    warehouse.load(CASE_TABLE, spark.createDataFrame(cases))
    files_df = make_dataframe(
        spark, [make_csv_file(1, feed.toPandas().to_csv(index=False))], "csv_files"
    )
    for _ in range(2):
        load_csv_files(files_df, warehouse, [MONTHLY_PROVINCE], dimensions=False)
    expected = [
        (1, 20, "2020-08", 6),
        (2, 20, "2020-09", 5),
        (3, 40, "2020-08", 20),
        (4, 40, "2020-09", 7),
    ]
    assert (
        rows_of(
            warehouse.read(MONTHLY_PROVINCE.table), "id", "case_id", "month", "total"
        )
        == expected
    )


def test_legacy_yearly_load_keeps_one_row_with_misaligned_columns(feed, warehouse):
    load_legacy_yearly_province(feed, warehouse)
    assert rows_of(warehouse.read(YEARLY_PROVINCE.table)) == [(32, 10, 1, "2020", 2507)]
