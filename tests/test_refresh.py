"""Tests for full warehouse reset, refresh and resume. The malformed response bodies are synthetic."""

import pytest
from starmart.plans import discovery, queries
from starmart.plans.facts import UNDATED
from starmart.sinks.warehouse import SNAPSHOT_TABLE, Warehouse
from starmart.star import CASE_TABLE, MONTHLY_DISTRICT
from tests.support import (
    get_file_mtimes,
    make_response_body,
    make_dataframe,
    make_report,
    make_response,
    rows_of,
)

REPORTS = [
    make_report(suspect_diisolasi=3),
    make_report("2025-01-01", 102),
    make_report("soon", 103),
    make_report(kode_kab=None),
]


def read_all_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: rows_of(warehouse.table(name).read()) for name in warehouse.table_names()
    }


def files(warehouse: Warehouse, table_names: list[str]) -> dict[str, dict]:
    return {name: get_file_mtimes(warehouse.table(name)) for name in table_names}


def test_discovered_cases_with_unusual_names_are_staged_and_exported(spark, warehouse):
    long_name = "suspect_" + "x" * 250
    counts = {
        "SUSPECT_DIISOLASI": 1,
        "probable_`a.b` c": "2",
        "suspect_diisolasi": 3,
        long_name: 4,
    }
    body = make_response_body({"kode_kab": 101, "tanggal": "2024-03-01", **counts})
    discovery.refresh_with_discovered_cases(
        make_dataframe(spark, [make_response(1, body)], "api_responses"), warehouse
    )
    staged_df = warehouse.staging().read()
    assert staged_df.columns[20:] == [
        "SUSPECT_DIISOLASI~2",
        "probable_`a.b` c",
        long_name,
    ]
    assert rows_of(
        warehouse.export(SNAPSHOT_TABLE, staged_df.schema).read()
    ) == rows_of(staged_df)
    assert rows_of(warehouse.read(MONTHLY_DISTRICT.table), "case_id", "total") == [
        (1, 3),
        (2, 1),
        (3, 2),
        (4, 4),
    ]
    assert rows_of(warehouse.read(CASE_TABLE).filter("id = 2")) == [
        (2, "SUSPECT", "SUSPECT_DIISOLASI")
    ]
    assert rows_of(warehouse.quarantine(CASE_TABLE.name).read(), "id", "reason") == [
        (4, "name_too_long")
    ]

    before = read_all_tables(warehouse)
    with pytest.raises(ValueError, match="no case column"):
        discovery.refresh_with_discovered_cases(
            make_dataframe(
                spark, [make_response(2, make_response_body({}))], "api_responses"
            ),
            warehouse,
        )
    assert (
        read_all_tables(warehouse) == before
        and warehouse.staging().read().columns == staged_df.columns
    )
