"""Tests for the on-disk output of the staging and hand-off jobs. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from starmart.feed import FEED_COLUMNS
from starmart.plans import facts, handoff, repair, staging
from starmart.plans.long_counts import LONG_COUNTS, export_long_counts
from starmart.sinks.warehouse import Warehouse
from starmart.sources.csv_files import read_csv_files, scan_csv
from starmart.star import CASE_TABLE, DIMENSION_TABLES, DISTRICT, YEARLY_DISTRICT
from tests.support import (
    MANY_PARTITIONS,
    make_csv_file,
    get_file_mtimes,
    make_dataframe,
    make_report,
    rows_of,
    settings,
    update,
)

HEADER = "kode_prov,kode_kab,nama_prov,nama_kab,tanggal,suspect"


def test_export_overwrites_previous_snapshot_and_round_trips_values(spark, warehouse):
    names = [
        None,
        "",
        "NA",
        "null",
        "\\N",
        " a ",
        "\t",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '\\"',
        "\\",
        ",",
    ]
    names += ["\0", "#", "\ufeff", "x" * 70_000]
    rows = [make_report(name, nama_kab=name, closecontact=-(2**63)) for name in names]
    feed_df = make_dataframe(spark, rows + [dict.fromkeys(FEED_COLUMNS)] * 2)
    previous_files = get_file_mtimes(
        staging.export_snapshot(
            make_dataframe(spark, [make_report(kode_kab=999)]), warehouse
        )
    )
    export = staging.export_snapshot(
        feed_df.repartition(3), Warehouse(spark, warehouse.root)
    )
    assert rows_of(export.read()) == rows_of(feed_df)
    assert not any(Path(file).exists() for file in previous_files)
    assert {
        Path(file).read_text().partition("\n")[0] for file in get_file_mtimes(export)
    } == {",".join(FEED_COLUMNS)}


def test_existing_staging_dimensions_are_not_overwritten(spark, warehouse):
    tables = [warehouse.staging(spec.name) for spec in DIMENSION_TABLES]
    staging.create_staging_dimensions(make_dataframe(spark, [make_report()]), warehouse)
    mtimes_before = [get_file_mtimes(table) for table in tables]
    staging.create_staging_dimensions(
        make_dataframe(spark, [make_report(kode_kab=102, kode_prov=2)]), warehouse
    )
    assert [get_file_mtimes(table) for table in tables] == mtimes_before
    assert tables[0].read().schema == CASE_TABLE.schema and tables[0].read().isEmpty()


def test_append_delivery_matches_columns_by_position(spark, warehouse):
    feed_df = make_dataframe(spark, [make_report()])
    warehouse.staging().replace(feed_df)
    mtimes_before = get_file_mtimes(warehouse.staging())
    staging.append_delivery(feed_df.toDF(*[f"c{n}" for n in range(20)]), warehouse)
    with pytest.raises(ValueError, match="19 columns"):
        staging.append_delivery(feed_df.drop("tanggal"), warehouse)
    assert rows_of(warehouse.staging().read()) == rows_of(feed_df) * 2
    assert mtimes_before.items() <= get_file_mtimes(warehouse.staging()).items()


def test_merge_is_idempotent_and_ignores_stale_updates(spark, warehouse):
    warehouse.staging().replace(
        make_dataframe(
            spark,
            [
                make_report(suspect=1),
                make_report(suspect=2),
                make_report(None, suspect=3),
            ],
        )
    )
    newer = [
        update(5, "2025-01-21", suspect=None),
        update(6, "2025-01-21", "2024-03-02", suspect=6),
    ]
    older = [
        update(9, "2025-01-20", suspect=9),
        update(7, "2025-01-22", "2024-3-1"),
        update(8, "2025-01-22", kode_kab=None),
    ]
    for updates in (newer, newer, older):
        staging.merge_updates(make_dataframe(spark, updates, "feed_updates"), warehouse)
        assert rows_of(warehouse.staging().read(), "update_id", "suspect") == [
            (5, None),
            (6, 6),
            (None, 3),
        ]
    assert rows_of(warehouse.quarantine("updates").read(), "update_id", "reason") == [
        (7, "bad_date"),
        (8, "null_key"),
    ]


def test_typed_load_preserves_raw_values_in_quarantine(spark, warehouse):
    feed_df = make_dataframe(
        spark, [make_report(), make_report("17/03/2024"), make_report(suspect=2**31)]
    ).select(*staging.HEADLINE_SOURCE_COLUMNS)
    staging.load_with_quarantine(feed_df, staging.HEADLINE_TABLE, warehouse)
    assert (
        warehouse.read(staging.HEADLINE_TABLE).schema == staging.HEADLINE_TABLE.schema
    )
    rejected_rows = rows_of(
        warehouse.quarantine(staging.HEADLINE_TABLE.name).read(),
        "date",
        "suspect",
        "reason",
    )
    assert rejected_rows == [
        ("17/03/2024", 0, "bad_date"),
        ("2024-03-01", 2**31, "out_of_range"),
    ]


def test_export_spreads_duplicate_rows_across_tasks(spark, warehouse):
    all_null_df = make_dataframe(
        spark, [dict.fromkeys(FEED_COLUMNS)] * 2000
    ).repartition(8)
    with settings(spark, MANY_PARTITIONS):
        export_long_counts(all_null_df, warehouse, rows_per_task=100)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in get_file_mtimes(warehouse.staging(LONG_COUNTS))
    ]
    assert sum(row_counts) == 18_000 and max(row_counts) <= 2000


def test_rejected_lines_are_quarantined_with_file_id_and_line_number(spark, warehouse):
    files_df = make_dataframe(
        spark,
        [
            make_csv_file(
                4, HEADER, "1,2", "", '1,"2,a,b,c,3', "1,2,a,b,c,1O", "1,2,a,b,c,3"
            )
        ],
        "csv_files",
    )
    assert rows_of(handoff.scan_files(files_df, warehouse), "line_no", "suspect") == [
        (6, 3)
    ]
    assert rows_of(warehouse.quarantine(handoff.REJECTED_LINES).read()) == [
        (4, 2, "1,2", "field_count"),
        (4, 4, '1,"2,a,b,c,3', "broken_quoting"),
        (4, 5, "1,2,a,b,c,1O", "bad_number"),
    ]


def test_strict_load_writes_typed_records_from_valid_files_only(spark, warehouse):
    valid_line = "1,2,a,b,2024-03-01,3"
    handoff.load_files_strict(
        make_dataframe(
            spark,
            [
                make_csv_file(1, HEADER, valid_line),
                make_csv_file(2, HEADER, valid_line, "1"),
            ],
            "csv_files",
        ),
        warehouse,
    )
    assert rows_of(
        warehouse.staging(handoff.CHECKED_RECORDS).read(), "file_id", "tanggal"
    ) == [(1, date(2024, 3, 1))]


def test_publish_dimensions_is_idempotent_except_for_staging_case_log(spark, warehouse):
    for _ in range(2):
        handoff.publish_dimensions(
            make_dataframe(
                spark, [make_report(), make_report(kode_kab=102, nama_kab=None)]
            ),
            warehouse,
        )
    assert [warehouse.read(spec).count() for spec in DIMENSION_TABLES] == [9, 1, 1]
    assert [
        warehouse.export(spec.name, spec.schema).read().count()
        for spec in DIMENSION_TABLES
    ] == [9, 1, 1]
    assert warehouse.staging(CASE_TABLE.name).read().count() == 18
    assert rows_of(warehouse.quarantine(DISTRICT.table.name).read()) == [
        (102, 1, None, "null_name")
    ]


def test_csv_files_can_be_read_whole_or_scanned_as_records(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes(b"code,name\r\n007,y\r\n")
    (tmp_path / "a.csv").write_bytes('code,name\n1,"é, ""x"""\n'.encode())
    first, second = rows_of(
        read_csv_files(spark, str(tmp_path)), "file_name", "file_id", "csv_text"
    )
    assert first[1] != second[1] and second[2] == "code,name\r\n007,y\r\n"
    assert rows_of(scan_csv(spark, str(tmp_path))) == [(1, 'é, "x"'), (7, "y")]


def test_appending_repaired_rows_updates_fact_totals(spark, warehouse):
    def load_fact_totals() -> list[tuple]:
        facts.load_facts(warehouse.staging().read(), warehouse, [YEARLY_DISTRICT])
        return rows_of(
            warehouse.read(YEARLY_DISTRICT.table).filter("case_id = 7"), "total"
        )

    warehouse.staging().replace(
        make_dataframe(
            spark,
            [
                make_report(suspect_diisolasi=3),
                make_report("7/3/2024", suspect_diisolasi=4),
            ],
        )
    )
    assert load_fact_totals() == [(3,)]
    repaired_df = repair.stage_repaired_rows(
        warehouse.quarantine(facts.UNDATED).read(), warehouse
    )
    staging.append_delivery(repaired_df, warehouse)
    assert load_fact_totals() == [(7,)]
    assert rows_of(warehouse.staging(repair.REPAIRED_DATE_FORMATS).read()) == [
        ("7/3/2024", "2024-03-07", 1)
    ]


def test_repair_codes_stages_repaired_rows_and_quarantines_originals(spark, warehouse):
    repair.repair_codes(
        make_dataframe(spark, [make_report(), make_report(kode_prov=None)]), warehouse
    )
    assert rows_of(warehouse.staging(repair.WITH_CODES).read()) == rows_of(
        make_dataframe(spark, [make_report()] * 2)
    )
    assert rows_of(
        warehouse.quarantine(repair.MISSING_CODES).read(), "kode_prov", "outcome"
    ) == [(None, "repaired")]


def test_load_quarantines_each_invalid_line_once_without_staging_parsed_lines(
    spark, warehouse
):
    lines = [
        "1,2,a,b,2024-03-01,3",
        "1,3,a,c,soon,3",
        "1,3,a,c,soon,3",
        "1,4,a,d,2024-03-01,x",
    ]
    handoff.load_csv_files(
        make_dataframe(spark, [make_csv_file(1, HEADER, *lines)], "csv_files"),
        warehouse,
    )
    assert rows_of(
        warehouse.quarantine(facts.UNDATED).read(), "line_no", "suspect"
    ) == [(3, 3), (4, 3)]
    assert rows_of(warehouse.quarantine(handoff.REJECTED_LINES).read()) == [
        (1, 5, lines[3], "bad_number")
    ]
    assert rows_of(warehouse.read(DISTRICT.table), "district_id") == [(2,), (3,)]
    assert (
        warehouse.quarantine(DISTRICT.table.name).read().isEmpty()
        and not warehouse.staging("parsed_lines").exists()
    )


def test_large_file_is_split_across_tasks_with_line_numbers_preserved(spark, tmp_path):
    lines = [f"{HEADER}_diisolasi", *["1,2,é,b,2024-03-01,1"] * 3000]
    lines[1], lines[700], lines[1500], lines[3000] = "1,2", "", lines[0], '"'
    (tmp_path / "feed.csv").write_bytes("\r\n".join(lines).encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        warehouse = handoff.refresh_from_file(
            spark, str(tmp_path / "feed.csv"), str(tmp_path / "warehouse")
        )
    assert len(get_file_mtimes(warehouse.staging("parsed_lines"))) > 10
    rejected_rows = rows_of(
        warehouse.quarantine(handoff.REJECTED_LINES).read(), "line_no", "line", "reason"
    )
    assert rejected_rows == [
        (2, "1,2", "field_count"),
        (1501, lines[0], "bad_number"),
        (3001, '"', "broken_quoting"),
    ]
    assert rows_of(
        warehouse.read(YEARLY_DISTRICT.table).filter("case_id = 7"), "total"
    ) == [(2996,)]
