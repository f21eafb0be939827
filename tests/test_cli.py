"""End-to-end tests of the warehouse lifecycle through the CLI. API responses are mocked."""

from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from starmart import cli
from starmart.feed import FEED_SCHEMA
from starmart.plans.ingest import IncompleteDelivery
from starmart.sinks.warehouse import SNAPSHOT_TABLE
from starmart.sources.database import SETTING_PREFIX, embedded_database
from starmart.sources.http import web_transport
from starmart.star import DAILY_PROVINCE, DISTRICT, STAR_TABLES, YEARLY_DISTRICT
from starmart.streaming.health import feed_health
from tests.support import (
    make_response_body,
    make_dataframe,
    write_input_file,
    make_report,
    make_response,
    rows_of,
    settings,
    update,
)


def read_suspect_totals(warehouse) -> list[tuple]:
    return rows_of(
        warehouse.read(YEARLY_DISTRICT.table).filter("case_id = 7"),
        "district_id",
        "total",
    )


def test_refresh_merge_rebuild_publish_and_stream(spark, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    responses_dir = write_input_file(
        tmp_path / "responses",
        "api_responses",
        [make_response(1, make_response_body(make_report(suspect_diisolasi=3)))],
    )
    cli.main(["refresh", "--responses", responses_dir, *warehouse_args])
    assert read_suspect_totals(warehouse) == [(101, 3)]

    updates = [
        update(1, "2024-03-02", suspect_diisolasi=5),
        update(2, "2024-04-01", kode_kab=102, suspect_diisolasi=1),
    ]
    updates_dir = write_input_file(tmp_path / "updates", "feed_updates", updates)
    cli.main(["merge", "--updates", updates_dir, *warehouse_args])
    assert warehouse.read(DISTRICT.table).count() == 2
    cli.main(["rebuild", "--run-id", "april", *warehouse_args])
    assert read_suspect_totals(warehouse) == [(101, 5), (102, 1)]

    with embedded_database(spark) as database, settings(
        spark, {f"{SETTING_PREFIX}url": database.url}
    ):
        cli.main(["publish", "--reset", *warehouse_args])
        assert [database.row_count(spec.name) for spec in STAR_TABLES] == [
            9,
            1,
            2,
            9,
            9,
            9,
            18,
            18,
        ]
        assert rows_of(database.read(DAILY_PROVINCE.name, ["id"])) == rows_of(
            warehouse.read(DAILY_PROVINCE.table)
        )

    cli.main(["stream", "feed-health", "--inbox", updates_dir, *warehouse_args])
    assert rows_of(feed_health(warehouse), "state") == [("late",), ("on_time",)]


def test_fetch_builds_warehouse_from_url_list(warehouse, tmp_path, monkeypatch):
    body = make_response_body(make_report(suspect_diisolasi=2))
    monkeypatch.setattr(
        cli, "web_transport", partial(cli.web_transport, lambda url: (200, body))
    )
    (tmp_path / "urls.txt").write_text(
        "https://counts.example.invalid/1\n\nhttps://counts.example.invalid/2\n"
    )
    cli.main(
        ["fetch", "--urls", str(tmp_path / "urls.txt"), "--warehouse", warehouse.root]
    )
    assert read_suspect_totals(warehouse) == [(101, 4)]

    for failure in [(503, body), (200, "<html>")]:
        responses_by_url = {
            "https://counts.example.invalid/1": (200, body),
            "https://counts.example.invalid/2": failure,
        }
        monkeypatch.setattr(
            cli,
            "web_transport",
            partial(web_transport, responses_by_url.get, retry_delay_seconds=0),
        )
        with pytest.raises(IncompleteDelivery):
            cli.main(
                [
                    "fetch",
                    "--urls",
                    str(tmp_path / "urls.txt"),
                    "--warehouse",
                    warehouse.root,
                ]
            )
        assert (
            read_suspect_totals(warehouse) == [(101, 4)]
            and warehouse.staging().read().count() == 2
        )


def test_refresh_database_then_export_and_reset(spark, warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    feed_dir = write_input_file(
        tmp_path / "feed", "staged_counts", [make_report(suspect_diisolasi=3)]
    )
    with embedded_database(spark) as database, settings(
        spark, {f"{SETTING_PREFIX}url": database.url}
    ):
        command = [
            "refresh-database",
            "--feed",
            feed_dir,
            "--export",
            str(tmp_path / "export"),
            *warehouse_args,
        ]
        cli.main(command)
        cli.main(["export", "--from-database", *warehouse_args])
    assert rows_of(warehouse.export(SNAPSHOT_TABLE, FEED_SCHEMA).read()) == rows_of(
        spark.read.parquet(feed_dir)
    )
    with settings(spark, {f"{SETTING_PREFIX}url": database.url}), pytest.raises(
        Py4JJavaError, match="not found"
    ):
        cli.main(command)
    assert read_suspect_totals(warehouse) == [(101, 3)]

    stale_version_dir = f"{warehouse.root}/star/yearly_district/00000000.full.0a1b2c3d"
    spark.range(1).write.parquet(stale_version_dir)
    cli.main(["reset", *warehouse_args])
    cli.main(["expired", *warehouse_args])
    assert read_suspect_totals(warehouse) == [] and capsys.readouterr().out.split() == [
        stale_version_dir
    ]


def test_load_files_reads_csv_folder(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(
        "kode_kab,tanggal,suspect_diisolasi\n7,2024-01-01,2\n"
    )
    (tmp_path / "b.csv").write_text(
        "suspect_diisolasi,kode_kab,tanggal\n3.0,007,2024-02-01\n"
    )
    cli.main(
        [
            "load-files",
            "--files",
            str(tmp_path / "*.csv"),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert read_suspect_totals(warehouse) == [(7, 5)]


def test_append_adds_csv_delivery_to_staging(spark, warehouse, tmp_path):
    feed_df = make_dataframe(spark, [make_report()])
    warehouse.staging().replace(feed_df)
    feed_df.write.csv(str(tmp_path / "delivery"), header=True)
    cli.main(
        ["append", "--files", str(tmp_path / "delivery"), "--warehouse", warehouse.root]
    )
    assert rows_of(warehouse.staging().read()) == rows_of(feed_df) * 2
