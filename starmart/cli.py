"""Command-line interface with one subcommand per schedulable job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart import catalog
from starmart.feed import ARRIVAL_ORDER, FEED_SCHEMA
from starmart.plans import (
    dimensions,
    discovery,
    handoff,
    ingest,
    publish,
    refresh,
    staging,
)
from starmart.runtime import build_session
from starmart.sinks.warehouse import SNAPSHOT_TABLE, Warehouse
from starmart.sources.csv_files import read_csv_files, scan_csv
from starmart.sources.database import get_configured_database
from starmart.sources.datasets import SCHEMAS
from starmart.sources.http import web_transport
from starmart.star import DISTRICT
from starmart.streaming.dimensions import keep_districts
from starmart.streaming.facts import (
    keep_daily_totals,
    keep_revised_totals,
    keep_week_totals,
)
from starmart.streaming.health import keep_feed_health
from starmart.streaming.ingest import ingest_responses, log_updates
from starmart.streaming.recovery import keep_fetch_recoveries
from starmart.streaming.runner import run_available_now, run_at_interval, read_inbox
from starmart.streaming.sessions import keep_upload_sessions

# Stream name -> (job function, input schema name, warehouse lookup tables).
STREAMS = {
    "responses": (ingest_responses, "api_responses", ()),
    "fetch-recoveries": (keep_fetch_recoveries, "api_responses", ()),
    "daily-totals": (keep_daily_totals, "staged_counts", ()),
    "week-totals": (keep_week_totals, "staged_counts", ()),
    "update-log": (log_updates, "feed_updates", ()),
    "revised-totals": (keep_revised_totals, "feed_updates", ()),
    "upload-sessions": (keep_upload_sessions, "feed_updates", ()),
    "districts": (keep_districts, "feed_updates", (DISTRICT.table,)),
    "feed-health": (keep_feed_health, "feed_updates", (DISTRICT.table,)),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a data directory and show the result or write it as Parquet."""
    result_df = catalog.queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def run_fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch a list of URLs and fully refresh the warehouse from the responses. No table changes if a URL fails."""
    warehouse = Warehouse(spark, options.warehouse)
    urls_df = (
        spark.read.text(options.urls)
        .selectExpr("trim(value) AS url")
        .filter("url != ''")
    )
    ingest.fetch_urls(
        urls_df, web_transport(connections=options.connections), warehouse
    )
    refresh.refresh_from_responses(
        ingest.read_landed_responses(warehouse), warehouse, every_url=True
    )


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fully refresh the warehouse from a table of landed responses."""
    job = (
        discovery.refresh_with_discovered_cases
        if options.discover_cases
        else refresh.refresh_from_responses
    )
    job(
        spark.read.schema(SCHEMAS["api_responses"]).parquet(options.responses),
        Warehouse(spark, options.warehouse),
    )


def run_refresh_file(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the dimension and fact tables from a single CSV hand-off file of any size."""
    handoff.refresh_from_file(spark, options.file, options.warehouse)


def run_refresh_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage a Parquet feed in the configured database, export it, and rebuild the star schema."""
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(options.feed)
    warehouse = Warehouse(spark, options.warehouse)
    publish.refresh_through_database(
        feed_df, get_configured_database(spark), options.export, warehouse
    )


def run_reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop all eight tables and recreate them empty with their declared schemas."""
    refresh.reset_tables(Warehouse(spark, options.warehouse))


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the CSV export of the staging table, reading from the warehouse or the configured database."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.from_database:
        staging.export_snapshot(
            get_configured_database(spark).read(SNAPSHOT_TABLE, ["kode_kab"]), warehouse
        )
    else:
        staging_df = warehouse.staging().read().drop(*ARRIVAL_ORDER)
        staging.export_snapshot(staging_df, warehouse, staging_df.schema)


def run_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List directories from earlier runs that no table references, for a retention job to delete."""
    for folder in Warehouse(spark, options.warehouse).expired_folders():
        print(folder)


def run_rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star schema from the staging table. Reuse a run ID to resume that run."""
    warehouse = Warehouse(spark, options.warehouse)
    refresh.rebuild_star(warehouse.staging().read(), warehouse, options.run_id)


def run_load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the dimensions and all five fact tables from a directory of CSV hand-off files."""
    handoff.load_csv_files(
        read_csv_files(spark, options.files), Warehouse(spark, options.warehouse)
    )


def run_append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append CSV files to the staging table. Their columns must match the feed schema exactly."""
    staging.append_delivery(
        scan_csv(spark, options.files, FEED_SCHEMA), Warehouse(spark, options.warehouse)
    )


def run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge updates into the staging table and add new locations to the dimensions."""
    warehouse = Warehouse(spark, options.warehouse)
    updates_df = spark.read.schema(SCHEMAS["feed_updates"]).parquet(options.updates)
    staging.merge_updates(updates_df, warehouse)
    dimensions.add_new_places(updates_df, warehouse)


def run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the eight warehouse tables to the database at spark.starmart.jdbc.url."""
    publish.publish_star(
        Warehouse(spark, options.warehouse),
        get_configured_database(spark),
        options.reset,
    )


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in an inbox directory."""
    warehouse = Warehouse(spark, options.warehouse)
    job, schema_name, lookup_tables = STREAMS[options.job]
    streams = job(
        read_inbox(spark, options.inbox, SCHEMAS[schema_name]),
        warehouse,
        *map(warehouse.read, lookup_tables),
    )
    if options.every:
        run_at_interval(streams, options.every)
    else:
        run_available_now(streams)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and maintain the case-count warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    subparsers.add_parser("list", help="List the queries.")
    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument("name", choices=catalog.queries(), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    fetch_parser = add_command("fetch", run_fetch, "urls", "warehouse")
    fetch_parser.add_argument(
        "--connections", type=int, help="how many requests may be open at once"
    )
    refresh_parser = add_command("refresh", run_refresh, "responses", "warehouse")
    refresh_parser.add_argument(
        "--discover-cases", action="store_true", help="also load undeclared case fields"
    )
    add_command("refresh-file", run_refresh_file, "file", "warehouse")
    add_command("refresh-database", run_refresh_database, "feed", "export", "warehouse")
    add_command("reset", run_reset, "warehouse")
    add_command("export", run_export, "warehouse").add_argument(
        "--from-database", action="store_true"
    )
    add_command("expired", run_expired, "warehouse")
    add_command("rebuild", run_rebuild, "warehouse").add_argument("--run-id")
    add_command("load-files", run_load_files, "files", "warehouse")
    add_command("append", run_append, "files", "warehouse")
    add_command("merge", run_merge, "updates", "warehouse")
    add_command("publish", run_publish, "warehouse").add_argument(
        "--reset", action="store_true", help="recreate tables"
    )
    stream_parser = add_command("stream", run_stream, "inbox", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running with this trigger, such as "1 minute"'
    )
    return parser
