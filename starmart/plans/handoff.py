"""Jobs that load the warehouse from CSV hand-off files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, FEED_COLUMNS, discover_cases
from starmart.functions.counts import sum_aggregates
from starmart.functions.dates import parse_date_strict
from starmart.operators.constraints import enforce_constraints, first_violation
from starmart.operators.dimensions import build_case_dimension, build_place_dimension
from starmart.operators.facts import common_grain
from starmart.operators.keyed import first_per_key, exclude_keys
from starmart.plans.dimensions import registered_cases
from starmart.plans.facts import quarantine_undated, replace_facts
from starmart.plans.refresh import replace_star
from starmart.plans.staging import export_table
from starmart.runtime import materialize, run_concurrently
from starmart.sinks.warehouse import Warehouse
from starmart.sources.csv_files import (
    read_large_file_lines,
    add_line_numbers,
    filter_rejected_lines,
    filter_valid_records,
    cast_fields,
    parse_typed_lines,
)
from starmart.star import CASE_TABLE, FACTS, LEVELS, NAME_LENGTH, Fact, TableSpec

REJECTED_LINES = "csv_lines"
CHECKED_RECORDS = "checked_records"


def scan_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return valid records with their source file and line number, and quarantine malformed lines."""
    parsed = _stage_lines(parse_typed_lines(files), warehouse)
    _quarantine_lines(parsed, warehouse)
    return filter_valid_records(parsed)


def load_csv_files(
    files: DataFrame,
    warehouse: Warehouse,
    facts: Sequence[Fact] = FACTS,
    dimensions: bool = True,
) -> None:
    """Overwrite ``facts`` and insert new dimension rows, parsing the files only once.

    Case ids are looked up in the existing case dimension. Malformed lines are quarantined.
    """
    aggregated, cases = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            _aggregate_lines(parse_typed_lines(files), facts, dimensions)
        ),
        lambda: registered_cases(FEED_COLUMNS, warehouse) if facts else (),
    )
    rejected = aggregated.filter("set_aside IS NOT NULL").select("set_aside.*")
    steps = [partial(_quarantine_lines, rejected, warehouse)]
    if facts:
        steps.append(partial(replace_facts, aggregated, warehouse, facts, cases))
        steps.append(
            lambda: quarantine_undated(filter_valid_records(rejected), warehouse)
        )
    if dimensions:
        steps.append(
            lambda: publish_dimensions(aggregated.filter("is_place"), warehouse)
        )
    run_concurrently(warehouse.spark, *steps)


def refresh_from_file(spark: SparkSession, path: str, warehouse_root: str) -> Warehouse:
    """Overwrite the three dimensions and five facts from one hand-off file of any size, read in parallel.

    Malformed lines are quarantined with their ``line_no``, raw text and rejection reason.
    """
    warehouse = Warehouse(spark, warehouse_root)
    lines = read_large_file_lines(spark, path)
    typed = cast_fields(
        lines.withColumn("empty", F.expr("line = ''")), "block", "place", "empty"
    )
    parsed = _stage_lines(typed, warehouse)
    non_empty = parsed.filter("NOT empty")
    rejected = add_line_numbers(non_empty.filter("fault IS NOT NULL"), parsed).filter(
        "line_no > 1"
    )
    run_concurrently(
        spark,
        partial(
            _quarantine_lines,
            rejected.withColumn("file_id", F.xxhash64(F.lit(path))),
            warehouse,
        ),
        partial(
            replace_star,
            filter_valid_records(non_empty).select(*FEED_COLUMNS),
            warehouse,
        ),
    )
    return warehouse


def publish_dimensions(places: DataFrame, warehouse: Warehouse) -> None:
    """Load the three dimensions from a feed's distinct places, skipping existing keys, and export them as CSV.

    The case rows are also appended to the staging case table, which logs one set per run.
    """

    def insert_and_export(spec: TableSpec, df: DataFrame) -> None:
        warehouse.insert_ignore(spec, df)
        export_table(spec, warehouse)

    cases = enforce_constraints(
        build_case_dimension(warehouse.spark, discover_cases(places.columns)),
        CASE_TABLE,
    )
    writes = [
        partial(insert_and_export, CASE_TABLE, cases),
        partial(warehouse.staging(CASE_TABLE.name).append, cases),
    ]
    for level in LEVELS:
        members, rejected = build_place_dimension(places, level)
        writes.append(partial(insert_and_export, level.table, members))
        writes.append(partial(warehouse.quarantine(level.table.name).replace, rejected))
    run_concurrently(warehouse.spark, *writes)


def load_files_strict(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load only the files in which every record passes validation.

    Returns one row per file: its first error (``fault`` and ``line_no``), if any, and ``rows_loaded`` as
    counted in the target table.
    """
    target = warehouse.staging(CHECKED_RECORDS)
    failures = warehouse.quarantine("failed_files")
    errors = parse_typed_lines(files).select(
        "file_id", _first_strict_error().alias("fault"), "line_no"
    )
    failures.replace(
        first_per_key(errors.filter("fault IS NOT NULL"), ["file_id"], ["line_no"])
    )
    valid = parse_typed_lines(exclude_keys(files, failures.read(), ["file_id"]))
    target.replace(
        valid.drop("fault", "line").withColumn("tanggal", parse_date_strict())
    )
    row_counts = target.read().groupBy("file_id").agg(F.count("*").alias("rows_loaded"))
    report = (
        files.select("file_id")
        .join(failures.read(), "file_id", "left")
        .join(row_counts, "file_id", "left")
    )
    return report.fillna(0, ["rows_loaded"])


def _aggregate_lines(
    parsed: DataFrame, facts: Sequence[Fact], dimensions: bool
) -> DataFrame:
    """Pre-aggregate everything a load needs in the same pass that parses the lines.

    The result has three kinds of rows: one level's counts summed by code and period start date, in the feed's
    columns; distinct combinations of codes and names, flagged ``is_place``; and rejected lines, in ``set_aside``.
    """
    place_columns = [name for level in LEVELS for name in (level.code, level.label)]
    null_key = dict.fromkeys([*place_columns, "tanggal", "is_place"], "NULL")
    grouping_sets = (
        [null_key | {name: name for name in place_columns} | {"is_place": "true"}]
        if dimensions
        else []
    )
    for level in {fact.level for fact in facts}:
        unit = common_grain([fact.period for fact in facts if fact.level == level]).unit
        grouping_sets.append(
            null_key
            | {
                level.code: level.code,
                "tanggal": "date" if unit == "day" else f"trunc(date, '{unit}')",
            }
        )
    # Emit a rejected line only for the first grouping set, so the explode does not duplicate it.
    reject_condition = "fault IS NOT NULL" + (" OR date IS NULL" if facts else "")
    rejected_expr = f"IF(use = 0 AND ({reject_condition}), struct({', '.join(parsed.columns)}), NULL) AS set_aside"
    keys = ", ".join(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
        for fields in grouping_sets
    )
    keyed = parsed.withColumn("date", parse_date_strict()).selectExpr(
        "*", f"posexplode(array({keys})) AS (use, key)"
    )
    sums = keyed.groupBy(
        F.expr("IF(fault IS NULL, key, NULL) AS key"), F.expr(rejected_expr)
    ).agg(*sum_aggregates(CASE_COLUMNS))
    return sums.select("key.*", "set_aside", *CASE_COLUMNS).withColumn(
        "tanggal", F.col("tanggal").cast("string")
    )


def _stage_lines(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage lines as Parquet, so they are parsed only once and downstream steps benefit from column pruning."""
    table = warehouse.staging("parsed_lines")
    table.replace(parsed)
    table.prune()
    return table.read()


def _quarantine_lines(parsed: DataFrame, warehouse: Warehouse) -> None:
    warehouse.quarantine(REJECTED_LINES).replace(filter_rejected_lines(parsed))


def _first_strict_error() -> Column:
    """Return a line's first parse error or warehouse constraint violation."""
    has_invalid_name = " OR ".join(
        f"{level.label} IS NULL OR length({level.label}) > {NAME_LENGTH}"
        for level in LEVELS
    )
    return first_violation(
        [
            ("field_count", F.col("fault").isin("broken_quoting", "field_count")),
            ("bad_number", F.col("fault") == "bad_number"),
            ("bad_date", F.isnotnull("tanggal") & parse_date_strict().isNull()),
            ("null_key", F.isnull("kode_prov") | F.isnull("kode_kab")),
            ("bad_name", F.expr(has_invalid_name)),
        ]
    )
