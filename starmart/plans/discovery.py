"""Load jobs that discover case statuses from API responses instead of using a declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.feed import (
    CASE_KEYWORDS,
    FEED_COLUMNS,
    TEXT_COLUMNS,
    Case,
    discover_cases,
)
from starmart.functions.counts import sum_aggregates
from starmart.functions.dates import parse_date_strict
from starmart.functions.json_text import variant_integer_sql
from starmart.operators.dimensions import contains_any_keyword
from starmart.operators.keyed import join_lookup
from starmart.operators.numbering import number_rows
from starmart.plans.ingest import select_latest_responses
from starmart.plans.refresh import rebuild_and_export
from starmart.runtime import materialize
from starmart.sinks.warehouse import Warehouse
from starmart.sources import api
from starmart.star import YEAR

DISCOVERED_CASES = "discovered_case_table"
DISCOVERED_FACT = "discovered_yearly_province"

# Limits the staging table's width, since a full refresh stores each case as a column.
MAX_CASE_COLUMNS = 1000


def refresh_with_discovered_cases(
    responses: DataFrame, warehouse: Warehouse, keywords: Sequence[str] = CASE_KEYWORDS
) -> None:
    """Run a full warehouse refresh that includes every case field in the current responses.

    The staging table and its export get a column for each new field. Declared cases are numbered first, in
    feed order, and the rest in code point order. The job fails before modifying any table if there is no
    usable response, no case field, or more than ``MAX_CASE_COLUMNS`` case fields.
    """
    records = api.flatten_records(
        api.open_envelopes(
            responses, only=select_latest_responses(responses, warehouse)
        )
    )
    cases = _case_columns(records, keywords)
    keys_by_column = api.SERVICE_KEYS | {
        column: case.status_detail for column, case in cases.items()
    }
    raw_values = records.select(
        F.array(*[F.col("record")[key] for key in keys_by_column.values()]).alias(
            "sent"
        )
    )
    cast_exprs = [
        (
            f"string(sent[{index}])"
            if column in TEXT_COLUMNS
            else variant_integer_sql(f"sent[{index}]")
        )
        for index, column in enumerate(keys_by_column)
    ]
    staging = warehouse.staging()
    staging.replace(raw_values.selectExpr(*cast_exprs).toDF(*keys_by_column))
    staging.prune()
    rebuild_and_export(staging.read(), warehouse, cases)


def load_discovered_fact(
    responses: DataFrame, warehouse: Warehouse, keywords: Sequence[str] = CASE_KEYWORDS
) -> DataFrame:
    """Write the case keys of the current responses and their yearly province totals, and return the totals.

    Every reported province and year gets a row for every case, with 0 for cases it did not report. The data
    stays in long format throughout, so the number of statuses is not limited by table width.
    """
    outcomes = api.classify_responses(responses)
    current_responses = api.open_envelopes(
        responses, only=api.get_response_ids_to_load(outcomes, outcomes.count())
    )
    totals = materialize(_sum_by_key(api.flatten_records(current_responses), keywords))

    case_table = warehouse.table(DISCOVERED_CASES)
    fact_table = warehouse.table(DISCOVERED_FACT)
    case_keys = totals.select("status_detail").dropna().distinct()
    case_table.replace(
        number_rows(case_keys, ["status_detail"]).selectExpr(
            "CAST(id AS INT) AS id",
            "substring_index(status_detail, '_', 1) AS status_name",
            "status_detail",
        )
    )
    cases = case_table.read().selectExpr("id AS case_id", "status_detail")

    reported = totals.dropna(subset=["province_id", "year"])
    all_case_ids = F.explode(F.sequence(F.lit(1), F.lit(cases.count()))).alias(
        "case_id"
    )
    grid = join_lookup(
        reported.select("province_id", "year").distinct().select("*", all_case_ids),
        cases,
        ["case_id"],
    )
    zero_filled = grid.join(
        reported, ["province_id", "year", "status_detail"], "left"
    ).fillna(0, ["total"])
    fact_table.replace(
        zero_filled.select("province_id", "case_id", "status_detail", "year", "total")
    )
    return fact_table.read()


def _case_columns(records: DataFrame, keywords: Sequence[str]) -> dict[str, Case]:
    """Discover the cases among the records' keys and return them keyed by column name.

    Record keys are case-sensitive but column names are not, so colliding names get a suffix.
    """
    keys = records.select(F.explode(F.map_keys("record")).alias("key")).distinct()
    case_keys_df = keys.filter(_is_case_key(F.col("key"), keywords)).limit(
        MAX_CASE_COLUMNS + 1
    )
    case_keys = {key for (key,) in case_keys_df.collect()}
    if len(case_keys) > MAX_CASE_COLUMNS:
        raise ValueError(
            f"the service sends over {MAX_CASE_COLUMNS} case fields; use load_discovered_fact"
        )
    ordered_keys = [key for key in FEED_COLUMNS if key in case_keys] + sorted(
        case_keys.difference(FEED_COLUMNS)
    )
    cases, used_names = {}, set(FEED_COLUMNS)
    for case in discover_cases(ordered_keys, keywords):
        column = case.status_detail
        while column not in FEED_COLUMNS and column.lower() in used_names:
            column += f"~{case.case_id}"
        used_names.add(column.lower())
        cases[column] = case
    return cases


def _is_case_key(key: Column, keywords: Sequence[str]) -> Column:
    return key.contains("_") & contains_any_keyword(key, keywords)


def _sum_by_key(records: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Sum each case key per province and year.

    Null groups are kept: a record without a province or date still contributes its keys to discovery,
    and a record without a case key still shows that its province reported.
    """
    record = F.col("record")
    parsed = records.select(
        F.expr(variant_integer_sql("record['kode_prov']")).alias("province_id"),
        record["tanggal"].cast("string").alias("tanggal"),
        F.map_filter(record, lambda key, _: _is_case_key(key, keywords)).alias(
            "counts"
        ),
    ).withColumn("year", YEAR.label(parse_date_strict()))
    counts = parsed.select(
        "province_id", "year", F.explode_outer("counts").alias("status_detail", "value")
    )
    typed_counts = counts.withColumn("total", F.expr(variant_integer_sql("value")))
    return typed_counts.groupBy("province_id", "year", "status_detail").agg(
        *sum_aggregates(["total"])
    )
