"""Audits of API responses: outcomes, schema drift and snapshot diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, CASES, REPORT_KEY
from starmart.functions.json_text import json_type
from starmart.operators.keyed import top_per_key
from starmart.runtime import materialize
from starmart.sources import api


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, its record count, and whether a load would use it."""
    decoded = api.decode_responses(responses, REPORT_KEY)
    record_count = F.array_size(F.array_compact("records")).cast("bigint")
    audited = materialize(
        decoded.select(
            "url", *api.FETCH_ORDER, "outcome", record_count.alias("record_count")
        )
    )
    latest_ids = api.get_latest_response_ids(
        api.filter_usable_responses(audited)
    ).withColumn("is_current", F.lit(True))
    flagged = audited.join(latest_ids, "response_id", "left").fillna(
        False, ["is_current"]
    )
    return flagged.select("response_id", "outcome", "record_count", "is_current")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Summarize each field and JSON type in usable responses: frequency, first and last seen, and whether declared."""
    records = api.flatten_records(api.open_envelopes(responses), *api.FETCH_ORDER)
    values = records.select(
        *api.FETCH_ORDER, F.explode("record").alias("field", "value")
    )
    per_response = values.groupBy(
        "field", json_type(F.col("value")).alias("kind"), *api.FETCH_ORDER
    ).count()
    return per_response.groupBy("field", "kind").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.col("field").isin(*api.SERVICE_KEYS.values()).alias("declared"),
    )


def diff_snapshots(responses: DataFrame) -> DataFrame:
    """Diff the totals per district, date string and case between each URL's two latest usable responses."""
    columns = [*REPORT_KEY, *CASE_COLUMNS]
    usable = api.filter_usable_responses(api.decode_responses(responses, columns))
    latest_two = top_per_key(
        usable, ["url"], [F.desc(name) for name in api.FETCH_ORDER], 2, "age"
    )
    paired = latest_two.withColumn(
        "fetches", F.max("age").over(Window.partitionBy("url"))
    ).filter("fetches = 2")
    records = api.flatten_records(paired, "url", "age").selectExpr(
        "url", "age", *api.feed_columns(columns)
    )

    def build_total_sql(recency_rank: int, column: str) -> str:
        return f"sum(coalesce({column}, 0)) FILTER (WHERE age = {recency_rank})"

    case_totals_sql = ", ".join(
        f"struct({case.case_id} AS case_id, {build_total_sql(2, case.status_detail)} AS old_total,"
        f" {build_total_sql(1, case.status_detail)} AS new_total)"
        for case in CASES
    )
    by_report = records.dropna(subset=REPORT_KEY).groupBy("url", *REPORT_KEY)
    totals = by_report.agg(F.expr(f"array({case_totals_sql})").alias("cases"))
    diffs = totals.select("url", *REPORT_KEY, F.inline("cases")).filter(
        "old_total IS DISTINCT FROM new_total"
    )
    change_type = (
        F.when(F.isnull("old_total"), "added")
        .when(F.isnull("new_total"), "removed")
        .otherwise("changed")
    )
    return diffs.select(
        "url",
        *REPORT_KEY,
        "case_id",
        change_type.alias("change"),
        "old_total",
        "new_total",
    )
