"""Parse raw responses from the web API.

A response is a row of ``response_id``, ``url``, ``fetched_at``, ``status_code`` and ``body``. The expected
body is ``{"data": {"content": [record, ...]}}``.

Parsing adds ``records`` and an ``outcome``: ``no_answer``, ``http_error``, ``bad_json``,
``no_content``, ``empty`` or ``ok``. Only the last two are usable. The others have null ``records``, so
an invalid payload is never mistaken for an empty feed. Non-object elements of the content array
become null but keep their position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.feed import FEED_COLUMNS, HEADLINE_COLUMNS, TEXT_COLUMNS
from starmart.functions.evaluation import evaluate_once
from starmart.functions.json_text import integer_sql, is_well_formed, parse_object
from starmart.operators.keyed import BROADCAST_KEYS
from starmart.runtime import materialize, ensure_min_partitions, apply_sql_defaults

FETCH_ORDER = ("fetched_at", "response_id")
IS_USABLE = "outcome IN ('ok', 'empty')"

# Maps each feed column to its JSON key in the API payload.
SERVICE_KEYS = {
    name: name.upper() if name in HEADLINE_COLUMNS else name for name in FEED_COLUMNS
}


def open_envelopes(responses: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Parse responses without a record schema, representing each record as a ``map<string, variant>``.

    If ``only`` is given, responses whose ``response_id`` is not in it are filtered out before parsing.
    """
    return _with_records(
        responses,
        _parse_content("variant").try_cast("array<map<string, variant>>"),
        only,
    )


def decode_responses(
    responses: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse all responses, or those in ``only``, with an explicit schema that reads the feed ``columns`` as strings.

    Keys must match exactly but may be in any order. Bodies that conform to the schema are parsed once. The rest
    are parsed again, to extract the objects from a mixed-type array or to classify the error.
    """
    record_type = (
        f"struct<{', '.join(f'{SERVICE_KEYS[name]}: string' for name in columns)}>"
    )
    fallback_records = F.zip_with(
        _parse_content("variant").try_cast("array<struct<>>"),
        _parse_content("string"),
        lambda as_struct, json_text: F.when(
            as_struct.isNotNull(), F.from_json(json_text, record_type)
        ),
    )
    return _with_records(
        responses, F.coalesce(_parse_content(record_type), fallback_records), only
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Checkpoint each response's outcome without its records, so that a load can choose which ones to decode."""
    return materialize(decode_responses(responses, ["kode_kab"]).drop("records"))


def feed_columns(columns: Sequence[str] = FEED_COLUMNS) -> list[str]:
    """Return SQL expressions that cast the fields of a decoded ``record`` to feed columns.

    A code or count that is not an integer (quoted or unquoted) becomes null without affecting other columns.
    A name or date that is not a string keeps its JSON text.
    """
    fields = {name: f"record.{SERVICE_KEYS[name]}" for name in columns}
    return [
        f"{field if name in TEXT_COLUMNS else integer_sql(field)} AS {name}"
        for name, field in fields.items()
    ]


def filter_usable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that contain an array of records, even an empty one."""
    return parsed_df.filter(IS_USABLE).drop("body")


def filter_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the unusable responses in their raw form, with ``outcome`` renamed to ``reason``."""
    return (
        parsed_df.filter(f"NOT ({IS_USABLE})")
        .drop("records")
        .withColumnRenamed("outcome", "reason")
    )


def get_latest_response_ids(usable_df: DataFrame) -> DataFrame:
    """Return the ``response_id`` of the latest response for each URL."""
    latest_df = usable_df.groupBy("url").agg(
        F.max(F.struct(*FETCH_ORDER)).alias("latest")
    )
    return latest_df.select("latest.response_id")


def get_response_ids_to_load(outcomes_df: DataFrame, responses: int) -> DataFrame:
    """Return the latest usable response ID per URL, with a broadcast hint if the ``responses`` count is small.

    Deduplication ignores the bodies, so those of a frequently fetched URL are never shuffled to a single task.
    """
    ids_df = get_latest_response_ids(filter_usable_responses(outcomes_df))
    return F.broadcast(ids_df) if responses <= BROADCAST_KEYS else ids_df


def flatten_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode to one row per non-null record, with ``keep_cols``, ``record_no`` (1-based) and ``record``."""
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode("records").alias("_index", "record")
    )
    return exploded_df.filter("record IS NOT NULL").selectExpr(
        *keep_cols, "_index + 1 AS record_no", "record"
    )


def _parse_content(element_type: str) -> Column:
    return parse_object(F.col("body"), f"data: struct<content: array<{element_type}>>")[
        "data"
    ]["content"]


def _with_records(
    responses: DataFrame, records: Column, only: DataFrame | None
) -> DataFrame:
    """Add the ``records`` and ``outcome`` columns, keeping ``body`` only for unusable responses."""
    apply_sql_defaults(responses.sparkSession)
    partitioned_df = ensure_min_partitions(responses)
    selected_df = (
        partitioned_df
        if only is None
        else partitioned_df.join(only, "response_id", "left_semi")
    )
    parsed_df = selected_df.withColumn(
        "records", evaluate_once(F.when(F.expr("status_code = 200"), records))
    )
    outcome = (
        F.when(F.expr("status_code IS NULL"), "no_answer")
        .when(F.expr("status_code != 200"), "http_error")
        .when(F.expr("exists(records, record -> record IS NOT NULL)"), "ok")
        .when(F.expr("records IS NOT NULL"), "empty")
        .when(is_well_formed(F.col("body")), "no_content")
        .otherwise("bad_json")
    )
    return parsed_df.withColumns(
        {"outcome": outcome, "body": F.expr("IF(records IS NULL, body, NULL)")}
    )
