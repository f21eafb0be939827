"""Jobs that ingest API responses into the staging table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keyed import latest_per_key
from starmart.runtime import run_concurrently
from starmart.sinks.warehouse import Warehouse
from starmart.sources import api
from starmart.sources.http import Transport

LANDED = "landed_responses"


class NoUsableResponse(RuntimeError):
    """No response contains a list of records, so loading would accidentally empty the warehouse."""


class IncompleteDelivery(RuntimeError):
    """At least one URL has no usable response, so loading would drop its districts from the warehouse."""


def fetch_urls(
    urls: DataFrame, transport: Transport, warehouse: Warehouse, max_attempts: int = 2
) -> DataFrame:
    """Request each distinct ``url`` until it returns HTTP 200 or reaches ``max_attempts``, and land the responses.

    Each attempt's responses are persisted before the next is planned, so downstream actions never repeat
    a request. Only successful response bodies are kept. URLs that never succeed are quarantined in ``failed_urls``.
    Returns one row per URL: ``attempts``, the last ``status_code``, ``landed`` and ``body_bytes``.
    """
    landing = warehouse.staging(LANDED)
    is_success = F.col("status_code").eqNullSafe(200)
    pending = urls.select("url").distinct()
    for attempt in range(1, max_attempts + 1):
        responses = transport(pending.withColumn("attempt", F.lit(attempt)))
        write = landing.replace if attempt == 1 else landing.append
        response_id = F.monotonically_increasing_id() * max_attempts + attempt
        write(
            responses.withColumns(
                {"response_id": response_id, "body": F.when(is_success, F.col("body"))}
            )
        )
        pending = (
            landing.read()
            .filter((F.col("attempt") == attempt) & ~is_success)
            .select("url")
        )

    attempt_log = landing.read().select(
        "url",
        F.col("attempt").alias("attempts"),
        "status_code",
        is_success.alias("landed"),
        F.when(is_success, F.coalesce(F.octet_length("body"), F.lit(0)))
        .cast("bigint")
        .alias("body_bytes"),
    )
    failed = attempt_log.filter(f"attempts = {max_attempts} AND NOT landed").select(
        "url", "attempts", "status_code"
    )
    warehouse.quarantine("failed_urls").replace(failed)
    return latest_per_key(attempt_log, ["url"], ["attempts"])


def read_landed_responses(warehouse: Warehouse) -> DataFrame:
    """Read the responses written by :func:`fetch_urls`, in the schema that :func:`stage_responses` expects."""
    return (
        warehouse.staging(LANDED)
        .read()
        .select("response_id", "url", "fetched_at", "status_code", "body")
    )


def stage_responses(
    responses: DataFrame, warehouse: Warehouse, require_all_urls: bool = False
) -> DataFrame:
    """Overwrite the staging table with the records from each URL's latest usable response, and return it.

    Only the responses chosen by :func:`select_latest_responses` are decoded, as part of the write.
    If selection fails, the table is left unchanged.
    """
    decoded = api.decode_responses(
        responses, only=select_latest_responses(responses, warehouse, require_all_urls)
    )
    staging = warehouse.staging()
    staging.replace(api.flatten_records(decoded).selectExpr(*api.feed_columns()))
    staging.prune()
    return staging.read()


def select_latest_responses(
    responses: DataFrame, warehouse: Warehouse, require_all_urls: bool = False
) -> DataFrame:
    """Return the id of each URL's latest usable response, and quarantine unusable responses with a reason.

    Raises :class:`NoUsableResponse` if no response is usable, or :class:`IncompleteDelivery` if
    ``require_all_urls`` is set and any URL has no usable response.
    """
    outcomes = api.classify_responses(responses)
    usable = api.filter_usable_responses(outcomes)
    quarantine = warehouse.quarantine("responses")
    count, _ = run_concurrently(
        warehouse.spark,
        usable.count,
        lambda: quarantine.replace(api.filter_unusable_responses(outcomes)),
    )
    if not count:
        raise NoUsableResponse(
            "no response is usable; see the quarantine table 'responses'"
        )
    if require_all_urls and (
        failed_count := outcomes.select("url").subtract(usable.select("url")).count()
    ):
        raise IncompleteDelivery(
            f"{failed_count} of the urls gave no usable response; see the quarantine table 'responses'"
        )
    return api.get_response_ids_to_load(outcomes, count)
