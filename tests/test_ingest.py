"""Tests for fetching and staging. The API and its responses are mocked, so no network access is needed."""

import io
import json
from collections import Counter
from urllib.error import HTTPError

import pytest

from starmart.plans import ingest
from starmart.sources import api, http
from tests.support import (
    make_response_body,
    make_dataframe,
    mutate_text,
    make_report,
    make_response,
    rows_of,
)


def test_fetch_retries_only_failed_urls(spark, warehouse, tmp_path):
    call_log_path = tmp_path / "calls.log"
    body = make_response_body(make_report(nama_kab="é"))
    statuses_by_url = {
        "steady": [200],
        "flaky": [503, 200],
        "gone": [404, 404],
        "silent": [500, None],
    }

    def fake_get(url: str):
        with open(call_log_path, "a") as log:
            log.write(url + "\n")
        return (
            statuses_by_url[url][call_log_path.read_text().split().count(url) - 1],
            body,
        )

    urls_df = spark.createDataFrame(
        [(url,) for url in [*statuses_by_url, "steady"]], "url string"
    )
    summary_df = ingest.fetch_urls(
        urls_df, http.web_transport(fake_get, retry_delay_seconds=0), warehouse
    )
    assert rows_of(summary_df) == [
        ("flaky", 2, 200, True, len(body)),
        ("gone", 2, 404, False, None),
        ("silent", 2, None, False, None),
        ("steady", 1, 200, True, len(body)),
    ]
    assert rows_of(warehouse.quarantine("failed_urls").read(), "url") == [
        ("gone",),
        ("silent",),
    ]
    landed_df = ingest.read_landed_responses(warehouse)
    assert rows_of(landed_df.dropna(subset="body"), "url", "body") == [
        ("flaky", body),
        ("steady", body),
    ]
    assert rows_of(ingest.stage_responses(landed_df, warehouse), "nama_kab") == [
        ("é",),
        ("é",),
    ]
    assert Counter(call_log_path.read_text().split()) == {
        url: len(statuses) for url, statuses in statuses_by_url.items()
    }


class Reply(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    "behaviour, answer",
    [
        (Reply("é".encode()), (200, "é")),
        (
            HTTPError("https://counts.example.invalid", 429, "slow down", None, None),
            (429, None),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(
    monkeypatch, behaviour, answer
):
    def fake_urlopen(url, timeout):
        if isinstance(behaviour, Exception):
            raise behaviour
        return behaviour

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.http_get("https://counts.example.invalid") == answer


def test_http_get_does_not_read_local_files():
    assert http.http_get(f"file://{__file__}") == (None, None)


def python_outcome(body: str) -> tuple[str, int | None]:
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json", None
    match document:
        case {"data": {"content": list(content)}}:
            object_count = sum(isinstance(element, dict) for element in content)
            return "ok" if object_count else "empty", object_count
    return "no_content", None


@pytest.mark.parametrize("read", [api.decode_responses, api.open_envelopes])
def test_malformed_body_outcomes_match_python_reference(spark, read):
    contents = [
        '{"kode_kab": 1, "x": [{}]}, {}',
        '"", [], {"tanggal": {"a": ""}}, 1e999',
        "",
    ]
    valid_bodies = [
        '{"a": "", "data": {"content": [' + content + '], "z": {}}, "seal": 0}'
        for content in contents
    ]
    mutated_bodies = [
        body for text in valid_bodies for body in mutate_text(text, '{}[],:"\\0 ')
    ]
    responses_df = make_dataframe(
        spark,
        [
            make_response(response_id, body)
            for response_id, body in enumerate(mutated_bodies)
        ],
        "api_responses",
    )
    actual = rows_of(
        read(responses_df).selectExpr(
            "response_id", "outcome", "array_size(array_compact(records))"
        )
    )
    assert [row[1:] for row in actual] == [
        python_outcome(body) for body in mutated_bodies
    ]


def test_overwrites_staging_and_quarantines_invalid_responses_with_reason(
    spark, warehouse
):
    warehouse.staging().replace(make_dataframe(spark, [make_report(kode_kab=999)]))
    valid_body = make_response_body(make_report())
    responses = [
        make_response(1, valid_body),
        make_response(2, None, None),
        make_response(3, valid_body, 500),
        make_response(4, valid_body[:-1]),
        make_response(5, "[]"),
    ]
    assert rows_of(
        ingest.stage_responses(
            make_dataframe(spark, responses, "api_responses"), warehouse
        ),
        "kode_kab",
    ) == [(101,)]
    expected_reasons = [
        (2, "no_answer"),
        (3, "http_error"),
        (4, "bad_json"),
        (5, "no_content"),
    ]
    assert (
        rows_of(warehouse.quarantine("responses").read(), "response_id", "reason")
        == expected_reasons
    )


@pytest.mark.parametrize("neighbour", ["", ", 5"])
def test_duplicate_json_key_uses_last_value(spark, warehouse, neighbour):
    body = '{"data": {"content": [{"kode_kab": 1, "kode_kab": 2}' + neighbour + "]}}"
    staged_df = ingest.stage_responses(
        make_dataframe(spark, [make_response(1, body)], "api_responses"), warehouse
    )
    assert rows_of(staged_df, "kode_kab") == [(2,)]
