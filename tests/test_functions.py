"""Tests for the strict parsers against pure Python reference implementations. Malformed inputs are synthetic."""

import csv
import io
import json
import re
from datetime import date, datetime, timedelta

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.csv_text import (
    first_line,
    split_fields,
    split_lines,
    parse_integers,
)
from starmart.functions.dates import time_bucket_start, parse_date_strict
from starmart.functions.json_text import is_well_formed, parse_object
from tests.support import mutate_text, settings


def evaluate(spark, texts, expression) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(expression).collect()]


def python_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def python_json(text: str):
    try:
        return [json.loads(text)]
    except ValueError:
        return None


def test_parse_date_strict_accepts_only_valid_iso_dates(spark):
    seeds = [
        "2024-02-29",
        "1900-02-28",
        "0001-01-01",
        "9999-12-31",
        "2024-1-01",
        "2024-01-1",
    ]
    texts = [text for seed in seeds for text in mutate_text(seed, "0139-+ T/:\n\x7f٣é")]
    assert evaluate(spark, texts, parse_date_strict("text")) == [
        python_date(text) for text in texts
    ]


def test_hourly_buckets_ignore_session_time_zone(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:59:59' AS at UNION ALL SELECT TIMESTAMP_NTZ '1969-12-31 23:30'"
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        bucket_starts = [
            row[0]
            for row in timestamps_df.select(
                time_bucket_start("at", timedelta(hours=1))
            ).collect()
        ]
    assert bucket_starts == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


@examples(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é😀\t ', max_size=6), min_size=1, max_size=5),
        min_size=30,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, buffer.getvalue().split("\n")[:-1], split_fields(F.col("text")))
        == records
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"open', 'mid"dle', '"closed"early', 'a, "padded"', '"a""']
    assert evaluate(spark, lines, split_fields(F.col("text"))) == [None] * len(lines)


def test_split_fields_does_not_truncate_long_lines(spark):
    (fields,) = evaluate(
        spark,
        ['"' + 'a""' * 200_000 + '"' + ",1" * 50_000],
        split_fields(F.col("text")),
    )
    assert fields == ['a"' * 200_000] + ["1"] * 50_000


def test_only_lf_and_crlf_are_line_terminators(spark):
    texts = ["a\r\nb\nc", "a\nb\r\n", "a\rb\r", "a\r\r\nb"]
    expected = [["a", "b", "c"], ["a", "b", ""], ["a\rb\r"], ["a\r", "b"]]
    assert evaluate(spark, texts, split_lines(F.col("text"))) == expected
    assert evaluate(spark, texts, first_line(F.col("text"))) == [
        lines[0] for lines in expected
    ]


def test_parse_integers_preserves_64_bit_precision(spark):
    texts = ["007;-7.00", f"{2**63 - 1}.0;{-(2**63)}", str(2**63), "1;2.5", "7.", "+7"]
    expected = [[7, -7], [2**63 - 1, -(2**63)], [None], None, None, None]
    assert evaluate(spark, texts, parse_integers(F.split("text", ";"))) == expected


def test_json_validation_and_parsing_match_python(spark):
    texts = mutate_text(
        '{"skip": [1.5, true, "q\\n", {"x": null}], "keep": "v"}', "{}[],:\"\\0 e\t'/"
    )
    documents = [python_json(text) for text in texts]
    text_col = F.col("text")
    assert evaluate(spark, texts, is_well_formed(text_col)) == [
        bool(parsed) for parsed in documents
    ]
    expected = [parsed[0].get("keep") if parsed else None for parsed in documents]
    assert (
        evaluate(spark, texts, parse_object(text_col, "keep: string")["keep"])
        == expected
    )
