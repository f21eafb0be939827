"""Test ZIP package round trips and third-party package layouts. All pages and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starmart.llm import queries, sieve
from starmart.llm.archive_reader import (
    fetch_records,
    list_members,
    read_index,
    read_records,
    resolve_revisits,
)
from starmart.llm.archive_writer import write_packages
from starmart.llm.warc import format_record, parse_records
from starmart.llm.zip_directory import read_directory
from starmart.runtime import write_and_reload
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def make_warc_record(record_id: int) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": f"urn:{record_id}"},
        f"body {record_id}".encode(),
    )


def test_round_trip_returns_size_digest_and_original_for_every_page(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    urls = [None, "", "https://é.example/a b\r\nWARC-Type: x"]
    pages = [(50 - i, urls[i % 3], html) for i, html in enumerate(bodies)] + [
        (60, None, "twice")
    ] * 2
    with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload key original"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        original_id = min(
            other_id for other_id, _, body in pages if (body or "") == (html or "")
        )
        payload = (html or "").encode()
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert rows_of(queries.archived_pages(spark, str(tmp_path))) == sorted(expected)


@pytest.mark.parametrize(("sifted_keys", "written"), [(-1, 3), (100, 4)])
def test_payloads_round_trip_with_small_packages_and_spans(
    spark, tmp_path, monkeypatch, without_broadcasts, sifted_keys, written
):
    """Prefiltering by key splits the pages across two tasks, each of which ends with a partially filled package."""
    monkeypatch.setattr(sieve, "MOST_KEYS", sifted_keys)
    pages = [
        (i, f"https://a.example/{i}", f"<p>{i % 40}é" * (i % 40)) for i in range(120)
    ]
    pages_df = table(spark, pages, PAGES_SCHEMA).coalesce(1)
    output_dir = str(tmp_path / "crawl, 1 é")
    packages_df = write_packages(
        pages_df, output_dir, NOON, revisit_bytes=10, package_bytes=20_000
    )
    assert packages_df.count() == written and all(
        zipfile.ZipFile(path).testzip() is None for (path,) in packages_df.collect()
    )
    records_df = write_and_reload(
        read_records(packages_df, span_bytes=1000).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert (
        records_df.select("task").distinct().count() > 3
        and records_df.filter("record_type = 'revisit'").count() == 76
    )
    restored_df = resolve_revisits(records_df, "payload").selectExpr(
        "url", "string(nvl(original.payload, payload))"
    )
    assert rows_of(restored_df) == sorted(page[1:] for page in pages)

    index_df = read_index(list_members(packages_df), span_bytes=137)
    assert rows_of(index_df, "url") == sorted(page[1:2] for page in pages)
    assert rows_of(fetch_records(index_df.filter("url LIKE '%/7'")), "payload") == [
        (pages[7][2].encode(),)
    ]


def test_reads_all_records_from_third_party_layouts(spark, tmp_path):
    gzip_records = [gzip.compress(make_warc_record(i)) for i in range(3)]
    entry = {
        "url": "urn:1",
        "filename": "a.warc.gz",
        "offset": str(len(gzip_records[0])),
        "length": str(len(gzip_records[1])),
    }
    index_lines = [
        "!meta 0 {}",
        f"urn:1 2024 {json.dumps(entry)}",
        f"x 2024 {json.dumps(entry | {'offset': 10**9})}",
        "junk",
    ]
    with zipfile.ZipFile(tmp_path / "site.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(gzip_records))
        package.writestr("archive/b.warc", make_warc_record(3) + make_warc_record(4))
        package.writestr(
            "archive/c.warc", make_warc_record(5) * 3000, zipfile.ZIP_DEFLATED
        )
        package.writestr("archive/empty.warc", b"")
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress("\n".join(index_lines).encode()),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("datapackage.json", "{}")
    packages_df = table(
        spark, [(f"file:{tmp_path}/site.wacz",)] * 2 + [(None,)], "package string"
    )
    assert rows_of(read_records(packages_df, span_bytes=10), "url") == [
        (f"urn:{n}",) for n in [*range(5), *[5] * 3000]
    ]
    assert rows_of(read_index(list_members(packages_df)), "url") == [("urn:1",)]


@pytest.mark.parametrize("limit", [2**31, 150, 0])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"a": b"x" * 200, "é/b": b"PK\x05\x06" * 9, "c": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 looks like an end record but is a comment"
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (limit < 200)
    members = read_directory(pa.BufferReader(data))
    assert {
        name: data[start : start + size] for name, _, start, size in members
    } == contents
    for corrupt_data in (b"", data[:-1], data[10:]):
        with pytest.raises(ValueError):
            list(read_directory(pa.BufferReader(corrupt_data)))


def test_parses_folded_and_repeated_headers_and_rejects_malformed_records():
    (record,) = parse_records(
        io.BytesIO(b"WARC/1.0\nA: 1\n  2\na: 3\nContent-Length: 2\n\nhi\n\n")
    )
    assert (record.headers["a"], record.payload) == ("1 2, 3", b"hi")
    for corrupt_data in (make_warc_record(1)[:-6], make_warc_record(1)[:20], b"<html>"):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_data)))


def test_handles_empty_input_and_rejects_corrupt_package(spark, tmp_path):
    assert read_records(
        write_packages(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none"), NOON)
    ).isEmpty()
    (tmp_path / "bad.zip").write_text("not a ZIP file")
    with pytest.raises(PythonException, match="bad.zip is damaged"):
        read_records(table(spark, [(str(tmp_path / "bad.zip"),)], "package string"))
