"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "headers map<string, string>, http_head binary, payload binary, payload_sha1 string"
)

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. HTTP content blocks are split into head and payload."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes
    payload_sha1: str


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers set to None and percent-encoding control characters in the rest."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = [
        _CONTROL.sub(lambda match: quote(match[0]), line) for line in lines
    ]
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on a truncated or malformed record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = _parse_fields(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} is cut short or has no length"
            )
        payload_offset = 0
        if headers.get("content-type", "").lower().startswith("application/http"):
            payload_offset = (
                separator.end()
                if (separator := _BLANK_LINE.search(block))
                else len(block)
            )
        yield Record(
            headers,
            block[:payload_offset],
            block[payload_offset:],
            sha1_base32(block[payload_offset:]),
        )


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields
