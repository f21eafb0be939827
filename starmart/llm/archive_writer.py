"""Archive pages as WARC records in ZIP packages, deduplicating identical payloads.

Packages follow the WACZ layout: ``archive/data.warc.gz`` holds one gzip member per record, and
``indexes/index.cdxj`` holds their offsets. Both use the ZIP ``STORED`` method, so they can be read in place.
"""

import gzip
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.archive_reader import resolve_filesystem
from starmart.llm.tables import join_with_minimal_shuffle
from starmart.llm.text import iter_text_slices
from starmart.llm.warc import IDENTICAL_PAYLOAD, format_record, sha1_base32

_ARCHIVE_NAME = "data.warc.gz"

# Cap the records per package because its index is sorted in memory.
_MAX_PACKAGE_RECORDS = 200_000


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``pages_df`` (page_id, url, html) to a new directory in shared storage.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest ID becomes a
    response record and the rest become revisit records. A null html becomes an empty payload, a null url becomes
    ``urn:page:<id>``, and duplicate rows are all written. Empty input produces no packages.

    Returns a manifest of ``package`` paths, also saved as ``packages.parquet`` in ``output_dir``. Each task
    attempt writes its own files, and the manifest lists only those from committed attempts.
    """
    output_dir, captured_at_utc = output_dir.rstrip("/"), captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for block in iter_text_slices(batch["payload"])
            for row in batch[block].to_pylist()
        )
        for first_row in rows:
            package = f"{output_dir}/pages-{uuid.uuid4().hex}.zip"
            _write_package(
                package, chain([first_row], rows), captured_at_utc, package_bytes
            )
            yield pa.record_batch({"package": [package]})

    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed_df = payloads_df.withColumn("key", F.unhex(F.sha2("payload", 256)))
    pages_by_hash = hashed_df.filter(F.length("payload") >= revisit_bytes).groupBy(
        "key"
    )
    originals_df = pages_by_hash.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined_df = join_with_minimal_shuffle(
        hashed_df, originals_df.drop("copies"), "key", "left"
    ).drop("key")
    joined_df.mapInArrow(write_partition, "package string").write.parquet(
        f"{output_dir}/packages.parquet"
    )
    return pages_df.sparkSession.read.schema("package string").parquet(
        f"{output_dir}/packages.parquet"
    )


def _write_package(
    package: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> None:
    """Write one package, consuming ``pages`` until it is exhausted or the size or record limit is reached."""
    fs, path = resolve_filesystem(package)
    fs.create_dir(path.rpartition("/")[0])
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, offset = [], 0
    with fs.open_output_stream(path, buffer_size=1 << 20) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        with zip_file.open(
            f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True
        ) as archive:
            for page in pages:
                url = page["url"] or f"urn:page:{page['page_id']}"
                length = archive.write(
                    gzip.compress(
                        _build_record(page, url, warc_date), compresslevel=1, mtime=0
                    )
                )
                entry = {
                    "url": url,
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": length,
                }
                index_lines.append(
                    f"{quote(url.lower(), safe=':/?&=#')} {timestamp} {json.dumps(entry)}\n"
                )
                offset += length
                if offset >= package_bytes or len(index_lines) >= _MAX_PACKAGE_RECORDS:
                    break
        zip_file.writestr("indexes/index.cdxj", "".join(sorted(index_lines)))


def _build_record(page: dict, url: str, warc_date: str) -> bytes:
    payload = page["payload"]
    digest = sha1_base32(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])

    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(headers, http_head.encode() + (b"" if is_revisit else payload))
