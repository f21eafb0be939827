"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

The central directory gives the offsets of a package's archives and CDXJ indexes, and the indexes give the
record offsets. Both are loaded as DataFrames to plan byte-range reads: either splits that cover every archive,
so that a large package is read in parallel, or individual records selected from the index.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.text import BLOCK_BYTES
from starmart.llm.warc import RECORD_FIELDS, parse_records
from starmart.llm.zip_directory import DEFLATED, STORED, read_directory
from starmart.operators.keyed import join_lookup
from starmart.runtime import write_and_reload, get_task_count

SPLIT_BYTES = 32 << 20

_GZIP_SIGNATURE = b"\x1f\x8b"
_INDEX_FIELDS = "url string, filename string, offset string, length string"


def list_members(packages_df: DataFrame) -> DataFrame:
    """List the ``name``, ``method``, ``start`` and ``size`` of each member of the ZIP files in column ``package``.

    Null paths are skipped and duplicate paths are read once. Here and in the functions below, a corrupt file
    fails the job with an error that includes its path.
    """

    def read_members(row: dict) -> Iterator[tuple[tuple, int]]:
        with _open_package(row["package"]) as file:
            yield from (
                ((row["package"], *member), len(member.name))
                for member in read_directory(file)
            )

    paths_df = packages_df.select("package").dropna().distinct()
    return write_and_reload(
        _distribute_reads(
            paths_df,
            read_members,
            "package string, name string, method int, start bigint, size bigint",
        )
    )


def read_index(members_df: DataFrame, span_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return the ``url``, ``package``, member ``name``, ``start`` and ``size`` of each indexed record.

    Only archives that use the ZIP ``STORED`` method are included.
    """

    def read_lines(split: dict) -> Iterator[tuple[tuple, int]]:
        """Yield the lines that start after this split's first byte and no later than the next split's first byte."""
        pos = split["skipped"]
        with _open_range(
            split["package"], split["start"] + pos, split["size"] - pos, split["method"]
        ) as stream:
            pos += len(stream.readline()) if pos else 0
            while not (split["divided"] and pos > split["skipped"] + span_bytes) and (
                line := stream.readline()
            ):
                pos += len(line)
                yield (split["package"], line.decode(errors="replace")), len(line)

    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    split_offsets = F.sequence(
        F.lit(0).cast("bigint"),
        F.when(is_splittable, F.col("size")).otherwise(0),
        F.lit(span_bytes),
    )
    indexes_df = members_df.where(F.col("name").rlike(r"\.cdxj?(\.gz)?$"))
    splits_df = indexes_df.select(
        "*", is_splittable.alias("divided"), F.explode(split_offsets).alias("skipped")
    )
    entry = F.from_json(F.regexp_extract("line", r" (\{.*)", 1), _INDEX_FIELDS)
    entries_df = _distribute_reads(
        splits_df, read_lines, "package string, line string"
    ).select("package", F.inline(F.array(entry)))
    filename = F.substring_index("name", "/", -1)
    archives_df = (
        _filter_warc_members(members_df)
        .where(F.col("method") == STORED)
        .withColumn("filename", filename)
    )
    offset = F.col("offset").try_cast("bigint")
    length = F.col("length").try_cast("bigint")
    in_bounds = (length > 0) & offset.between(0, F.col("size") - length)
    # Force a sort-merge join: Spark estimates the entries' size from the small members table and would broadcast them.
    joined_df = entries_df.join(
        archives_df.hint("merge"), ["package", "filename"]
    ).where(in_bounds)
    return joined_df.select(
        "url",
        "package",
        "name",
        (F.col("start") + offset).alias("start"),
        length.alias("size"),
    )


def read_records(packages_df: DataFrame, span_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all WARC records from the ZIP files in column ``package``.

    Returns ``package``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``headers`` (keyed by lowercase
    name), ``http_head``, ``payload`` and ``payload_sha1`` (base32, computed from the bytes read).

    Archives are split at indexed record boundaries about every ``span_bytes``. Records missing from the index
    are still read. An archive that has no index or uses ZIP deflate compression is streamed by a single task.
    Spark cannot estimate the size of the result, so materialize it before joining.
    """
    members_df = list_members(packages_df)
    archives_df = _filter_warc_members(members_df).withColumn(
        "stop", F.col("start") + F.col("size")
    )
    entries_by_split = read_index(members_df, span_bytes).groupBy(
        "package", "name", F.floor(F.col("start") / span_bytes)
    )
    boundaries_df = entries_by_split.agg(F.min("start").alias("start")).select(
        "package", "name", "start"
    )
    splits_df = (
        boundaries_df.union(archives_df.select(*boundaries_df.columns))
        .distinct()
        .join(archives_df.drop("start"), ["package", "name"])
    )
    split_end = F.coalesce(
        F.lead("start").over(Window.partitionBy("package", "name").orderBy("start")),
        "stop",
    )
    return _read_ranges(
        splits_df.select(
            "package", "start", (split_end - F.col("start")).alias("size"), "method"
        )
    )


def fetch_records(entries_df: DataFrame) -> DataFrame:
    """Fetch the given :func:`read_index` entries with one range read each, using the :func:`read_records` schema."""
    return _read_ranges(
        entries_df.select("package", "start", "size", F.lit(STORED).alias("method"))
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null if unmatched."""
    responses_by_id = records_df.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals_df = responses_by_id.agg(F.first(F.struct(*columns)).alias("original"))
    base_df = records_df.drop("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved_df = join_lookup(
        base_df.where(is_revisit).hint("merge"), originals_df, ["refers_to"], "left"
    )
    return base_df.where(~is_revisit).unionByName(resolved_df, allowMissingColumns=True)


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark URI, mapping ``s3a://`` to ``s3://``."""
    return pyarrow.fs.FileSystem.from_uri(
        f"s3{uri[3:]}" if uri.startswith("s3a://") else uri
    )


def _filter_warc_members(members_df: DataFrame) -> DataFrame:
    return members_df.where(F.col("name").rlike(r"\.warc(\.gz)?$"))


def _read_ranges(ranges_df: DataFrame) -> DataFrame:
    def read_range(byte_range: dict) -> Iterator[tuple[tuple, int]]:
        with _open_range(**byte_range) as stream:
            yield from (
                ((byte_range["package"], *record), len(record.payload))
                for record in parse_records(stream)
            )

    column_to_header = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    header_columns = [
        F.col("headers")[f"warc-{header}"].alias(name)
        for name, header in column_to_header.items()
    ]
    records_df = _distribute_reads(
        ranges_df, read_range, f"package string, {RECORD_FIELDS}"
    )
    return records_df.select("package", *header_columns, *records_df.columns[1:])


def _distribute_reads(
    tasks_df: DataFrame,
    read_fn: Callable[[dict], Iterable[tuple[tuple, int]]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``read_fn`` on each row of ``tasks_df`` across the cluster. It must yield ``(row, size_in_bytes)`` pairs."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row, size in (
            result
            for batch in batches
            for task in batch.to_pylist()
            for result in read_fn(task)
        ):
            rows.append(row)
            buffered_bytes += size + 512
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return tasks_df.repartition(get_task_count(tasks_df.sparkSession)).mapInArrow(
        read_partition, schema_ddl
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(package)
    try:
        with fs.open_input_file(path) as file:
            yield file
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{package} is damaged: {error}") from error


@contextmanager
def _open_range(package: str, start: int, size: int, method: int) -> Iterator[BinaryIO]:
    """Open a byte range of a package as a stream, decompressing deflate and gzip as needed."""
    with _open_package(package) as file:
        if method not in (STORED, DEFLATED):
            raise ValueError(f"compression method {method} is not supported")
        raw = file.get_stream(start, size)
        stream = io.BufferedReader(
            _DeflateReader(raw) if method == DEFLATED else raw,
            min(size + 2, BLOCK_BYTES),
        )
        is_gzipped = stream.peek(2).startswith(_GZIP_SIGNATURE)
        yield (
            io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"))
            if is_gzipped
            else stream
        )


class _DeflateReader(io.RawIOBase):
    """A readable stream that decompresses a deflated ZIP member."""

    def __init__(self, raw: pa.NativeFile):
        self.raw = raw
        self.inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self.inflater.eof):
            compressed = self.inflater.unconsumed_tail or self.raw.read(1 << 16)
            data = self.inflater.decompress(compressed, len(buffer))
            if not (data or compressed or self.inflater.eof):
                raise EOFError("a deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
