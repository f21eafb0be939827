"""Read CSV files whose headers vary from file to file.

Each file is a row of ``file_id``, ``file_name`` and ``csv_text`` (a header line, then one record per line).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.feed import FEED_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS
from starmart.functions.csv_text import (
    first_line,
    split_fields,
    split_lines,
    parse_integers,
)
from starmart.functions.evaluation import evaluate_once
from starmart.operators.constraints import first_violation
from starmart.runtime import get_task_count

LINES_PER_CHUNK = 512


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with the same header, failing on malformed lines. Infer the schema if none is given."""
    reader = spark.read.options(
        header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row. ``file_id`` is a hash of the path, so it is stable across runs.

    Each file is loaded as a single value. Use :func:`read_large_file_lines` for files too large for one task.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_name", "string(content) AS csv_text"
    )


def parse_header_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header column: ``file_id``, ``position`` (1-based) and ``column_name``."""
    headers_df = files_df.filter("csv_text != ''").select(
        "file_id", first_line(F.col("csv_text")).alias("header")
    )
    names_df = headers_df.select(
        "file_id",
        F.posexplode(split_fields(F.col("header"))).alias("_index", "column_name"),
    )
    return names_df.selectExpr("file_id", "_index + 1 AS position", "column_name")


def parse_record_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty line after the header.

    Each row has ``file_id``, ``line_no`` (the header is line 1), ``line`` and ``fields``, which is null if the
    quoting is malformed. ``width`` is the header's field count, and ``slots`` holds the header position
    of each feed column (1-based, case-insensitive, 0 if missing).

    Files are split into chunks of lines and repartitioned before the records are parsed,
    so one very large file does not create a straggler task.
    """
    text = F.col("csv_text")
    split_df = files_df.select(
        "file_id", split_lines(text).alias("lines"), first_line(text).alias("header")
    )
    layout_df = _with_layout(split_df)
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(LINES_PER_CHUNK))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )
    chunks_df = layout_df.select(
        "file_id", "width", "slots", F.posexplode(chunks).alias("chunk_no", "chunk")
    )
    lines_df = chunks_df.repartition(
        get_task_count(files_df.sparkSession), "file_id", "chunk_no"
    ).select(
        "file_id",
        "width",
        "slots",
        "chunk_no",
        F.posexplode("chunk").alias("offset", "line"),
    )
    numbered_df = lines_df.withColumn(
        "line_no", F.expr(f"chunk_no * {LINES_PER_CHUNK} + offset + 1")
    )
    return numbered_df.filter("line_no > 1 AND line != ''").select(
        "file_id",
        "line_no",
        "line",
        "width",
        "slots",
        split_fields(F.col("line")).alias("fields"),
    )


def read_large_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file of any size in parallel input splits, including its header and empty lines.

    The columns match :func:`parse_record_lines`, except that lines are identified by ``block`` (the split's byte
    offset) and ``place`` (consecutive within the split). :func:`add_line_numbers` converts these to line numbers.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.inputFiles()) != 1:
        raise ValueError(f"{path} must be exactly one file")
    lines_df = text_df.select(
        F.col("_metadata.file_block_start").alias("block"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    header = lines_df.filter("block = 0").first()
    if header is None:
        raise ValueError(f"{path} has no header")
    indexed_df = lines_df.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "fields": split_fields(F.col("line")),
        }
    )
    field_count, positions = _with_layout(
        spark.range(1).select(F.lit(header.line).alias("header"))
    ).first()
    if not any(positions):
        raise ValueError(f"the header of {path} names no column of the feed")
    return indexed_df.withColumns(
        {"width": F.lit(field_count), "slots": F.lit(positions)}
    )


def add_line_numbers(df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` (the header is 1) to a subset of a large file's stored lines, using per-block line counts."""
    sizes = all_lines_df.groupBy("block").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    offsets = sizes.select(
        "block",
        (F.sum("lines").over(Window.orderBy("block")) - F.col("last_place")).alias(
            "shift"
        ),
    )
    return (
        df.join(offsets, "block")
        .withColumn("line_no", F.expr("place + shift"))
        .drop("block", "place", "shift")
    )


def parse_typed_lines(files_df: DataFrame) -> DataFrame:
    """Parse the files' record lines and apply :func:`cast_fields`, keeping ``file_id`` and ``line_no``."""
    return cast_fields(parse_record_lines(files_df), "file_id", "line_no")


def cast_fields(lines_df: DataFrame, *id_cols: str) -> DataFrame:
    """Return each line's ``id_cols``, typed feed columns matched by header name, and any error code in ``fault``.

    Missing columns and empty fields are null. The error codes are ``broken_quoting``, ``field_count`` and
    ``bad_number``; only invalid lines keep their raw text in ``line``.
    """
    extracted_df = lines_df.withColumns(
        {
            "number_fields": _extract_fields(NUMBER_COLUMNS),
            "text_fields": _extract_fields(TEXT_COLUMNS),
        }
    )
    parsed_df = extracted_df.withColumn(
        "numbers", parse_integers(F.col("number_fields"))
    )
    error_code = first_violation(
        [
            ("broken_quoting", F.isnull("fields")),
            ("field_count", F.expr("array_size(fields) IS DISTINCT FROM width")),
            (
                "bad_number",
                ~_count_non_null("numbers").eqNullSafe(
                    _count_non_null("number_fields")
                ),
            ),
        ]
    )
    record = evaluate_once(
        F.struct("numbers", "text_fields", error_code.alias("fault"))
    )
    validated_df = parsed_df.withColumn("record", record).select(
        *id_cols, "line", "record.*"
    )
    column_exprs = {
        name: f"numbers[{index}]" for index, name in enumerate(NUMBER_COLUMNS)
    }
    column_exprs |= {
        name: f"text_fields[{index}]" for index, name in enumerate(TEXT_COLUMNS)
    }
    return validated_df.selectExpr(
        *id_cols,
        *[f"{column_exprs[name]} AS {name}" for name in FEED_COLUMNS],
        "fault",
        "IF(fault IS NULL, NULL, line) AS line",
    )


def filter_valid_records(typed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation: ``file_id``, ``line_no`` and the feed columns."""
    return typed_df.filter("fault IS NULL").drop("fault", "line")


def filter_rejected_lines(typed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation: ``file_id``, ``line_no``, ``line`` and ``reason``."""
    return typed_df.filter("fault IS NOT NULL").selectExpr(
        "file_id", "line_no", "line", "fault AS reason"
    )


def _with_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the feed columns' positions (``slots``)."""
    headers_df = df.withColumn("header", F.lower("header")).withColumn(
        "header", split_fields(F.col("header"))
    )
    positions = F.expr(
        f"transform(array{FEED_COLUMNS}, name -> int(array_position(header, name)))"
    )
    return headers_df.withColumns(
        {"width": F.array_size("header"), "slots": positions}
    ).drop("header")


def _extract_fields(columns: tuple[str, ...]) -> Column:
    """Return an array of the line's values for the given feed columns, with null for missing or empty fields."""
    indexes = ", ".join(str(FEED_COLUMNS.index(name)) for name in columns)
    return F.expr(
        f"transform(array({indexes}), index -> nullif(get(fields, slots[index] - 1), ''))"
    )


def _count_non_null(array_col: str) -> Column:
    return F.array_size(F.array_compact(array_col))
