"""Checks for problems caused by reading hand-off files without an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASE_KEYWORDS
from starmart.operators.dimensions import contains_any_keyword
from starmart.sources.csv_files import parse_header_columns, parse_record_lines

# Values that schema-inferring readers treat as missing.
MISSING_MARKERS = ("", "NA", "n/a")

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the type that schema inference would assign to each column of each file.

    A single missing value widens codes and counts to double, and any other non-numeric value widens them to string.
    """
    lines = parse_record_lines(files)
    valid_fields = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
    fields = lines.select("file_id", F.posexplode(valid_fields).alias("index", "field"))

    field = F.col("field")
    is_missing = field.isin(*MISSING_MARKERS)
    type_index = F.when(field.rlike(r"\A-?[0-9]++\z"), 0).when(
        is_missing | field.rlike(r"\A-?[0-9]++\.[0-9]++\z"), 1
    )
    column_stats = fields.groupBy(
        "file_id", (F.col("index") + 1).alias("position")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_missing).alias("missing"),
        F.lit(list(INFERRED_TYPES))[F.max(type_index.otherwise(2))].alias(
            "inferred_type"
        ),
    )
    columns = parse_header_columns(files).join(
        column_stats, ["file_id", "position"], "left"
    )
    return columns.fillna({"row_count": 0, "missing": 0, "inferred_type": "string"})


def discover_header_cases(
    files: DataFrame, keywords: Sequence[str] = CASE_KEYWORDS, skip: int = 3
) -> DataFrame:
    """Return the case statuses in each file's header with their current and legacy ids.

    ``case_id`` skips names without an underscore. ``legacy_case_id`` skips the first
    ``skip`` matches, which drops or renumbers cases if a file's column order changes.
    Each window partition covers a single header line.
    """
    name = F.col("column_name")
    is_detail = name.contains("_")
    header_window = Window.partitionBy("file_id").orderBy("position")
    legacy_id = F.row_number().over(header_window) - skip
    return (
        parse_header_columns(files)
        .filter(contains_any_keyword(name, keywords))
        .withColumns(
            {
                "status_name": F.substring_index(name, "_", 1),
                "status_detail": F.when(is_detail, name),
                "case_id": F.when(
                    is_detail, F.count_if(is_detail).over(header_window)
                ).cast("int"),
                "legacy_case_id": F.when(legacy_id > 0, legacy_id),
            }
        )
    )
