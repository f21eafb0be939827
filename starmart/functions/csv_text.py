"""Strict CSV parsing for string columns.

Spark's built-in CSV functions silently repair malformed quoting and short rows, and require one schema for
all files. These expressions expose such rows instead and let each file's header define its schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 field syntax. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_LINES_PATTERN = r"\A(?:-?[0-9]++(?:\.0++)?(?:\n|\z))*+\z"


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(text: Column) -> Column:
    """Return the header line of ``text``."""
    return F.substring_index(F.substring_index(text, "\r\n", 1), "\n", 1)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_integers(fields: Column) -> Column:
    """Parse an array of fields such as ``7``, ``007`` or ``-7.0`` as integers, or return null if any is invalid.

    Null elements stay null, and elements that overflow 64 bits become null.
    """
    all_integers = F.array_join(fields, "\n").rlike(_INTEGER_LINES_PATTERN)
    return F.when(
        all_integers,
        F.transform(
            fields, lambda field: F.substring_index(field, ".", 1).try_cast("bigint")
        ),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
