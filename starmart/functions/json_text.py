"""Strict JSON parsing for string columns.

Spark's parsers stop after the first JSON value and ignore trailing content, such as an HTML page. To detect
this, the text is parsed as the first element of an array whose second element is a checksum of the text.
The checksum is only found at that position if the text is exactly one well-formed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1).eqNullSafe(_checksum(text))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields declared in ``fields_ddl``.

    Returns null if the text is malformed or any declared field does not match its type.
    """
    wrapped = F.concat(
        F.lit('{"parts": ['), text, F.lit(', {"seal": '), _checksum(text), F.lit("}]}")
    )
    parsed = F.from_json(
        wrapped,
        f"unread string, parts array<struct<seal: string, {fields_ddl}>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["unread"].isNull() & (
            F.get(result["parts"], 1)["seal"] == _checksum(text)
        )
        return F.when(is_valid, result["parts"][0])

    # Bind the parsed value in a higher-order function so that from_json is not re-evaluated per reference.
    return F.transform(F.array(parsed), extract_if_valid)[0]


def integer_sql(text_sql: str) -> str:
    """Build SQL that parses a quoted or unquoted JSON integer as a BIGINT. Any other value yields null."""
    return rf"CASE WHEN {text_sql} RLIKE r'\A-?[0-9]++\z' THEN try_cast({text_sql} AS BIGINT) END"


def variant_integer_sql(value: str) -> str:
    """Apply :func:`integer_sql` to a variant, checking its type first as decimal ``7.0`` stringifies to ``7``."""
    return f"CASE WHEN schema_of_variant({value}) IN ('BIGINT', 'STRING') THEN {integer_sql(f'string({value})')} END"


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: number, string, null, boolean, array or object."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "BIGINT", "number")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
