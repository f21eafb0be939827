"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import quote_identifier

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_date_strict(column: str = "tanggal") -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in exact ``yyyy-MM-dd`` format.

    Spark's cast also accepts signs, padding, single-digit parts and a trailing time. Checking a few
    character positions rejects those at a fraction of the cost of a regular expression.
    """
    quoted = quote_identifier(column)
    eighth, tenth = (f"substr(binary({quoted}), {position}, 1)" for position in (8, 10))
    return F.expr(
        f"""CASE WHEN octet_length({quoted}) = 10 AND {quoted} >= '0001' AND instr({quoted}, '-') = 5
                  AND {eighth} = binary('-') AND {tenth} >= binary('0') AND {tenth} <= binary('9')
            THEN try_cast({quoted} AS DATE) END"""
    )


def parse_date_lenient(column: str = "tanggal") -> Column:
    """Parse a date, allowing padding, missing leading zeros, a trailing time or ``day/month/year`` format."""
    trimmed = F.btrim(column, F.lit(" \t\r\n"))
    year_first = F.regexp_replace(
        trimmed, r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$2-$1"
    )
    pattern = r"\A(?!0000)([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\z"
    return F.regexp_extract(year_first, pattern, 1).try_cast("date")


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval that can be added to a timestamp."""
    return F.expr(_interval_sql(duration))


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the bucket index of a ``TIMESTAMP_NTZ`` column, using time buckets of size ``width``."""
    return F.expr(
        f"({quote_identifier(column)} - {_MIN_TIMESTAMP_SQL}) div {_interval_sql(width)}"
    )


def time_bucket_start(column: str, width: timedelta) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the start of its time bucket."""
    return F.expr(_MIN_TIMESTAMP_SQL) + interval(width) * time_bucket(column, width)


def reporting_lag_days() -> Column:
    """Return the number of calendar days from an update's ``date`` to its ``received_at``."""
    return F.datediff(F.col("received_at").cast("date"), "date")


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"
