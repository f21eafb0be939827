"""Monthly bitmaps of the days on which each place reported.

The bitmaps deduplicate rows like ``distinct``, but leave up to thirty times fewer rows to shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.totals import filter_dated_rows
from starmart.star import MONTH, Level


def build_monthly_bitmaps(
    feed: DataFrame, levels: Sequence[Level], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_day``, ``row_count`` and a ``days`` bitmap for each place and month.

    Bit n of ``days`` is set if day n + 1 has a row. ``by`` lists additional grouping columns.
    """
    keys = [
        *[level.id_column for level in levels],
        *by,
        MONTH.start(F.col("date")).alias("first_day"),
    ]
    bitmap = F.expr("bit_or(shiftleft(1L, day(date) - 1))")
    return (
        filter_dated_rows(feed, levels)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), bitmap.alias("days"))
    )


def explode_day_bitmap(bitmaps: DataFrame, bitmap_column: str = "days") -> DataFrame:
    """Return one row per set bit in ``bitmap_column``, with its ``date`` and 0-based rank in the month (``turn``)."""
    offsets = F.expr(
        f"filter(sequence(0, 30), offset -> getbit({bitmap_column}, offset) = 1)"
    )
    exploded = bitmaps.select("*", F.posexplode(offsets).alias("turn", "offset"))
    return exploded.withColumn("date", F.date_add("first_day", "offset"))
