"""Schema of the wide-format feed: one row per district and day, one column per count metric.

Source column names are in Indonesian: *tanggal* is the date, *kode* a code, *nama* a name,
*prov* a province and *kab* a district; *dikarantina*, *diisolasi* and *meninggal* mean quarantined,
isolated and died.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Feed columns in source order.
FEED_COLUMNS = (
    "closecontact",
    "confirmation",
    "probable",
    "suspect",
    "closecontact_dikarantina",
    "closecontact_discarded",
    "closecontact_meninggal",
    "confirmation_a",
    "confirmation_b",
    "kode_kab",
    "kode_prov",
    "nama_kab",
    "nama_prov",
    "probable_diisolasi",
    "probable_discarded",
    "probable_meninggal",
    "suspect_diisolasi",
    "suspect_discarded",
    "suspect_meninggal",
    "tanggal",
)
HEADLINE_COLUMNS = FEED_COLUMNS[:4]
CODE_COLUMNS = ("kode_kab", "kode_prov")
TEXT_COLUMNS = ("nama_kab", "nama_prov", "tanggal")
NUMBER_COLUMNS = tuple(name for name in FEED_COLUMNS if name not in TEXT_COLUMNS)
COUNT_COLUMNS = tuple(name for name in NUMBER_COLUMNS if name not in CODE_COLUMNS)

FEED_SCHEMA = StructType(
    [
        StructField(name, StringType() if name in TEXT_COLUMNS else LongType())
        for name in FEED_COLUMNS
    ]
)

# Keywords that identify the case status columns used by the standard fact tables.
CASE_KEYWORDS = ("suspect", "closecontact", "probable")

# A report holds one district's counts for one day. The latest update by arrival order takes precedence.
REPORT_KEY = ("kode_kab", "tanggal")
ARRIVAL_ORDER = ("received_at", "update_id")

# Default metric for surveillance reports and models.
DEFAULT_COUNT_COLUMN = "suspect_diisolasi"


class Case(NamedTuple):
    """A row of the case dimension. ``status_detail`` is the feed column that holds its counts."""

    case_id: int
    status_name: str
    status_detail: str


def discover_cases(
    columns: Iterable[str],
    keywords: Sequence[str] = CASE_KEYWORDS,
    skip: int | None = None,
) -> tuple[Case, ...]:
    """Build a case for each column whose name contains one of ``keywords``, assigning IDs in column order.

    Headline columns are totals of their detail columns and must be excluded. By default they are
    identified by having no underscore. If ``skip`` is set, that many leading matches are dropped
    instead, which is only correct when the feed lists its headline columns first.
    """
    matches = [
        name
        for name in columns
        if any(keyword.lower() in name.lower() for keyword in keywords)
    ]
    detail_columns = (
        [name for name in matches if "_" in name] if skip is None else matches[skip:]
    )
    if not detail_columns:
        raise ValueError(f"no case column matches any of the keywords {list(keywords)}")
    return tuple(
        Case(case_id, name.partition("_")[0], name)
        for case_id, name in enumerate(detail_columns, 1)
    )


CASES = discover_cases(FEED_COLUMNS)
CASE_COLUMNS = tuple(case.status_detail for case in CASES)
STATUS_COLUMNS = {
    status: tuple(case.status_detail for case in CASES if case.status_name == status)
    for status in dict.fromkeys(case.status_name for case in CASES)
}
