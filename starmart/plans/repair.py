"""Jobs that repair rows excluded from the facts because of a malformed date or a missing code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CODE_COLUMNS, FEED_COLUMNS
from starmart.functions.dates import parse_date_lenient, parse_date_strict
from starmart.operators.attendance import build_monthly_bitmaps
from starmart.operators.constraints import first_violation, validate_rows
from starmart.operators.keyed import join_lookup
from starmart.operators.reshape import union_by_name
from starmart.runtime import materialize, run_concurrently
from starmart.sinks.warehouse import Warehouse

REPAIRED_ROWS = "repaired_rows"
REPAIRED_DATE_FORMATS = "repaired_spellings"
UNREPAIRABLE_ROWS = "unrepairable_rows"
WITH_CODES = "raw_counts_with_codes"
MISSING_CODES = "missing_codes"

_HAS_CODES = "kode_kab IS NOT NULL AND kode_prov IS NOT NULL"


def stage_repaired_rows(undated: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage and return the rows whose date parses unambiguously, as a batch ready to append.

    The batch has exactly the feed's columns, with dates normalized to ISO format. A separate audit table
    lists each raw date string, its parsed value and its row count, for review before the batch is approved.
    """
    valid, rejected = validate_rows(
        undated.select(*FEED_COLUMNS),
        F.when(parse_date_lenient().isNull(), "unreadable_date"),
    )
    iso_date = parse_date_lenient().cast("string")
    target = warehouse.staging(REPAIRED_ROWS)
    date_audit = valid.groupBy(
        F.col("tanggal").alias("sent_tanggal"), iso_date.alias("tanggal")
    ).count()
    run_concurrently(
        warehouse.spark,
        lambda: target.replace(valid.withColumn("tanggal", iso_date)),
        lambda: warehouse.staging(REPAIRED_DATE_FORMATS).replace(date_audit),
        lambda: warehouse.quarantine(UNREPAIRABLE_ROWS).replace(rejected),
    )
    return target.read()


def repair_codes(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Forward-fill missing codes from the district's latest report with both codes, on or before the row's date.

    Rows are matched on district code or, if that is null, on exact district name plus province code when present.
    The full repaired feed is staged, and the original incomplete rows are quarantined with their outcome.
    Returns every row with its ``outcome``: ``complete``, ``bad_date``, ``no_match``, ``ambiguous`` (the matched
    day's reports have conflicting codes) or ``repaired``.
    """
    feed = feed.select(*FEED_COLUMNS)
    complete = feed.filter(_HAS_CODES)
    key = F.when(F.isnull("kode_kab"), _join_key("nama_kab", "kode_prov")).otherwise(
        _join_key("kode_kab")
    )
    incomplete = materialize(
        feed.filter(f"NOT ({_HAS_CODES})").withColumns(
            {"key": key, "date": parse_date_strict()}
        )
    )
    outcome = first_violation(
        [
            ("bad_date", F.isnull("date")),
            ("no_match", F.isnull("donor")),
            ("ambiguous", ~F.col("donor.unanimous")),
        ]
    ).otherwise("repaired")
    joined = join_lookup(
        incomplete, _lookup_codes_as_of(complete, incomplete), ["key", "date"], "left"
    )
    classified = materialize(joined.withColumn("outcome", outcome))

    codes = {
        name: F.expr(f"IF(outcome = 'repaired', donor.{name}, {name})")
        for name in CODE_COLUMNS
    }
    filled = classified.withColumns(codes).select(*FEED_COLUMNS, "outcome")
    repaired = complete.withColumn("outcome", F.lit("complete")).union(filled)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging(WITH_CODES).replace(repaired.drop("outcome")),
        lambda: warehouse.quarantine(MISSING_CODES).replace(
            classified.select(*FEED_COLUMNS, "outcome")
        ),
    )
    return repaired


def _join_key(*key_columns: str) -> Column:
    """Build a struct join key with one schema for all three match rules. Null struct fields compare as equal."""
    return F.struct(
        *[
            F.when(F.lit(name in key_columns), F.col(name)).alias(name)
            for name in (*CODE_COLUMNS, "nama_kab")
        ]
    )


def _lookup_codes_as_of(complete: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Look up codes with an as-of join on date.

    Both sides are first reduced to one row per key and day, so the date range bounds each window partition.
    """
    codes_agg = F.struct(
        *[F.min(name).alias(name) for name in CODE_COLUMNS],
        F.expr(
            "min(kode_kab) = max(kode_kab) AND min(kode_prov) = max(kode_prov)"
        ).alias("unanimous"),
    )
    lookup_keys = (
        incomplete.select("key", "date", F.lit(True).alias("asked")).dropna().distinct()
    )
    candidates = (
        _find_candidate_reports(complete, lookup_keys)
        .groupBy("key", "date")
        .agg(codes_agg.alias("donor"))
    )
    latest_codes = F.last("donor", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("date", "asked")
    )
    return (
        union_by_name([candidates, lookup_keys])
        .withColumn("donor", latest_codes)
        .filter("asked")
        .drop("asked")
    )


def _find_candidate_reports(complete: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the ``key``, ``date`` and codes of reports that could be the as-of match for a row in ``lookup_keys``.

    Report days are encoded as one bitmap per code pair, district name and month. Only two kinds of day can match:
    the month's last report day, for lookups in later months, and the last one on or before each lookup date in the month.
    """
    keys = [
        _join_key("kode_kab"),
        _join_key("nama_kab"),
        _join_key("nama_kab", "kode_prov"),
    ]
    exploded_key = F.explode(
        F.when(F.col("nama_kab") != "", F.array(*keys)).otherwise(F.array(keys[0]))
    )
    bitmaps = build_monthly_bitmaps(
        complete, levels=(), by=[*CODE_COLUMNS, "nama_kab"]
    ).withColumn("key", exploded_key)
    matched = join_lookup(
        bitmaps,
        lookup_keys.groupBy("key").agg(F.collect_list("date").alias("dates")),
        ["key"],
    )
    day_offsets = "filter(transform(dates, asked -> datediff(asked, first_day)), cut -> cut >= 0 AND cut < 30)"
    with_cutoffs = matched.withColumn(
        "cut", F.explode(F.expr(f"array_append({day_offsets}, 30)"))
    )
    masked = with_cutoffs.withColumn(
        "days", F.expr("days & (shiftleft(2L, cut) - 1)")
    ).filter("days != 0")
    return masked.selectExpr(
        "key", "date_add(first_day, length(bin(days)) - 1) AS date", *CODE_COLUMNS
    )
