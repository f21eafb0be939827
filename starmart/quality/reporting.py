"""Audits of district reports for duplicates, gaps and inconsistent totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, FEED_COLUMNS, REPORT_KEY, STATUS_COLUMNS
from starmart.functions.counts import row_sum
from starmart.operators.attendance import explode_day_bitmap, build_monthly_bitmaps
from starmart.operators.keyed import top_per_key
from starmart.operators.totals import filter_dated_rows, label_period
from starmart.runtime import materialize
from starmart.star import DISTRICT, LEVELS, MONTH, PROVINCE


def find_duplicate_reports(feed: DataFrame) -> DataFrame:
    """Find district-days with multiple rows, with their version count and the overcount from exact duplicates."""
    value_columns = [name for name in FEED_COLUMNS if name not in REPORT_KEY]
    versions = (
        filter_dated_rows(feed, [DISTRICT])
        .groupBy("district_id", "date", *value_columns)
        .count()
    )
    daily_stats = versions.groupBy("district_id", "date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        F.sum((F.col("count") - 1) * row_sum(CASE_COLUMNS)).alias("overcount"),
    )
    return daily_stats.filter("row_count > 1")


def check_headline_totals(feed: DataFrame) -> DataFrame:
    """Count how often each headline total equals the sum of its case columns, per province and month.

    A row with a null in any of the four counts is classified as unknown rather than as a mismatch.
    """

    def build_check_sql(status: str, detail_columns: tuple[str, ...]) -> str:
        difference = f"{status} - ({' + '.join(detail_columns)})"
        return f"""struct(
            '{status}' AS status_name,
            count_if({difference} = 0) AS matching_rows,
            count_if({difference} != 0) AS differing_rows,
            count_if({difference} IS NULL) AS unknown_rows,
            coalesce(sum({difference}), 0) AS net_difference)"""

    checks = F.array(
        *[F.expr(build_check_sql(*status)) for status in STATUS_COLUMNS.items()]
    ).alias("tallies")
    monthly = (
        filter_dated_rows(feed, [PROVINCE])
        .groupBy("province_id", MONTH.start(F.col("date")).alias("date"))
        .agg(checks)
    )
    return label_period(monthly, MONTH).select(
        "province_id", "month", F.inline("tallies")
    )


def find_reporting_gaps(feed: DataFrame, min_days: int = 3) -> DataFrame:
    """Find reporting gaps of at least ``min_days`` between a district's first report and the feed's last date."""
    bitmaps = materialize(build_monthly_bitmaps(feed, [DISTRICT]))
    # Keep only the edges of each run: a day between two reported days cannot border a gap.
    edges = explode_day_bitmap(
        bitmaps.withColumn(
            "edges", F.expr("days & ~(shiftleft(days, 1) & shiftright(days, 1))")
        ),
        "edges",
    )
    feed_end = F.lit(edges.agg(F.max("date").cast("string")).first()[0]).cast("date")
    next_report = F.lead("date").over(Window.partitionBy("district_id").orderBy("date"))
    run_ends = edges.withColumn("next_report", next_report).filter(
        "getbit(days, offset + 1) = 0"
    )
    gaps = run_ends.select(
        "district_id",
        F.date_add("date", 1).alias("gap_start"),
        F.coalesce(F.date_sub("next_report", 1), feed_end).alias("gap_end"),
        F.isnull("next_report").alias("still_open"),
    )
    missing_days = (F.datediff("gap_end", "gap_start") + 1).alias("missing_days")
    gaps_with_length = gaps.select(
        "district_id", "gap_start", "gap_end", missing_days, "still_open"
    )
    return gaps_with_length.filter(F.col("missing_days") >= min_days)


def sample_reports(feed: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Take a stratified sample for manual review: ``size`` uniformly chosen district-days per province and month.

    District-days are ranked by a hash of their key, so the sample depends on ``seed`` but not on row order,
    duplicates or partitioning.
    """
    strata = ["province_id", "first_day"]
    bitmaps = build_monthly_bitmaps(feed, LEVELS)
    key_hash = F.xxhash64(F.lit(seed), "province_id", "district_id", "date")
    sampled = top_per_key(
        explode_day_bitmap(bitmaps),
        strata,
        [key_hash, F.col("district_id"), F.col("date")],
        size,
        "draw",
    )
    populations = bitmaps.groupBy(*strata).agg(
        F.sum(F.bit_count("days")).alias("population")
    )
    return sampled.join(populations, strata).select(
        "province_id",
        MONTH.label(F.col("first_day")).alias("month"),
        "draw",
        "district_id",
        "date",
        "population",
    )
