"""Referential integrity and consistency checks for the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, CASES
from starmart.functions.counts import sum_aggregates
from starmart.operators.constraints import first_violation
from starmart.operators.dimensions import distinct_places, build_place_dimension
from starmart.operators.facts import fact_totals
from starmart.operators.keyed import join_lookup
from starmart.operators.reshape import union_by_name, unpivot_cases
from starmart.operators.totals import filter_dated_rows, label_period
from starmart.runtime import materialize
from starmart.star import DISTRICT, MONTH, MONTHLY_DISTRICT, NAME_LENGTH, Fact


def count_distinct_totals(feed: DataFrame, fact: Fact = MONTHLY_DISTRICT) -> DataFrame:
    """Count the fact rows for each distinct total, to help spot implausible values."""
    return fact_totals(feed, fact).groupBy("total").agg(F.count("*").alias("fact_rows"))


def find_orphan_keys(
    fact: DataFrame, districts: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Find orphaned foreign keys in a district fact table and the district dimension.

    Rows are aggregated by key before the join, so a heavily referenced key contributes only one row.
    """

    def count_references(df: DataFrame, column: str, relationship: str) -> DataFrame:
        non_null = df.filter(F.isnotnull(column))
        by_key = non_null.groupBy(
            F.lit(relationship).alias("link"),
            F.col(column).cast("bigint").alias("missing_id"),
        )
        return by_key.agg(F.count("*").alias("row_count"))

    def find_unmatched_keys(
        df: DataFrame, dimension: DataFrame, column: str, relationship: str
    ) -> DataFrame:
        dimension_keys = dimension.select(F.col(column).alias("missing_id"))
        return count_references(df, column, relationship).join(
            dimension_keys, "missing_id", "left_anti"
        )

    is_known_case = F.col("missing_id").isin(*[case.case_id for case in CASES])
    return union_by_name(
        [
            count_references(fact, "case_id", "fact_case").filter(~is_known_case),
            find_unmatched_keys(fact, districts, "district_id", "fact_district"),
            find_unmatched_keys(
                districts, provinces, "province_id", "district_province"
            ),
        ]
    )


def find_stale_districts(
    feed: DataFrame, districts: DataFrame, max_inactive_days: int = 60
) -> DataFrame:
    """Find districts whose stored dimension row is missing or stale. Insert-only loads never update stale rows.

    ``finding`` is the first that applies: ``missing`` if the district is not in the dimension; ``silent`` if it has
    no valid date or its latest is more than ``max_inactive_days`` before the feed's; or ``moved`` or ``renamed``,
    based on its latest report with a province and a name within the length limit.
    """
    variants = (
        filter_dated_rows(feed)
        .groupBy("kode_kab", "kode_prov", "nama_kab")
        .agg(F.max("date").alias("date"))
    )
    sort_key = F.struct(-F.unix_date("date"), "kode_prov", "nama_kab")
    is_valid = F.isnotnull("kode_prov") & (F.length("nama_kab") <= NAME_LENGTH)
    latest = materialize(
        variants.groupBy(F.col("kode_kab").alias("district_id")).agg(
            F.min(F.when(is_valid, sort_key))["kode_prov"].alias(
                "reported_province_id"
            ),
            F.min(F.when(is_valid, sort_key))["nama_kab"].alias("reported_name"),
            F.max("date").alias("last_reported"),
        )
    )
    last_day = F.unix_date("last_reported")
    feed_end = latest.agg(F.max(last_day)).first()[0] or 0
    stored = districts.selectExpr(
        "district_id",
        "province_id AS stored_province_id",
        "district_name AS stored_name",
    )
    joined = stored.join(
        latest.filter("district_id IS NOT NULL"), "district_id", "full"
    )
    finding = first_violation(
        [
            ("missing", F.isnull("stored_name")),
            ("silent", last_day.isNull() | (last_day < feed_end - max_inactive_days)),
            (
                "moved",
                F.expr(
                    "reported_province_id IS NOT NULL AND NOT stored_province_id <=> reported_province_id"
                ),
            ),
            ("renamed", F.expr("stored_name != reported_name")),
        ]
    )
    return joined.select(
        "district_id", finding.alias("finding"), *joined.columns[1:]
    ).filter("finding IS NOT NULL")


def reconcile_levels(feed: DataFrame) -> DataFrame:
    """Find monthly province totals that differ from the district totals rolled up through the dimension.

    Mismatches occur when rows lack a province or district code, or when a district has moved between provinces.
    """
    dimension = build_place_dimension(
        distinct_places(feed, [DISTRICT]), DISTRICT
    ).accepted
    parents = dimension.selectExpr("district_id AS kode_kab", "province_id AS parent")
    month = MONTH.start(F.col("date")).alias("date")
    totals = (
        filter_dated_rows(feed)
        .groupBy("kode_prov", "kode_kab", month)
        .agg(*sum_aggregates(CASE_COLUMNS))
    )
    with_parents = join_lookup(totals, parents, ["kode_kab"], "left")
    province_pair_totals = with_parents.groupBy("kode_prov", "parent", "date").agg(
        *sum_aggregates(CASE_COLUMNS)
    )

    # Attribute each total once to the reported province and once to the district's parent in the dimension.
    contributions = unpivot_cases(
        province_pair_totals, ["kode_prov", "parent", "date"]
    ).selectExpr(
        "case_id",
        "date",
        "stack(2, kode_prov, total, 0L, parent, 0L, total) AS (province_id, province_total, district_total)",
    )
    grouped = contributions.filter("province_id IS NOT NULL").groupBy(
        "province_id", "case_id", "date"
    )
    comparison = label_period(
        grouped.agg(*sum_aggregates(["province_total", "district_total"])), MONTH
    )
    return comparison.withColumn(
        "difference", F.expr("province_total - district_total")
    ).filter("difference != 0")
