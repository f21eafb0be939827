"""Totals, shares and rankings across the geographic hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASE_COLUMNS, CASES, STATUS_COLUMNS
from starmart.functions.counts import safe_ratio, row_sum, sum_aggregates
from starmart.operators.keyed import top_per_key
from starmart.operators.reshape import explode_variants, unpivot_cases
from starmart.operators.totals import filter_dated_rows, period_totals
from starmart.runtime import materialize
from starmart.star import LEVELS, MONTH, PROVINCE, YEAR

DEATHS_SUFFIX = "_meninggal"


def pivot_statuses_by_province(
    fact: DataFrame, districts: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Roll up the monthly district fact table by province, with its name and one column per status.

    Districts without a known province are grouped under a null province and unknown cases under ``other``,
    so the columns always sum to the fact table's grand total.
    """
    case_id = F.col("case_id")
    predicates = {
        name: case_id.isin(*[c.case_id for c in CASES if c.status_name == name])
        for name in STATUS_COLUMNS
    }
    predicates["other"] = ~case_id.isin(*[case.case_id for case in CASES])
    per_district = fact.groupBy("district_id", "month").agg(
        *[
            F.sum(F.when(predicate, F.col("total"))).alias(name)
            for name, predicate in predicates.items()
        ]
    )
    per_province = (
        per_district.join(districts, "district_id", "left")
        .groupBy("province_id", "month")
        .agg(F.count("district_id").alias("districts"), *sum_aggregates(predicates))
    )
    with_names = per_province.join(provinces, "province_id", "left")
    return with_names.select(
        "province_id", "province_name", "month", "districts", *predicates
    )


def compute_subtotals(feed: DataFrame) -> DataFrame:
    """Compute status totals at the overall, province and district levels, by month, by year and for all time.

    The feed is aggregated once at the finest grain, and only those aggregates are expanded to the nine grains.
    """
    statuses = {name: row_sum(columns) for name, columns in STATUS_COLUMNS.items()}
    id_columns = [F.col(level.code).alias(level.id_column) for level in LEVELS]
    base_totals = (
        filter_dated_rows(feed)
        .groupBy(*id_columns, MONTH.start(F.col("date")).alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(amount).alias(name) for name, amount in statuses.items()]
        )
    )
    periods = F.explode(
        F.array(MONTH.label(F.col("date")), YEAR.label(F.col("date")), F.lit("all"))
    )
    keys = ["period", "province_id", "district_id"]
    level = F.when(F.grouping("province_id") == 1, "all").when(
        F.grouping("district_id") == 1, "province"
    )
    subtotals = (
        base_totals.withColumn("period", periods)
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(
            level.otherwise("district").alias("level"),
            *sum_aggregates(["row_count", *statuses])
        )
    )
    has_keys = "level = 'all' OR province_id IS NOT NULL AND (level = 'province' OR district_id IS NOT NULL)"
    return subtotals.filter(has_keys).select(
        "level", "province_id", "district_id", "period", "row_count", *statuses
    )


def rank_top_districts(feed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` districts by total per province, year and case, with their share of the group total.

    Only positive totals are included, and ties are broken by the lowest district code.
    """
    keys = ["province_id", "year", "case_id"]
    wide = materialize(period_totals(feed, LEVELS, YEAR))
    totals = unpivot_cases(wide, ["province_id", "year", "district_id"]).filter(
        "total > 0"
    )
    ranked = top_per_key(
        totals, keys, [F.desc("total"), F.col("district_id")], top_n, "position"
    )
    group_sums = totals.groupBy(*keys).agg(F.sum("total").alias("whole"))
    return ranked.join(group_sums, keys).selectExpr(
        *keys, "position", "district_id", "total", "total / whole AS share"
    )


def compute_death_shares(feed: DataFrame) -> DataFrame:
    """Compute deaths as a share of each status per province and month, along with the share across all provinces."""
    statuses = explode_variants(
        {
            "status_name": name,
            "deaths": F.col(name + DEATHS_SUFFIX),
            "cases": row_sum(columns),
        }
        for name, columns in STATUS_COLUMNS.items()
    )
    share = safe_ratio(F.col("deaths"), F.col("cases"))
    province_totals = materialize(period_totals(feed, [PROVINCE], MONTH))
    overall_totals = (
        province_totals.groupBy("month")
        .agg(*sum_aggregates(CASE_COLUMNS))
        .select("month", statuses)
    )
    # Safe to broadcast: three rows per calendar month, regardless of feed size.
    overall_shares = F.broadcast(
        overall_totals.select("month", "status_name", share.alias("overall_share"))
    )
    joined = province_totals.select("province_id", "month", statuses).join(
        overall_shares, ["month", "status_name"]
    )
    metrics = ["deaths", "cases", share.alias("share"), "overall_share"]
    return joined.select("province_id", "month", "status_name", *metrics)
