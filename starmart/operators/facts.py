"""Build fact tables from a wide feed: totals per place, case status and period, with sequential ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.feed import CASES, Case
from starmart.functions.counts import sum_aggregates
from starmart.operators.numbering import number_sorted
from starmart.operators.reshape import unpivot_cases
from starmart.operators.totals import filter_dated_rows, period_totals, sum_by_period
from starmart.star import DAY, Fact, Level, Period


def fact_totals(
    feed: DataFrame, fact: Fact, cases: Sequence[Case] = CASES
) -> DataFrame:
    """Compute a fact table's rows without assigning ids.

    Every reported place and period has a row for every case, including zero totals. Null counts are
    ignored, while negative counts and duplicate rows are included in the sums.
    """
    wide_df = period_totals(
        feed, [fact.level], fact.period, [case.status_detail for case in cases]
    )
    return unpivot_cases(
        wide_df, [fact.level.id_column, fact.period.column], cases
    ).select(*fact.grain, "total")


def build_fact(
    feed: DataFrame,
    fact: Fact,
    cases: Sequence[Case] = CASES,
    date_column: str = "tanggal",
) -> DataFrame:
    """Return the rows of :func:`fact_totals` with an ``id`` from 1 to n, ordered by place, case and period."""
    return build_facts(feed, fact.level, [fact.period], cases, date_column)[fact]


def build_facts(
    feed: DataFrame,
    level: Level,
    periods: Sequence[Period],
    cases: Sequence[Case] = CASES,
    date_column: str = "tanggal",
) -> dict[Fact, DataFrame]:
    """Build a level's fact tables for several periods with one scan of the feed and two shuffles in total.

    The first shuffle aggregates the feed at the finest grain. The second range-partitions by place,
    so each task can roll its sums up to the coarser periods and rank them locally.
    """
    count_columns = [case.status_detail for case in cases]
    base_totals = sum_by_period(
        filter_dated_rows(feed, [level], date_column),
        [level],
        common_grain(periods),
        count_columns,
    )
    ranked = _rank(
        _roll_up(
            base_totals.repartitionByRange(level.id_column),
            level,
            periods,
            count_columns,
        ),
        level,
    )
    facts = [Fact(level, period) for period in periods]
    return {
        fact: _unpivot_with_ids(ranked.filter(f"_grain = {index}"), fact, cases)
        for index, fact in enumerate(facts)
    }


def common_grain(periods: Sequence[Period]) -> Period:
    """Return a grain that can be rolled up to each of ``periods``."""
    candidates = (
        grain
        for grain in periods
        if all(grain == other or grain.unit in other.made_of for other in periods)
    )
    return next(candidates, DAY)


def _roll_up(
    base_totals: DataFrame,
    level: Level,
    periods: Sequence[Period],
    count_columns: Sequence[str],
) -> DataFrame:
    """Roll the totals up to each of ``periods``. ``_grain`` holds the index of each row's period."""
    if len(periods) == 1:
        return base_totals.withColumn("_grain", F.lit(0))
    starts = F.posexplode(
        F.array(*[period.start(F.col("date")) for period in periods])
    ).alias("_grain", "_start")
    keys = [level.id_column, "_grain", F.col("_start").alias("date")]
    return (
        base_totals.select("*", starts)
        .groupBy(*keys)
        .agg(*sum_aggregates(count_columns))
    )


def _rank(wide_df: DataFrame, level: Level) -> DataFrame:
    """Add each wide row's 0-based rank within its place and within its fact table."""
    date_window = Window.partitionBy("_grain", level.id_column).orderBy("date")
    place_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = wide_df.withColumns(
        {
            "_rank_in_place": F.row_number().over(date_window) - 1,
            "_periods": F.count("*").over(place_window),
        }
    )
    sorted_df = ranked.sortWithinPartitions("_grain", level.id_column, "date")
    return number_sorted(sorted_df, "_rank", start=0, series="_grain")


def _unpivot_with_ids(
    ranked: DataFrame, fact: Fact, cases: Sequence[Case]
) -> DataFrame:
    """Unpivot the cases and derive ids from the ranks, which avoids sorting the much larger unpivoted result.

    Each place gets a contiguous id range, subdivided by case, with one id per period that the place reported.
    """
    period = fact.period
    first_id = F.expr(f"(_rank - _rank_in_place) * {len(cases)} + _rank_in_place + 1")
    wide_df = ranked.withColumns(
        {"_first_id": first_id, period.column: period.label(F.col("date"))}
    )
    long_df = unpivot_cases(
        wide_df, ["_first_id", "_periods", fact.level.id_column, period.column], cases
    )
    case_ids = ", ".join(str(case.case_id) for case in sorted(cases))
    row_id = (
        f"_first_id + (array_position(array({case_ids}), case_id) - 1) * _periods AS id"
    )
    return long_df.selectExpr(row_id, *fact.grain, "total")
