"""Jobs that build fact tables from the full feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import CASES, Case
from starmart.operators.constraints import undated_rows
from starmart.operators.facts import build_facts, fact_totals
from starmart.operators.merge import remap_ids
from starmart.operators.reshape import union_by_name
from starmart.runtime import materialize, run_concurrently
from starmart.sinks.warehouse import Warehouse
from starmart.star import YEARLY_PROVINCE, Fact, Level

UNDATED = "undated_rows"


def load_facts(
    feed: DataFrame,
    warehouse: Warehouse,
    facts: Sequence[Fact],
    cases: Sequence[Case] = CASES,
) -> None:
    """Overwrite the given fact tables and quarantine rows with a missing or malformed date."""
    run_concurrently(
        warehouse.spark,
        partial(replace_facts, feed, warehouse, facts, cases),
        partial(quarantine_undated, feed, warehouse),
    )


def replace_facts(
    feed: DataFrame,
    warehouse: Warehouse,
    facts: Sequence[Fact],
    cases: Sequence[Case] = CASES,
    tag: str = "",
) -> None:
    """Build ``facts`` and overwrite each table atomically."""

    def load_level(level: Level) -> None:
        fact_dfs = build_facts(
            feed, level, [fact.period for fact in facts if fact.level == level], cases
        )
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse.load, fact.table, df, tag)
                for fact, df in fact_dfs.items()
            ],
        )

    run_concurrently(
        warehouse.spark,
        *[partial(load_level, level) for level in {fact.level for fact in facts}],
    )


def quarantine_undated(feed: DataFrame, warehouse: Warehouse, tag: str = "") -> None:
    """Overwrite the quarantine table for rows with a missing or malformed date."""
    warehouse.quarantine(UNDATED).replace(undated_rows(feed), tag)


def reload_with_id_map(feed: DataFrame, warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Reload a fact table, then write and return the mapping from old ids to new ids.

    A full load regenerates all ids, so one new period shifts the ids of every subsequent row.
    """
    previous = warehouse.read(fact.table)
    load_facts(feed, warehouse, [fact])
    id_map = warehouse.staging(f"{fact.name}_id_map")
    id_map.replace(remap_ids(previous, warehouse.read(fact.table), fact))
    return id_map.read()


def read_facts(
    warehouse: Warehouse, facts: Sequence[Fact], place: str = "geo_id"
) -> DataFrame:
    """Union fact tables into ``fact``, ``id``, a location id named by ``place``, ``case_id``, ``period`` and ``total``."""
    return union_by_name(
        warehouse.read(fact.table).selectExpr(
            f"'{fact.name}' AS fact",
            "id",
            f"{fact.level.id_column} AS {place}",
            "case_id",
            f"CAST({fact.period.column} AS STRING) AS period",
            "total",
        )
        for fact in facts
    )


def load_legacy_yearly_province(feed: DataFrame, warehouse: Warehouse) -> None:
    """Reproduce the legacy ``yearly_province`` load for migration reconciliation.

    The legacy loader wrote the row count plus one as the second column instead of a leading id, and bound
    columns by position. The province code therefore became the primary key, and all but the first row per
    province were skipped as key conflicts. Use :func:`load_facts` to build the correct table.
    """
    totals = materialize(fact_totals(feed, YEARLY_PROVINCE))
    misaligned = totals.select(
        "province_id",
        F.lit(totals.count() + 1).cast("bigint"),
        "case_id",
        "year",
        "total",
    )
    warehouse.insert_ignore(
        YEARLY_PROVINCE.table, misaligned, order=["case_id", "year"]
    )
