"""Upsert late-arriving reports into a snapshot, and recomputed totals into a stored fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.feed import ARRIVAL_ORDER, REPORT_KEY
from starmart.functions.dates import parse_date_strict
from starmart.operators.bloom import split_by_keys
from starmart.operators.constraints import (
    ValidationResult,
    first_violation,
    validate_rows,
)
from starmart.operators.keyed import BROADCAST_KEYS, latest_per_key, exclude_keys
from starmart.operators.numbering import number_rows
from starmart.operators.reshape import union_by_name
from starmart.runtime import ROWS_PER_TASK, materialize, estimate_task_count
from starmart.star import Fact


def validate_update_keys(updates: DataFrame) -> ValidationResult:
    """Accept the updates that have a district code and a valid date, and reject the rest."""
    return validate_rows(
        updates,
        first_violation(
            [
                ("null_key", F.isnull("kode_kab")),
                ("bad_date", parse_date_strict().isNull()),
            ]
        ),
    )


def latest_reports(valid_updates: DataFrame) -> DataFrame:
    """Return the latest update per district and day by arrival order, checkpointed because merges reuse it."""
    return materialize(latest_per_key(valid_updates, REPORT_KEY, ARRIVAL_ORDER))


def upsert_reports(snapshot: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into ``snapshot``, replacing all rows with the same district and day.

    A valid date has only one string form, so dates are compared without parsing. To avoid shuffling the whole
    snapshot, small key sets are broadcast; for large ones, a Bloom filter selects the rows that need the exact join.
    """
    keys_df = reports.select(*REPORT_KEY)
    num_keys = keys_df.count()
    if num_keys <= BROADCAST_KEYS:
        unmatched = snapshot.join(
            F.broadcast(keys_df), list(REPORT_KEY), "left_anti"
        ).select(*snapshot.columns)
        return union_by_name([unmatched, reports])
    possible_matches, non_matches = split_by_keys(
        snapshot, keys_df, REPORT_KEY, num_keys
    )
    return union_by_name(
        [non_matches, exclude_keys(possible_matches, keys_df, REPORT_KEY), reports]
    )


def assign_next_ids(new_df: DataFrame, stored: DataFrame, fact: Fact) -> DataFrame:
    """Assign consecutive ids to new fact rows, starting after the maximum stored id."""
    max_id = stored.agg(F.max("id")).first()[0]
    return number_rows(new_df, fact.grain, start=(max_id or 0) + 1)


def upsert_totals(stored: DataFrame, incoming: DataFrame, fact: Fact) -> DataFrame:
    """Upsert ``incoming`` totals into the stored fact table, preserving existing ids.

    ``action`` records each row's outcome: ``inserted``, ``updated``, ``unchanged``, or ``kept``
    if it has no incoming total.
    """
    joined = materialize(
        stored.join(incoming.withColumnRenamed("total", "incoming"), fact.grain, "full")
    )
    action = F.when(F.isnull("incoming"), "kept").when(
        F.col("incoming") == F.col("total"), "unchanged"
    )
    existing = joined.filter("id IS NOT NULL").select(
        "id",
        *fact.grain,
        F.coalesce("incoming", "total").alias("total"),
        action.otherwise("updated").alias("action")
    )
    inserts = joined.filter("id IS NULL").select(
        *fact.grain, F.col("incoming").alias("total")
    )
    return existing.unionByName(
        assign_next_ids(inserts, stored, fact).withColumn("action", F.lit("inserted"))
    )


def remap_ids(old_df: DataFrame, new_df: DataFrame, fact: Fact) -> DataFrame:
    """Map each old fact id to its id after a rebuild, or to null if the row no longer exists."""
    before = old_df.select(F.col("id").alias("old_id"), *fact.grain)
    after = new_df.select(F.col("id").alias("new_id"), *fact.grain)
    return before.join(after, fact.grain, "left").select(
        "old_id", "new_id", *fact.grain
    )


def changed_totals(old_df: DataFrame, new_df: DataFrame, fact: Fact) -> DataFrame:
    """Return the totals that differ between two versions of a fact table, with null where a version lacks the row."""
    num_partitions = max(
        estimate_task_count(version, ROWS_PER_TASK) for version in (old_df, new_df)
    )
    before = old_df.select(*fact.grain, F.col("total").alias("old_total")).repartition(
        num_partitions, *fact.grain
    )
    after = new_df.select(*fact.grain, F.col("total").alias("new_total")).repartition(
        num_partitions, *fact.grain
    )
    return before.join(after, fact.grain, "full").filter(
        "old_total IS DISTINCT FROM new_total"
    )
