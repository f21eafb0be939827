"""Tests that joins which avoid shuffling wide rows match standard joins."""

import pytest

from starmart.llm import sieve, tables
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows_of


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    df = with_conflicting_columns(
        spark.range(100_000).selectExpr("int(id) AS id"), "number bit bitmap"
    )
    candidate_df, unmatched_df = sieve.split_by_bloom_filter(
        df, spark.range(20_000), "id", 20_000
    )
    true_positives, false_positives = candidate_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert candidate_df.columns == unmatched_df.columns == df.columns
    assert (
        true_positives == 20_000
        and false_positives < 1600
        and unmatched_df.count() == 80_000 - false_positives
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_rows", "sifted_keys"), [(10, 10), (-1, 10), (-1, -1)]
)
def test_all_join_strategies_match_standard_join(
    spark, monkeypatch, how, broadcast_rows, sifted_keys
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(sieve, "MOST_KEYS", sifted_keys)
    left_df = table(
        spark,
        [("a", 1), ("a", 1), (None, 2), ("b", 3), ("c", None)],
        "text string, id int",
    )
    right_df = table(
        spark, [(1, 7), (1, 8), (2, None), (4, 9), (None, 0)], "id bigint, value bigint"
    )
    joined_df = tables.join_with_minimal_shuffle(left_df, right_df, "id", how)
    assert (
        joined_df.columns
        == ["text", "id", "value"][: 3 if how in ("inner", "left") else 2]
    )
    assert rows_of(joined_df) == rows_of(
        left_df.join(right_df, "id", how), *joined_df.columns
    )


def test_anti_join_with_empty_right_side_keeps_all_rows(spark, without_broadcasts):
    assert (
        tables.join_with_minimal_shuffle(
            spark.range(5), spark.range(0), "id", "left_anti"
        ).count()
        == 5
    )
