"""Test exact top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from starmart.llm import impact_search
from starmart.llm.impact_search import build_index, quantize_embeddings, search_top_k
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows_of

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("shard_rows, k", [(1000, 5), (4, 7)])
def test_results_match_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, shard_rows, k
):
    rng = np.random.default_rng(k)
    vectors = (
        rng.normal(0, 30, (200, 24)).astype(int).tolist()
        + rng.integers(-1, 2, (60, 3)).tolist()
    )
    vectors += [vectors[0]] * 130 + [
        [],
        [0] * 24,
        [5] * 30,
        [2**29 + 1, 1],
        [2**29 + 1, 2],
        [-(2**29), 7],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::9] + rows[-6:]
    index_df = build_index(
        with_conflicting_columns(
            table(spark, rows + rows[:3], VECTORS_SCHEMA), "shard block score"
        ),
        shard_rows,
    )
    result_df = search_top_k(
        index_df, table(spark, queries + queries[:2], VECTORS_SCHEMA), k, block_rows=20
    )
    assert rows_of(result_df) == brute_force(rows, queries, k)


def test_pruning_retains_top_k_and_leaves_few_candidates(spark):
    vectors = np.random.default_rng(0).normal(0, 32, (2000, 64)).astype(int)
    (row,) = (
        build_index(table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA))
        .toArrow()
        .to_struct_array()
    )
    impacts = [abs(segment["impact"]) for segment in row["segments"].as_py()]
    assert impacts == sorted(impacts, reverse=True)
    for query_index, is_candidate in impact_search._Shard(row)._possible_members(
        np.arange(20), vectors[:20], 5
    ):
        assert (
            is_candidate[np.argsort(-vectors @ vectors[query_index])[1:6]].all()
            and is_candidate.mean() < 0.13
        )


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
        (5, []),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            table(spark, rows, "vec_id bigint, embedding array<float>"), "vector"
        )
    )
    assert rows_of(vectors_df) == [(0, [128, -1]), (5, [])]
    assert rows_of(search_top_k(build_index(vectors_df), vectors_df, 5)) == [
        (0, 1, 5, 0),
        (5, 1, 0, 0),
    ]


def test_handles_empty_tables_and_raises_on_int64_overflow(spark):
    overflow_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    assert search_top_k(build_index(overflow_df.limit(0)), overflow_df, 5).isEmpty()
    assert search_top_k(build_index(overflow_df), overflow_df.limit(0), 5).isEmpty()
    with pytest.raises(PythonException, match="64 bits"):
        search_top_k(build_index(overflow_df), overflow_df, 5).collect()
