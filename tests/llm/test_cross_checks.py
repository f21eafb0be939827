"""Test the corpus queries that can be expressed in SQL against their reference SQL."""

import pytest

from starmart.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.near_duplicates, queries.nearest_vectors],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), queries.cross_check_sql(query.__name__), medium_dir
    )
