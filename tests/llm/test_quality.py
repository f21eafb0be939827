"""Test quality scores on held-out labels and the shrinkage of host and path priors. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.boosting import BoostedTrees
from starmart.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    site_columns,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

# Stub classifier based on word count: one word is low quality, two are neutral (0.5) and three are high quality.
LENGTH_MODEL = BoostedTrees(
    0.0, np.array([[-1, -1]]), np.log1p([[1.5, 2.5]]), np.array([[-12.0, 0, 0, 12]])
)
BAD, UNDECIDED, GOOD = "a", "a b", "a b c"


@pytest.fixture(scope="module")
def sites(spark):
    texts_by_site = {
        "good.example/a": [GOOD] * 60,
        "good.example/b": [GOOD] * 60,
        "good.example/new": [],
        "spam.example/a": [BAD] * 60,
        "spam.example/b": [BAD] * 40 + [GOOD],
        "spam.example/new": [],
        "mixed.example/articles": [GOOD] * 40,
        "mixed.example/tags": [BAD] * 40,
        "small.example/a": [BAD],
        "lone.example/a": [],
    }
    rows = [
        (f"https://{site}/page", text)
        for site, texts in texts_by_site.items()
        for text in [*texts, UNDECIDED]
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    pages_df = table(spark, rows_with_ids, "doc_id bigint, url string, text string")
    return with_conflicting_columns(pages_df, "host path score keep log_odds")


def test_neutral_text_falls_back_to_path_then_host_then_corpus_prior(sites):
    scores = score_quality(sites, LENGTH_MODEL, **site_columns(F.col("url"))).collect()
    neutral_scores = {
        row.host + row.path: row.score for row in scores if row.text_score == 0.5
    }
    corpus_mean = np.mean([row.text_score for row in scores])
    assert (
        neutral_scores["mixed.example/articles"] > 0.9
        and neutral_scores["mixed.example/tags"] < 0.1
    )
    assert (
        neutral_scores["good.example/new"] > 0.9
        and neutral_scores["spam.example/new"] < 0.1
    )
    assert neutral_scores["lone.example/a"] == pytest.approx(corpus_mean, abs=0.001)
    assert (
        neutral_scores["spam.example/a"]
        < 0.05
        < 0.3
        < neutral_scores["small.example/a"]
        < corpus_mean
    )


def test_confident_text_score_outweighs_low_site_prior(sites, without_broadcasts):
    filtered_df = drop_low_quality(sites, LENGTH_MODEL, **site_columns(F.col("url")))
    assert filtered_df.columns == sites.columns
    assert dict(filtered_df.groupBy("text").count().collect()) == {
        GOOD: 161,
        UNDECIDED: 5,
    }


def test_priors_shrink_to_corpus_mean_when_hosts_differ_only_by_chance(spark):
    texts = np.random.default_rng(0).choice([GOOD, BAD], 2000, p=[0.8, 0.2]).tolist()
    scores_df = score_quality(
        make_documents(spark, texts),
        LENGTH_MODEL,
        F.col("doc_id") % 100,
        F.col("doc_id") % 3,
    )
    min_prior, max_prior = scores_df.agg(
        F.min("path_prior"), F.max("path_prior")
    ).first()
    assert 0.72 < min_prior <= max_prior < 0.88


def test_held_out_accuracy(spark, medium_dir, tmp_path):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labels_df.filter("doc_id % 5 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    held_out_df = queries.quality_scores(spark, str(tmp_path)).join(
        labels_df.filter("doc_id % 5 = 0"), "doc_id"
    )
    outcomes = rows_of(held_out_df, "quality", "keep")
    assert (1, False) not in outcomes and outcomes.count(
        (0, False)
    ) >= 4 * outcomes.count((0, True)) + 1


def test_edge_case_rows_null_group_keys_and_missing_labels(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "source", F.when(F.col("doc_id") > 3, "a")
    )
    labels_df = table(
        spark, [(0, None), (None, 1), (99, 0)], "doc_id bigint, quality int"
    )
    model = fit_quality(docs_df, labels_df)
    scores_df = score_quality(
        docs_df.union(docs_df), model, "source", F.lit(None).cast("string")
    )
    assert rows_of(scores_df, "doc_id", "score", "keep") == sorted(
        [(doc_id, 0.5, True) for doc_id in range(len(EDGE_CASE_TEXTS))] * 2
    )
    assert score_quality(docs_df.limit(0), model, "source", "source").isEmpty()
