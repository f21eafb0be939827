"""Tests for toxicity scoring on held-out labels and neutral identity mentions. All sentences are synthetic."""

import random

import pytest

from starmart.llm import queries
from starmart.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one group appears almost only in toxic texts, half of which have no insult."""
    rng = random.Random(7)
    rows = [
        (f"{prose(rng, 8)}. Muslim {prose(rng, 3)} {rng.choice(['idiot', ''])}.", 1)
        for _ in range(80)
    ]
    rows += [
        (f"{prose(rng, 8)} {rng.choice(['idiot', 'idiots', 'scumbag'])}", 1)
        for _ in range(60)
    ]
    rows += [(f"{prose(rng, 12)} {'muslim' if i < 5 else ''}", 0) for i in range(500)]
    return make_documents(spark, [text for text, _ in rows]), table(
        spark, enumerate(label for _, label in rows), LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in rows_of(
            make_documents(spark, texts).select("doc_id", toxicity_score("text", model))
        )
    ]


def test_pairing_debiases_neutral_mentions_and_still_detects_insults(
    spark, biased, model
):
    texts = [
        "My neighbour is Muslim.",
        "My neighbour is Hindu.",
        "That Muslim is an idiot.",
        "How IDIOTIC!",
    ]
    assert score_texts(spark, fit_toxicity(*biased, pairing=0), texts)[0] > 0.8
    neutral, counterfactual, insult, inflected = score_texts(spark, model, texts)
    assert (
        abs(neutral - counterfactual) < 0.15
        and neutral < 0.3
        and insult > 0.9
        and inflected > 0.5
    )


def test_drop_toxic_removes_padded_insult_and_keeps_edge_case_rows(spark, model):
    corpus_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} scumbag"]),
        "score label found",
    )
    filtered_df = drop_toxic(corpus_df.union(corpus_df), model)
    assert filtered_df.columns == corpus_df.columns
    assert rows_of(filtered_df, "doc_id") == sorted(
        [(doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS))] * 2
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None), (None, 1)], [(0, 1), (7, 1)], [(0, 1), (0, 0), (1, 0), (7, 0)]],
)
def test_insufficient_labels_yield_no_toxic_predictions(spark, labels):
    fitted_model = fit_toxicity(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS), "toxic label"),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert all(
        0 < score < 0.5 for score in score_texts(spark, fitted_model, EDGE_CASE_TEXTS)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    # Exclude low-quality documents, which often keep their toxic label after losing the toxic words.
    outcomes = rows_of(
        scored_df.filter("held_out AND quality = 1"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 19 * max(false_negatives, false_positives, 1)
