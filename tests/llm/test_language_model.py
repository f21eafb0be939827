"""Test the hidden Markov language model using path enumeration, reference token counts and held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language_model import fit_and_score, score_texts
from starmart.llm.markov import HiddenMarkov, expected_counts, log10_likelihoods
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of


def assert_counts_are_exact(
    scores_df, rows: list[tuple[int, str | None, bool]]
) -> None:
    counts = Counter(
        token
        for _, text, held_out in rows
        if not held_out
        for token in [*words_of(text), None]
    )
    total, expected = counts.total(), []
    for doc_id, text, held_out in rows:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    actual = rows_of(scores_df)
    assert [row[:5] for row in actual] == [row[:5] for row in sorted(expected)]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in sorted(expected)], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_forward_backward_matches_sum_over_all_state_paths():
    dirichlet = np.random.default_rng(3).dirichlet
    model = HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 2]]
    log_likelihoods = []
    counts = HiddenMarkov(*map(np.zeros_like, model))
    for symbols in sequences:
        paths = [
            np.array(path) for path in itertools.product(range(3), repeat=len(symbols))
        ]
        param_indices = [
            (path[0], (path[:-1], path[1:]), (symbols, path)) for path in paths
        ]
        path_probs = [
            math.prod(probs[index].prod() for probs, index in zip(model, indices))
            for indices in param_indices
        ]
        log_likelihoods.append(math.log10(sum(path_probs)))
        for indices, path_prob in zip(param_indices, path_probs):
            for param_counts, index in zip(counts, indices):
                np.add.at(param_counts, index, path_prob / sum(path_probs))
    batch = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert log10_likelihoods(model, *batch) == pytest.approx(log_likelihoods, rel=1e-12)
    assert np.vstack(expected_counts(model, *batch)) == pytest.approx(
        np.vstack(counts), rel=1e-5
    )


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    documents = rows_of(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    scores_df = spark.createDataFrame(
        queries.language_scores(spark, medium_dir).toArrow()
    )
    assert_counts_are_exact(
        scores_df,
        [
            (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
            for doc_id, text in documents
        ],
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.3
    )


def test_edge_case_and_duplicate_rows_score_consistently_across_frequent_token_limits(
    spark,
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        *(prose(rng, 50) for _ in range(20)),
    ]
    rows = [(i % 30, text, i % 3 == 0) for i, text in enumerate(texts)] + [
        (1, texts[-1], False)
    ] * 2
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, aside boolean"),
        "row token score held_out",
    )
    results = [
        fit_and_score(
            docs_df,
            F.col("aside"),
            states=2,
            iterations=1,
            own_symbols=5,
            listed_tokens=limit,
        )[1].toArrow()
        for limit in (5, 100_000)
    ]
    assert_counts_are_exact(spark.createDataFrame(results[0]), rows)
    assert sorted(results[0]["score"].to_pylist()) == pytest.approx(
        sorted(results[1]["score"].to_pylist()), rel=1e-6
    )


def test_hidden_states_learn_languages_and_probabilities_are_normalized(spark):
    rng = random.Random(2)
    languages = [["ba", "de"], ["xo", "zu"]]
    texts = [prose(rng, 200, languages[i % 2]) for i in range(300)]
    model, _ = fit_and_score(
        make_documents(spark, texts),
        F.lit(False),
        states=4,
        iterations=3,
        own_symbols=10,
    )
    words_a = texts[0].split()
    words_b = texts[1].split()
    concatenated = " ".join(words_a + words_b)
    interleaved = " ".join(itertools.chain(*zip(words_a, words_b)))
    (_, base_score, score), (_, interleaved_base_score, interleaved_score) = rows_of(
        score_texts(make_documents(spark, [concatenated, interleaved]), model),
        "doc_id",
        "base_score",
        "score",
    )
    assert (
        base_score == pytest.approx(interleaved_base_score)
        and score > interleaved_score + 50
    )
    vocabulary = model.vocabulary
    assert (
        vocabulary.mass.sum()
        == vocabulary.total + vocabulary.distinct + len(vocabulary.mass) - 10
    )
    assert model.chain.emission.sum(axis=0) == pytest.approx(1)
    assert model.chain.transition.sum(axis=1) == pytest.approx(1)


def test_empty_training_set(spark):
    model, scores_df = fit_and_score(
        make_documents(spark, []), F.lit(False), iterations=1
    )
    assert scores_df.isEmpty()
    assert rows_of(
        score_texts(make_documents(spark, ["a b"]), model).drop("score")
    ) == [(0, 3, 0, 0, 0.0)]
