"""Tests for the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.boosting import fit_trees
from starmart.llm.text import (
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    iter_block_slices,
    distinct_shingles,
    hash_values,
    split_words,
)
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aB \n\x0b\x00,É\u00a0", max_size=25), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_tokenization(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for separators, pattern in [
        (WHITE_SPACE, r"[^ \t-\r]+"),
        (NOT_ALPHANUMERIC, r"[^\x00-/:-`{-\x7f]+"),
    ]:
        values, offsets = split_words(sliced, separators)
        actual = [
            [word.decode() for word in values[start:stop].to_pylist()]
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [words_of(text, pattern) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_are_deduplicated_and_never_span_texts(texts, width):
    values, offsets = split_words(pa.array(texts, pa.string()))
    shingle_counts = np.diff(distinct_shingles(hash_values(values), offsets, width)[1])
    for count, words in zip(shingle_counts, map(words_of, texts)):
        assert count == len(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )


@given(st.lists(st.integers(0, 30), max_size=20))
def test_block_slices_cover_all_rows_within_size_limit(sizes):
    blocks = [
        sizes[block_slice]
        for block_slice in iter_block_slices(np.array(sizes, int), 10)
    ]
    assert sum(blocks, []) == sizes and all(
        block and sum(block[:-1]) < 10 for block in blocks
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_trees(features[:, :3000], labels[:3000], trees=30)
    assert ((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95
