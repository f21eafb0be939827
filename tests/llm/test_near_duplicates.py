"""Test near-duplicate grouping against brute-force pairwise comparison. All texts are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import hyperminhash
from starmart.llm.linking import link_groups
from starmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from starmart.llm.prefix_filter import find_candidate_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import MANY_PARTITIONS, rows_of, settings


def find_components(num_nodes: int, links) -> list[int]:
    roots = np.arange(num_nodes)
    for pair in links:
        low, high = sorted(roots[list(pair)])
        roots[roots == high] = low
    return roots.tolist()


def brute_force(texts: list[str | None], percent: int) -> list[tuple]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        )

    tokenized = map(words_of, texts)
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    links = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(find_components(len(shingles), links))
    ]


def build_sketches(*word_ranges: range) -> pa.Array:
    return hyperminhash.sketch_texts(
        pa.array([" ".join(map(str, words)) for words in word_ranges]), 1
    ).field("sketch")


def unpack_sketches(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), hyperminhash.SKETCH_DTYPE)


def test_groups_match_brute_force(spark, without_broadcasts):
    rng = random.Random(4)
    original, chain_words, boundary_words = (
        prose(rng, num_words).split() for num_words in (120, 400, 104)
    )

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(len(original)), num_edits)
        return " ".join(
            f"new{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} more",
        "A  b",
        "a\nB",
        "a b c",
        "a b c d e",
        "a b c d",
    ]
    texts += [" ".join(original)] * 150 + [
        make_variant(rng.randint(1, 4)) for _ in range(400)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 7)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
        *(prose(rng, 60) for _ in range(50)),
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "node root group payload fingerprint kept set"
    )
    with settings(
        spark, {**MANY_PARTITIONS, "spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert rows_of(near_duplicate_groups(docs_df, percent=85)) == brute_force(
            texts, 85
        )


def test_keeps_one_document_per_group_despite_duplicate_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "a b"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), "kept row rows place"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and rows_of(
        deduplicated_df, "doc_id", "text"
    ) == [rows[0], *rows[3:]]


def test_empty_corpus(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("own_words", [12, 40])
def test_links_near_duplicates_but_not_pages_sharing_only_a_template(spark, own_words):
    rng = random.Random(own_words)
    template = prose(rng, 100)
    texts = [f"{template} page{i} {prose(rng, own_words)}" for i in range(2000)]
    texts += [f"{texts[7]} more", texts[8].partition(" ")[2]]
    links_df = find_candidate_links(
        table(spark, enumerate(texts), "node long, payload string"), 85, 5
    )
    assert rows_of(links_df) == [(2000, 7), (2001, 8)]


@pytest.mark.parametrize("ranked_shingles", [0, 10_000])
def test_prefix_filter_has_no_false_negatives_regardless_of_shingle_order(
    spark, ranked_shingles
):
    rng = random.Random(5)
    spans = [
        (group * 100 + rng.randrange(6), rng.randint(18, 28))
        for group in range(300)
        for _ in range(2)
    ]
    texts = [" ".join(map(str, range(start, start + size))) for start, size in spans]
    links_df = find_candidate_links(
        table(spark, enumerate(texts), "node long, payload string"),
        80,
        5,
        ranked_shingles,
    )
    expected = {
        (doc_id, root)
        for doc_id, _, root, is_root in brute_force(texts, 80)
        if not is_root
    }
    assert len(expected) > 30 and expected <= {
        (max(link), min(link)) for link in rows_of(links_df)
    }


def test_splitting_large_group_preserves_connected_components_with_few_links(spark):
    rng = random.Random(6)
    values = [rng.randrange(10) for _ in range(600)] + [
        rng.randrange(10, 250) for _ in range(70)
    ]

    def make_comparer(payloads: pa.Array):
        numbers = np.array([payload[0] for payload in payloads.to_pylist()])
        return lambda index, candidates: abs(numbers[candidates] - numbers[index]) <= 3

    rows = [(5, node, bytes([value])) for node, value in enumerate(values)]
    members_df = table(spark, rows, "group long, node long, payload binary")
    links = rows_of(link_groups(members_df, make_comparer, small_block_rows=30))
    all_pairs = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(values), 2)
        if abs(x - y) <= 3
    ]
    assert (
        find_components(len(values), links) == find_components(len(values), all_pairs)
        and len(links) < len(all_pairs) / 20
    )


@pytest.mark.parametrize("size", [20, 300, 5000])
def test_jaccard_estimates_are_unbiased_and_pairs_at_threshold_are_candidates(size):
    starts = range(0, 100 * size, size)
    packed = build_sketches(
        *(
            range(start, start + length)
            for start in starts
            for length in (size, size * 85 // 100)
        )
    )
    sketches = unpack_sketches(packed)
    may_be_similar = hyperminhash.sketch_comparer(packed, 0.85)
    band_keys = np.array(
        hyperminhash.band_keys(packed, hyperminhash.band_width(0.85, 1e-5)).to_pylist()
    )
    estimates = [
        hyperminhash.estimate_jaccard(sketches[i], sketches[[i + 1]])[0]
        for i in range(0, 200, 2)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.01)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all() and not (
        band_keys[:-2] == band_keys[2:]
    ).any()
    assert all(
        may_be_similar(i, np.array([i + 1, i - 1])).tolist() == [True, False]
        for i in range(0, 200, 2)
    )


def test_expected_collisions_match_observed_rate_for_disjoint_sets():
    registers = unpack_sketches(
        build_sketches(
            *(range(start, start + 2000) for start in range(0, 400_000, 2000))
        )
    )["registers"]
    collisions = (registers[:100, None] == registers[100:]) & (registers[100:] > 0)
    (expected,) = hyperminhash.expected_collisions(2000, np.array([2000]))
    assert collisions.sum(axis=2).mean() == pytest.approx(expected, rel=0.15)
