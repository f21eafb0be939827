"""Test the multi-pattern search against brute-force n-gram matching. All texts are synthetic."""

import random

import pytest

from starmart.llm.decontamination import drop_contaminated, find_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import rows_of

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + ngram_size]), set()).add(item_id)
    rows = []
    for doc_id, words in enumerate(words_of(text, WORD_PATTERN) for text in texts):
        spans = [
            (i, i + width)
            for width in range(1, ngram_size + 1)
            for i in range(len(words) - width + 1)
        ]
        matches = {
            span: ngram_index[ngram]
            for span in spans
            if (ngram := tuple(words[slice(*span)])) in ngram_index
        }
        matched_positions = sorted(
            {position for span in matches for position in range(*span)}
        )
        rows.append(
            (
                doc_id,
                len(words),
                matched_positions,
                sorted(set().union(*matches.values()) - {None}),
            )
        )
    return rows


@pytest.mark.parametrize("window, index_bytes", [(10, 10**6), (4, 10**6), (6, 500)])
def test_overlaps_match_brute_force_with_single_or_sharded_index(
    spark, window, index_bytes
):
    rng = random.Random(window)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é1"]) + rng.choice([" ", ", ", "-\n"])
            for _ in range(num_words)
        )

    items = [(i % 25, make_text(rng.randint(3, 16))) for i in range(30)]
    items += [
        (90, None),
        (91, " .. "),
        (92, "W77"),
        (93, "one two"),
        (None, "w5 w6 w7"),
        items[0],
        (94, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randint(0, 400)) for _ in range(40)),
        items[1][1],
        items[1][1],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "found hit_words item_ids"
    )
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    expected = brute_force(texts, items, window)
    assert (
        rows_of(find_overlaps(docs_df, benchmark_df, window, index_bytes)) == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, window, index_bytes)
    assert clean_df.columns == docs_df.columns and rows_of(clean_df, "doc_id") == [
        row[:1] for row in expected if not row[2]
    ]


def test_overlap_requires_full_ngram_within_one_document(spark):
    benchmark_df = table(spark, [(7, "a b c d e f g h i j k")], ITEMS_SCHEMA)
    docs_df = make_documents(
        spark,
        ["a b c d e", "f g h i j", "a b c d e f g h i x", "x B,c d e f g h i j K x"],
    ).coalesce(1)
    assert rows_of(find_overlaps(docs_df, benchmark_df), "hit_words") == [
        ([],),
        ([],),
        ([],),
        (list(range(1, 11)),),
    ]


def test_empty_tables(spark):
    assert rows_of(
        find_overlaps(make_documents(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA))
    ) == [(0, 2, [], [])]
    assert find_overlaps(
        make_documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
