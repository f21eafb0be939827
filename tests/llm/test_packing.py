"""Test tokenization and packing against the reference tokenizer and best-fit decreasing. All texts are synthetic."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import (
    PackingPattern,
    assemble_sequences,
    pack_pieces,
    plan_patterns,
)
from starmart.llm.tokens import ID_DTYPE, tokenize_into_pieces, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(
    documents: list[tuple[int, str | None]], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_DTYPE
        )
        for piece, (start, stop) in enumerate(
            itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=None)
        gaps.append((capacity if gap is None else gaps.pop(gaps.index(gap))) - length)
    return len(gaps)


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(8)
    fragments = [
        *"   \n\u00a0\u2003\u0085\x1caé€😀",
        "The",
        "'s",
        "12",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "piece start length ids"
    ).coalesce(2)
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path(name), 2, 16)
    assert rows_of(pieces_df) == expected_pieces(list(enumerate(texts)), name, 16)


def test_sample_documents_pack_at_least_as_tightly_as_best_fit(spark, sample_dir):
    documents = rows_of(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    pieces = expected_pieces(documents, "byte_bpe_50k.json", 1024)
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    assert count_gapless_sequences(packed_df, 1024) <= reference_best_fit(
        [piece[3] for piece in pieces], 1024
    )


def test_assembled_sequences_preserve_every_piece(spark):
    docs_df = make_documents(spark, ["a b c", None, "one two " * 9, "a b c"]).coalesce(
        1
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path(), 2, 8)
    unpacked = [
        (doc_id, ids[4 * (stop - length) : 4 * stop])
        for _, ids, doc_ids, lengths in assemble_sequences(
            pack_pieces(pieces_df, 8)
        ).collect()
        for doc_id, length, stop in zip(doc_ids, lengths, itertools.accumulate(lengths))
    ]
    assert sorted(unpacked) == rows_of(pieces_df, "doc_id", "ids")


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 40)
    packed_counts = Counter()
    for lengths, repeats in patterns:
        assert 0 < sum(lengths) <= 40 and repeats > 0
        packed_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed_counts == histogram and len(patterns) <= 4 * len(histogram)


def test_singles_pairs_and_triples_fill_gaps_left_by_best_fit():
    assert plan_patterns({6: 3, 4: 2}, 10) == [
        PackingPattern((6, 4), 2),
        PackingPattern((6,), 1),
    ]
    assert plan_patterns({4: 2, 3: 4}, 10) == [PackingPattern((4, 3, 3), 2)]
    assert plan_patterns({7: 4, 3: 2, 4: 2}, 21) == [
        PackingPattern((7, 7, 7), 1),
        PackingPattern((7, 4, 4, 3, 3), 1),
    ]
    assert plan_patterns({5: 6, 4: 18}, 17) == [PackingPattern((5, 4, 4, 4), 6)]
    assert reference_best_fit([5] * 6 + [4] * 18, 17) == 7


def test_duplicate_rows_conflicting_columns_and_invalid_lengths(spark):
    pieces_df = with_conflicting_columns(
        table(spark, [(1, 0, 3)] * 6 + [(None, None, 1)] * 2, PIECES_SCHEMA),
        "sequence_id offset count",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.count() == 8 and count_gapless_sequences(packed_df, 10) == 2
    assert queries.sequence_layout(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )
