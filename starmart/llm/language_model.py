"""Train a hidden Markov language model on a corpus with Baum-Welch, and score texts with it.

A text is tokenized into words (split on ASCII whitespace, A to Z lowercased) plus one end token. The
states emit symbols. Each of the most frequent tokens has a dedicated symbol, and all other tokens are
hashed into shared symbols by prefix and suffix. Within a shared symbol, each token is weighted by its
training count plus one, and unseen tokens have a combined weight of one, so the model is a proper distribution.

The full token counts stay in a DataFrame. Only a bounded list of frequent tokens is sent to the tasks.
The remaining tokens are looked up with a join, which avoids skew because the list covers the hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.markov import HiddenMarkov, expected_counts, log10_likelihoods
from starmart.llm.tables import collect_most_frequent
from starmart.llm.text import (
    Words,
    iter_block_slices,
    sizes_to_bounds,
    to_binary_array,
    concat_bytes,
    to_list_array,
    mix64,
    to_struct_array,
    split_words,
    iter_text_slices,
    text_udf,
)
from starmart.runtime import write_and_reload

_SYMBOL_DTYPE = np.dtype("<u2")
_NUM_SHAPES = 1024
_MAX_LISTED_TOKEN_LENGTH = 64
_COUNT_BYTES, _LOOKUP_BYTES = 16 << 20, 8 << 20

# Training splits sequences at this many tokens to bound memory use. Scoring never splits them.
_TRAINING_SEQUENCE_LENGTH = 512
_TRAINING_BLOCK_SIZE = 1 << 17

# Each state's emissions are smoothed with this many pseudocounts, spread according to the corpus distribution.
_PRIOR_TOKENS = 2000.0


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics of the training corpus.

    ``counts`` (token, shape, count) holds every training token, with the end token stored as empty bytes.
    ``frequent`` holds the most frequent tokens with their ``symbol``, and ``mass`` is the total token weight
    per symbol.
    """

    counts: DataFrame
    total: int
    distinct: int
    frequent: pa.Table
    mass: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: HiddenMarkov


def fit_and_score(
    documents: DataFrame,
    held_out: Column,
    states: int = 12,
    iterations: int = 5,
    own_symbols: int = 4096,
    listed_tokens: int = 1 << 18,
) -> tuple[LanguageModel, DataFrame]:
    """Train on the ``documents`` (doc_id, text) for which ``held_out`` is not true, then score all documents.

    Returns the model and the rows described in :func:`score_texts`, with a ``held_out`` column added. The corpus
    is encoded once for all passes. Each of the ``iterations`` uses every training token, and duplicate rows
    are counted each time. ``listed_tokens`` limits the token list sent to tasks and does not affect results.
    With no training documents, every token is unseen and all symbols are equally likely.
    """
    if (
        not 0
        <= own_symbols
        <= min(listed_tokens, np.iinfo(_SYMBOL_DTYPE).max - _NUM_SHAPES)
    ):
        raise ValueError(
            "own_symbols must not exceed listed_tokens, and all symbols must fit 16 bits"
        )
    texts = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    vocabulary = _build_vocabulary(
        texts.filter(~F.col("held_out")), own_symbols, listed_tokens
    )
    encoded = _encode(texts, vocabulary)
    background_probs = vocabulary.mass / vocabulary.mass.sum()
    hmm = _init_hmm(background_probs, states)
    for _ in range(iterations):
        hmm = _reestimate(
            _sum_expected_counts(encoded.filter(~F.col("held_out")), hmm),
            background_probs,
        )
    model = LanguageModel(vocabulary, hmm)
    return model, _score(encoded, model, "doc_id", "held_out")


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text) with a trained model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under a unigram model with add-one smoothing) and ``score`` (log10 probability of the
    whole text under the model). A null or empty text contains only the end token. Duplicate rows are each scored.
    """
    return _score(
        _encode(documents.select("doc_id", "text"), model.vocabulary), model, "doc_id"
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split each text into words and append an empty end token."""
    words = split_words(texts)
    data, offsets = concat_bytes(words.values)
    offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    return Words(
        to_binary_array(data, offsets), words.bounds + np.arange(len(words.bounds))
    )


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Map each token to a shared symbol by hashing its first two bytes and its last byte."""
    data, bounds = concat_bytes(tokens)
    data = np.frombuffer(data + bytes(2), np.uint8)
    sizes = np.diff(bounds)
    affixes = np.zeros((len(tokens), 8), np.uint8)
    affixes[:, 0], affixes[:, 1] = data[bounds[:-1]] * (sizes > 0), data[
        bounds[:-1] + 1
    ] * (sizes > 1)
    affixes[:, 2] = data[bounds[1:] - 1] * (sizes > 0)
    return (mix64(affixes.view("<u8")[:, 0]) % _NUM_SHAPES).astype(np.int32)


def _build_vocabulary(
    texts: DataFrame, own_symbols: int, listed_tokens: int
) -> Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_slices(batch["text"], _COUNT_BYTES):
                tokens, counts = (
                    _tokenize(batch["text"][block]).values.value_counts().flatten()
                )
                yield pa.record_batch(
                    [tokens.cast(pa.binary()), _hash_token_shapes(tokens), counts],
                    ["token", "shape", "count"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token binary, shape int, count bigint"
    )
    counts = write_and_reload(
        partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
    )
    shape_stats = counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    shapes, totals, distinct_counts = np.array(shape_stats, np.int64).reshape(-1, 3).T
    frequent = collect_most_frequent(
        counts.filter(F.length("token") <= _MAX_LISTED_TOKEN_LENGTH),
        "token",
        listed_tokens,
    )

    symbols = frequent["shape"].to_numpy().copy()
    dedicated_mass = frequent["count"].to_numpy()[:own_symbols] + 1
    shape_mass = 1 + np.bincount(shapes, totals + distinct_counts, _NUM_SHAPES)
    shared_mass = shape_mass - np.bincount(
        symbols[:own_symbols], dedicated_mass, _NUM_SHAPES
    )
    symbols[:own_symbols] = _NUM_SHAPES + np.arange(len(dedicated_mass))
    frequent = frequent.select(["token", "count"]).append_column(
        "symbol", pa.array(symbols.astype(_SYMBOL_DTYPE))
    )
    return Vocabulary(
        counts,
        int(totals.sum()),
        int(distinct_counts.sum()),
        frequent,
        np.concatenate([shared_mass, dedicated_mass]),
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and materialize each text as its symbols, its listed tokens' log weight, and its unlisted tokens."""
    frequent = vocabulary.frequent

    def encode_block(block: pa.Array) -> pa.StructArray:
        tokens, bounds = _tokenize(block)
        vocab_indices = (
            pc.index_in(tokens, frequent["token"].cast(pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        unlisted_positions = np.flatnonzero(vocab_indices < 0)
        unlisted = tokens.take(unlisted_positions).cast(pa.binary())
        symbols = np.append(frequent["symbol"].to_numpy(), _SYMBOL_DTYPE.type(0))[
            vocab_indices
        ]
        symbols[unlisted_positions] = _hash_token_shapes(unlisted)
        return to_struct_array(
            n_tokens=np.diff(bounds),
            symbols=to_binary_array(symbols, bounds * _SYMBOL_DTYPE.itemsize).cast(
                pa.binary()
            ),
            listed_weight=np.add.reduceat(
                np.log10(np.append(frequent["count"], 0) + 1)[vocab_indices],
                bounds[:-1],
            ),
            unlisted=to_list_array(
                np.searchsorted(bounds, unlisted_positions, "right") - 1,
                unlisted,
                len(block),
            ),
        )

    return_type = (
        "n_tokens bigint, symbols binary, listed_weight double, unlisted array<binary>"
    )
    encoded = texts.withColumn(
        "text", text_udf(encode_block, return_type, _LOOKUP_BYTES)("text")
    )
    return write_and_reload(
        encoded.select(
            "*", "text.*", F.monotonically_increasing_id().alias("row")
        ).drop("text")
    )


def _init_hmm(background_probs: np.ndarray, states: int) -> HiddenMarkov:
    """Initialize sticky states with randomly perturbed emissions, so they quickly specialize by language and topic."""
    emission = background_probs[:, None] * np.random.default_rng(0).lognormal(
        size=(len(background_probs), states)
    )
    return HiddenMarkov(
        np.full(states, 1 / states),
        0.99 * np.eye(states) + 0.01 / states,
        emission / emission.sum(0),
    )


def _sum_expected_counts(encoded: DataFrame, hmm: HiddenMarkov) -> HiddenMarkov:
    """Run the E-step. Each partition accumulates a model-sized count matrix, and Spark sums the matrices by row."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    shape = np.vstack(hmm).shape

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, lengths = _unpack_symbols(batch["symbols"])
            num_chunks = -(-lengths // _TRAINING_SEQUENCE_LENGTH)
            chunk_lengths = np.full(num_chunks.sum(), _TRAINING_SEQUENCE_LENGTH)
            chunk_lengths[num_chunks.cumsum() - 1] = (
                lengths - (num_chunks - 1) * _TRAINING_SEQUENCE_LENGTH
            )
            bounds = sizes_to_bounds(chunk_lengths)
            for block in iter_block_slices(chunk_lengths, _TRAINING_BLOCK_SIZE):
                block_symbols = symbols[bounds[block.start] : bounds[block.stop]]
                counts += np.vstack(
                    expected_counts(hmm, block_symbols, chunk_lengths[block])
                )
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indices, *counts[row_indices].T], ["line", *state_cols]
        )

    partial_counts = encoded.select("symbols").mapInArrow(
        accumulate_counts,
        ", ".join(["line bigint", *(f"{s} double" for s in state_cols)]),
    )
    row_indices, *sums = (
        partial_counts.groupBy("line").sum(*state_cols).toArrow().columns
    )
    counts = np.zeros(shape)
    counts[row_indices.to_numpy()] = np.stack(
        [column.to_numpy() for column in sums], axis=1
    )
    return HiddenMarkov(
        counts[0], counts[1 : len(state_cols) + 1], counts[len(state_cols) + 1 :]
    )


def _reestimate(counts: HiddenMarkov, background_probs: np.ndarray) -> HiddenMarkov:
    """Run the M-step, with smoothing so that no text has zero probability."""
    start = counts.start + 0.1
    transition = counts.transition + 0.1
    emission = counts.emission + _PRIOR_TOKENS * background_probs[:, None]
    return HiddenMarkov(
        start / start.sum(),
        transition / transition.sum(1, keepdims=True),
        emission / emission.sum(0),
    )


def _unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = concat_bytes(column)
    return np.frombuffer(data, _SYMBOL_DTYPE), np.diff(bounds) // _SYMBOL_DTYPE.itemsize


def _score(
    encoded: DataFrame, model: LanguageModel, *passthrough_cols: str
) -> DataFrame:
    """Compute both scores as the sum of log10(count + 1) over the tokens plus a normalization term."""
    vocabulary = model.vocabulary
    scaled_hmm = model.chain._replace(
        emission=model.chain.emission / vocabulary.mass[:, None]
    )
    hmm_term_udf = text_udf(
        lambda block: pa.array(log10_likelihoods(scaled_hmm, *_unpack_symbols(block))),
        "double",
        4 << 20,
    )
    unlisted_stats = (
        encoded.select("row", F.explode("unlisted").alias("token"))
        .join(vocabulary.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(F.col("count") + 1)).alias("found_weight"),
        )
    )
    listed_count = (F.col("n_tokens") - F.size("unlisted")).alias("listed")
    partial_scores = encoded.select(
        *passthrough_cols,
        "row",
        "n_tokens",
        listed_count,
        "listed_weight",
        hmm_term_udf("symbols").alias("chain"),
    )
    log_weight = F.col("listed_weight") + F.coalesce("found_weight", F.lit(0))
    return partial_scores.join(unlisted_stats, "row", "left").select(
        *passthrough_cols,
        "n_tokens",
        (F.col("listed") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (
            log_weight
            - F.col("n_tokens")
            * float(np.log10(vocabulary.total + vocabulary.distinct + 1))
        ).alias("base_score"),
        (log_weight + F.col("chain")).alias("score"),
    )
