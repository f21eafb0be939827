"""Toxicity classifier trained with a counterfactual fairness penalty on identity terms.

The model is a noisy OR. Each distinct word in a text adds its own weight and the weights of its prefixes to the
evidence, and the text is toxic with probability 1 - exp(-evidence). A single strong feature is sufficient, and
since weights are non-negative, benign padding cannot lower the score. Training adds a counterfactual pairing term
(Garg et al., 2019): sentences of a labelled text that mention an identity group are rewritten to mention another,
and the squared difference in evidence is added to the loss.

Feature extraction, counting and selection run in Spark. Only the selected features of a bounded sample are collected.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.counts import sum_aggregates
from starmart.llm.tables import sample_labelled_texts
from starmart.llm.text import (
    NOT_ALPHANUMERIC,
    hash_values,
    concat_bytes,
    to_list_array,
    mix64,
    to_struct_array,
    run_starts,
    split_words,
    iter_text_slices,
    text_udf,
)
from starmart.runtime import write_and_reload

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

# Lengths, in bytes, of the word prefixes used as features to cover inflected forms.
_STEM_SIZES = range(4, 11)

# Minimum log-likelihood ratio for a feature's association with toxicity to count as significant.
_MIN_SUPPORT = 3.0

# The L1 penalty favours one shared stem over many individual words; L2 spreads weight across equally predictive words.
_LASSO, _RIDGE = 1.5, 3.0
_SENTENCE = re.compile(r"[^.!?\n]+")


class ToxicityModel(NamedTuple):
    """Noisy-OR parameters. Evidence is ``leak`` plus the weights of each distinct word's hashed ``features``."""

    leak: float
    features: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 30.0,
    max_rows: int = 50_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses at most ``max_rows`` labelled texts, untruncated, and the ``max_features`` features most strongly associated
    with toxicity. ``pairing`` is the weight of the counterfactual penalty. Null labels are skipped and texts are
    deduplicated. Unless both classes are present, the model has no features and classifies no text as toxic.
    """
    sample = write_and_reload(
        sample_labelled_texts(documents, labels, "toxic", max_rows)
    )
    (features, clean_counts), swapper = _select_features(
        sample, max_features
    ), _IdentityTermSwapper(identity_terms)

    def extract_features(texts: pa.Array) -> pa.StructArray:
        mentions, counterfactuals = swapper.pairs(texts)
        variants = {"whole": texts, "mention": mentions, "twin": counterfactuals}
        return to_struct_array(
            **{
                name: to_list_array(*_find_features(variant, features), len(texts))
                for name, variant in variants.items()
            }
        )

    features_col = text_udf(
        extract_features, "whole array<int>, mention array<int>, twin array<int>"
    )("text")
    examples = sample.select(
        F.xxhash64("text").alias("order"), "label", features_col.alias("found")
    ).select(
        "order",
        "label",
        # A non-toxic text contributes to the log loss only through its feature counts.
        F.when(F.col("label") == 1, F.col("found.whole")).alias("whole"),
        F.array_except("found.mention", "found.twin").alias("lost"),
        F.array_except("found.twin", "found.mention").alias("gained"),
    )
    leak, weights = _minimise_loss(
        examples.toArrow().sort_by("order"), clean_counts, pairing
    )
    return ToxicityModel(leak, features[weights > 1e-4], weights[weights > 1e-4])


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text gets the model's minimum score."""

    def score(texts: pa.Array) -> pa.Array:
        rows, feature_ids = _find_features(texts, model.features)
        return pa.array(
            -np.expm1(
                -model.leak - np.bincount(rows, model.weights[feature_ids], len(texts))
            )
        )

    return text_udf(score, "double")(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep documents scoring below ``threshold``, with all columns. Duplicate rows are kept or dropped together."""
    return documents.filter(toxicity_score("text", model) < threshold)


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of feature hashes (0 if absent) per distinct word, each token's row index, and the text offsets."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    data, offsets = concat_bytes(encoded.dictionary)
    padded = np.frombuffer(data + bytes(_STEM_SIZES[-1]), np.uint8)
    sizes = np.diff(offsets)
    word_hashes = hash_values(encoded.dictionary)
    prefix_hash = np.zeros(len(sizes), np.uint64)
    stem_hashes = []
    for size in range(1, _STEM_SIZES[-1] + 1):
        prefix_hash = mix64(prefix_hash + padded[offsets[:-1] + size - 1])
        if size in _STEM_SIZES:
            stem_hashes.append(prefix_hash * (sizes >= size))
    return (
        np.stack([word_hashes, *stem_hashes], axis=1).view(np.int64),
        encoded.indices.to_numpy(),
        words.bounds,
    )


def _feature_occurrences(
    feature_ids: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text, feature) index pairs for each text's distinct words, sorted by text. An ID of -1 means no feature."""
    positions = np.flatnonzero((feature_ids >= 0).any(axis=1)[word_ids])
    pairs = np.sort(
        (np.searchsorted(offsets, positions, "right") - 1) << 32 | word_ids[positions]
    )
    pairs = pairs[run_starts(pairs)]
    matched_ids = feature_ids[pairs.astype(np.int32)]
    return (
        np.repeat(pairs >> 32, (matched_ids >= 0).sum(axis=1)),
        matched_ids[matched_ids >= 0],
    )


def _find_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find ``features`` in ``texts``, returning index pairs as in :func:`_feature_occurrences`."""
    hashes, word_ids, offsets = _word_features(texts)
    feature_ids = (
        pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    )
    return _feature_occurrences(feature_ids.reshape(hashes.shape), word_ids, offsets)


def _select_features(sample: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with toxicity, and their counts in non-toxic texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                hashes, word_ids, offsets = _word_features(batch["text"][text_slice])
                features, feature_ids = np.unique(hashes, return_inverse=True)
                rows, matched_ids = _feature_occurrences(
                    np.where(hashes == 0, -1, feature_ids.reshape(hashes.shape)),
                    word_ids,
                    offsets,
                )
                pairs = np.sort(matched_ids << 32 | rows)
                is_first, is_toxic = (
                    run_starts(pairs),
                    batch["label"][text_slice].to_numpy()[pairs.astype(np.int32)] > 0,
                )
                id_subsets = (
                    pairs[mask] >> 32
                    for mask in (is_first, is_first & is_toxic, ~is_toxic)
                )
                counts = [
                    np.bincount(ids, minlength=len(features)) for ids in id_subsets
                ]
                yield pa.record_batch(
                    [features, *counts], ["feature", "texts", "toxic", "clean_words"]
                )

    base_rate = sample.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return np.zeros(0, np.int64), np.zeros(0)
    partial_counts = sample.mapInArrow(
        count_features, "feature bigint, texts bigint, toxic bigint, clean_words bigint"
    )
    totals = (
        partial_counts.filter("texts > 0")
        .groupBy("feature")
        .agg(*sum_aggregates(partial_counts.columns[1:]))
    )
    toxic_rate = F.col("toxic") / F.col("texts")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    support = F.col("texts") * kl_divergence
    ranked = totals.filter(
        (toxic_rate > base_rate) & (support >= _MIN_SUPPORT)
    ).orderBy(-support, "feature")
    selected = ranked.limit(limit).toArrow()
    return selected["feature"].to_numpy(), selected["clean_words"].to_numpy()


class _IdentityTermSwapper:
    """Generates counterfactual sentences by replacing each identity term with another from the same category."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        categories = [
            [term.lower() for term in terms]
            for terms in identity_terms
            if len(terms) > 1
        ]
        self.others = {
            term: [other for other in terms if other != term]
            for terms in categories
            for term in terms
        }
        self.term = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self.others))})\b",
            re.IGNORECASE | re.ASCII,
        )

    def pairs(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the original and counterfactual versions of each text's sentences that contain identity terms."""
        mentions = [""] * len(texts)
        counterfactuals = [""] * len(texts)
        has_identity_term = pc.match_substring_regex(
            texts, self.term.pattern, ignore_case=True
        )
        for row in (
            pc.indices_nonzero(has_identity_term).to_pylist() if self.others else ()
        ):
            sentences = list(
                filter(self.term.search, _SENTENCE.findall(texts[row].as_py()))
            )
            mentions[row], counterfactuals[row] = " ".join(sentences), " ".join(
                map(self._swap, sentences)
            )
        return pa.array(mentions), pa.array(counterfactuals)

    def _swap(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def pick_replacement(match: re.Match) -> str:
            choices = self.others[match[0].lower()]
            return choices[sentence_hash % len(choices)]

        return self.term.sub(pick_replacement, sentence)


class _SparseFeatureMatrix:
    """Sparse example-by-feature matrix, built from a list of feature indices per example."""

    def __init__(self, column: pa.ChunkedArray, num_features: int):
        column, self.shape = column.combine_chunks(), (len(column), num_features)
        self.rows = pc.list_parent_indices(column).to_numpy()
        self.columns = column.flatten().to_numpy()

    def by_example(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def by_feature(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _minimise_loss(
    examples: pa.Table, clean_counts: np.ndarray, pairing: float
) -> tuple[float, np.ndarray]:
    """Return the leak and weights that minimise log loss + elastic net + pairing * |lost - gained|^2 / 2.

    The problem is convex. Each multiplicative update scales a weight by a small power of the ratio between the
    negative and positive parts of its gradient, which keeps it positive. The leak is capped so that a text
    with no matching features is classified as non-toxic.
    """
    labels = examples["label"].to_numpy()
    num_features = len(clean_counts)
    full_text, lost, gained = (
        _SparseFeatureMatrix(examples[name], num_features)
        for name in ("whole", "lost", "gained")
    )
    leak, weights = 0.01, np.full(num_features, 0.01)
    for _ in range(200):
        likelihood_grad = labels / np.expm1(
            np.minimum(leak + full_text.by_example(weights), 100)
        )
        lost_evidence = lost.by_example(weights)
        gained_evidence = gained.by_example(weights)
        grad_neg = full_text.by_feature(likelihood_grad) + pairing * (
            lost.by_feature(gained_evidence) + gained.by_feature(lost_evidence)
        )
        grad_pos = clean_counts + _LASSO + _RIDGE * weights
        grad_pos += pairing * (
            lost.by_feature(lost_evidence) + gained.by_feature(gained_evidence)
        )
        weights = weights * np.clip(grad_neg / grad_pos, 0.01, 100) ** 0.2
        leak = min(
            leak
            * ((likelihood_grad.sum() + 0.5 / leak) / (len(labels) - labels.sum() + 1))
            ** 0.2,
            0.25,
        )
    return float(leak), weights
