"""Score document quality from text features and host and path priors, using hierarchical empirical Bayes.

A classifier maps text statistics to a likelihood ratio. Its probabilities are summed per host and per path
within a host, giving each group a Beta posterior for its rate of good documents: a host is shrunk toward
the corpus, and a path toward its host. The shrinkage strength is estimated from the between-group
variance. The path's posterior is the prior that a document's own likelihood ratio updates.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.boosting import BoostedTrees, fit_trees
from starmart.llm.tables import join_with_minimal_shuffle, sample_labelled_texts
from starmart.llm.text import (
    sizes_to_bounds,
    distinct_shingles,
    hash_values,
    concat_bytes,
    run_starts,
    split_words,
    text_udf,
)
from starmart.llm.urls import url_host, url_path
from starmart.operators.keyed import join_lookup
from starmart.runtime import write_and_reload

# Uppercase letters, digits, newlines, sentence punctuation, and symbols that are rare in prose.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_NUM_TEXT_STATISTICS = len(_CHARACTER_CLASSES) + 8

# Minimum and maximum prior strength, as a pseudo-count of documents.
_STRENGTH_RANGE = (2.0, 1e6)


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> BoostedTrees:
    """Fit the classifier on at most ``max_rows`` of ``documents`` (doc_id, text) with ``labels`` (doc_id, quality).

    Null labels are skipped and texts are deduplicated. Without labels, the model predicts 0.5 for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        bounds = np.arange(len(texts) + 1, dtype=np.int32) * _NUM_TEXT_STATISTICS
        return pa.ListArray.from_arrays(
            bounds, _compute_text_statistics(texts).T.ravel()
        )

    sample = sample_labelled_texts(documents, labels, "quality", max_rows)
    features = text_udf(extract_features, "array<float>")("text").alias("statistics")
    examples = (
        sample.select(F.xxhash64("text").alias("order"), "label", features)
        .toArrow()
        .sort_by("order")
    )
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_TEXT_STATISTICS)
        .T
    )
    return fit_trees(feature_matrix, examples["label"].to_numpy(), trees=60, depth=3)


def site_columns(url: Column) -> dict[str, Column]:
    """Return a URL's host and first path segment as the ``host`` and ``path`` arguments for scoring."""
    return {"host": url_host(url), "path": F.substring_index(url_path(url), "/", 2)}


def score_quality(
    documents: DataFrame,
    model: BoostedTrees,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``documents`` (doc_id, text), given expressions for its host and its path.

    Returns ``doc_id``, ``host``, ``path``, ``text_score`` (the classifier alone), ``host_prior`` (from the
    host's other paths), ``path_prior`` (``host_prior`` updated with the path's other documents), ``score``
    (``path_prior`` updated with the text) and ``keep`` (``score >= threshold``). No document counts twice in
    its own score, and a host's only document gets the corpus base rate as its prior.

    A null host or path forms its own group, and null text is treated as empty. Duplicate rows are each
    scored and counted.
    """
    log_odds = text_udf(
        lambda texts: pa.array(model.log_odds(_compute_text_statistics(texts))),
        "double",
    )("text")
    text_scores = documents.select("doc_id", host, path, log_odds).toDF(
        "doc_id", "host", "path", "log_odds"
    )
    join_keys = {
        "host_key": F.to_json(F.struct("host")),
        "path_key": F.to_json(F.struct("path")),
    }
    text_scores = write_and_reload(text_scores).withColumns(
        {**join_keys, "text_score": _sigmoid(F.col("log_odds"))}
    )

    path_stats = write_and_reload(
        text_scores.groupBy(*join_keys).agg(
            F.count("*").alias("path_size"), F.sum("text_score").alias("path_good")
        )
    )
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    site_stats = join_lookup(path_stats, host_stats, ["host_key"])
    base_rate, host_strength, path_strength = _estimate_hyperparameters(site_stats)

    other_path_totals = F.col("host_good") - F.col("path_good"), F.col(
        "host_size"
    ) - F.col("path_size")
    other_doc_totals = F.col("path_good") - F.col("text_score"), F.col("path_size") - 1
    prior = F.col("path_prior")
    scored = (
        join_lookup(text_scores, site_stats, list(join_keys))
        .withColumn(
            "host_prior",
            _posterior_mean(*other_path_totals, F.lit(base_rate), host_strength),
        )
        .withColumn(
            "path_prior",
            _posterior_mean(*other_doc_totals, F.col("host_prior"), path_strength),
        )
        .withColumn(
            "score",
            _sigmoid(F.col("log_odds") - model.prior + F.log(prior / (1 - prior))),
        )
    )
    meets_threshold = (F.col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        meets_threshold,
    )


def drop_low_quality(
    documents: DataFrame,
    model: BoostedTrees,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the documents that :func:`score_quality` rejects, preserving all columns.

    If one row is rejected, all rows with the same id are dropped. Rows with a null id are kept.
    """
    rejected_ids = (
        score_quality(documents, model, host, path, threshold)
        .filter(~F.col("keep"))
        .select("doc_id")
    )
    return join_with_minimal_shuffle(documents, rejected_ids, "doc_id", "left_anti")


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one column per text: length, character class ratios, word lengths and repetition."""

    def fraction_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds)) / np.maximum(
            np.diff(bounds), 1
        )

    data, byte_bounds = concat_bytes(texts)
    char_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    words, bounds = split_words(texts)
    hashes = hash_values(words)
    word_lengths = np.diff(concat_bytes(words)[1])
    word_counts = np.diff(bounds)
    repeats_previous = ~run_starts(hashes)
    repeats_previous[bounds[:-1][word_counts > 0]] = False
    features = [
        *(
            fraction_per_text(char_classes == class_idx + 1, byte_bounds)
            for class_idx in range(len(_CHARACTER_CLASSES))
        ),
        *(
            fraction_per_text(mask, bounds)
            for mask in (
                word_lengths == 1,
                word_lengths <= 3,
                word_lengths > 20,
                repeats_previous,
            )
        ),
        *(
            np.diff(distinct_shingles(hashes, bounds, width)[1])
            / np.maximum(word_counts - width + 1, 1)
            for width in (1, 3)
        ),
        np.log1p(
            np.diff(sizes_to_bounds(word_lengths)[bounds]) / np.maximum(word_counts, 1)
        ),
        np.log1p(word_counts),
    ]
    return np.array(features, np.float32)


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus base rate of good documents and the Beta prior strengths for hosts and paths.

    A nested ANOVA splits the variance into between-host, between-path (within a host) and within-path
    components. A level's strength is the variance of the levels below it divided by its own.
    """
    path_size = F.col("path_size").cast("double")
    path_good = F.col("path_good")
    fraction_of_host = path_size / F.col("host_size")
    sum_exprs = {
        "size": path_size,
        "good": path_good,
        "paths": F.lit(1),
        "hosts": fraction_of_host,
        "by_path": path_good * path_good / path_size,
        "by_host": path_good * F.col("host_good") / F.col("host_size"),
        "path_squares_in_host": path_size * fraction_of_host,
        "path_squares": path_size * path_size,
        "host_squares": path_size * F.col("host_size"),
    }
    totals = site_stats.agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    ).first()
    if totals.size is None:
        return 0.5, _STRENGTH_RANGE[1], _STRENGTH_RANGE[1]

    def nonnegative_ratio(numerator: float, denominator: float) -> float:
        return max(numerator, 0.0) / denominator if denominator > 1e-6 else 0.0

    base_rate = (totals.good + 1) / (totals.size + 2)
    num_hosts = round(totals.hosts)
    within_path_var = nonnegative_ratio(
        totals.good - totals.by_path, totals.size - totals.paths
    ) or base_rate * (1 - base_rate)
    between_path_var = nonnegative_ratio(
        totals.by_path - totals.by_host - (totals.paths - num_hosts) * within_path_var,
        totals.size - totals.path_squares_in_host,
    )
    explained_sum_squares = (num_hosts - 1) * within_path_var + (
        totals.path_squares_in_host - totals.path_squares / totals.size
    ) * between_path_var
    between_host_var = nonnegative_ratio(
        totals.by_host - totals.good**2 / totals.size - explained_sum_squares,
        totals.size - totals.host_squares / totals.size,
    )
    strengths = np.array(
        [within_path_var + between_path_var, within_path_var]
    ) / np.maximum([between_host_var, between_path_var], 1e-30)
    return base_rate, *np.clip(strengths, *_STRENGTH_RANGE).tolist()


def _posterior_mean(
    good_count: Column, total_count: Column, prior: Column, strength: float
) -> Column:
    """Return the Beta posterior mean, clipped away from 0 and 1 so that the text always affects the score."""
    return F.least(
        F.greatest(
            (good_count + strength * prior) / (total_count + strength), F.lit(1e-6)
        ),
        F.lit(1 - 1e-6),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
