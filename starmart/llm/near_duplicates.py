"""Group near-duplicate documents using HyperMinHash LSH, sketch-based filtering and exact Jaccard verification.

1. Each text is sketched without a shuffle. Identical shingle sets are deduplicated before banding.
2. Sets that share a band are compared by their sketches, and the candidate pairs are connected into clusters.
   Oversized buckets are not compared pairwise: :mod:`starmart.llm.prefix_filter` links their members.
3. The candidates' texts are fetched in one pass, and links are verified against the full shingle sets.

There are no false positives. False negatives are random, with a probability below ``miss_rate`` at the threshold
and far lower above it. No sizes are capped; :mod:`starmart.llm.linking` splits large clusters into blocks.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.hyperminhash import (
    SKETCH_FIELDS,
    band_keys,
    band_width,
    sketch_comparer,
    sketch_texts,
)
from starmart.llm.linking import SMALL_BLOCK_ROWS, link_groups
from starmart.llm.prefix_filter import find_candidate_links
from starmart.llm.tables import join_with_minimal_shuffle, broadcast_if_small
from starmart.llm.text import (
    sizes_to_bounds,
    to_binary_array,
    parent_indices,
    concat_ranges,
    run_starts,
    shingle_columns,
    split_words,
    text_udf,
)
from starmart.operators.components import connected_components
from starmart.operators.keyed import top_per_key
from starmart.runtime import write_and_reload


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Link ``documents`` (integer doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is treated as a
    single shingle. Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether that id is its own).

    Rows with a null or blank text, or a null id, are never linked. Rows that share an id are treated as one
    document, which can be linked through any of their texts, and each gets an output row.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketch_udf = text_udf(partial(sketch_texts, width=shingle_words), SKETCH_FIELDS)
    sketches = write_and_reload(
        texts.select("doc_id", sketch_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = write_and_reload(
        valid_sketches.groupBy("fingerprint", "sketch").agg(
            F.min("doc_id").alias("node")
        )
    )

    buckets = _build_lsh_buckets(distinct_sets, band_width(percent / 100, miss_rate))
    small_buckets = buckets.filter("NOT crowded").drop("crowded")
    bucket_sketches = join_with_minimal_shuffle(
        distinct_sets.selectExpr("node", "sketch AS payload"), small_buckets, "node"
    )
    candidate_links = link_groups(
        bucket_sketches, partial(sketch_comparer, similarity=percent / 100)
    )
    candidates = _candidate_texts(texts, candidate_links, buckets)
    if not (large_bucket_texts := candidates.filter("crowded")).isEmpty():
        candidate_links = candidate_links.union(
            find_candidate_links(large_bucket_texts, percent, shingle_words)
        )
    clusters = (
        connected_components(candidate_links)
        .selectExpr("root AS group", "explode(array(node, root)) AS node")
        .distinct()
    )
    clustered = candidates.drop("crowded").join(broadcast_if_small(clusters), "node")
    verified_links = link_groups(
        clustered, partial(_make_jaccard_comparer, percent=percent, width=shingle_words)
    )

    roots = distinct_sets.join(
        connected_components(verified_links), "node", "left"
    ).selectExpr("fingerprint", "nvl(root, node) AS root")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return sketches.join(roots, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, with all its columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    groups = near_duplicate_groups(documents, percent, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = write_and_reload(id_stats.filter("NOT kept OR rows > 1"))
    unique_docs = join_with_minimal_shuffle(
        documents, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = join_with_minimal_shuffle(
        documents.select("doc_id", F.struct("*").alias("row")),
        repeated_ids,
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(
        top_per_key(repeated_rows, ["doc_id"], [F.col("row.text")], 1, "place").select(
            "row.*"
        )
    )


def _build_lsh_buckets(distinct_sets: DataFrame, width: int) -> DataFrame:
    """Return the members (group, node) of each multi-member LSH bucket, flagging oversized buckets as ``crowded``.

    Near-duplicates share most of their bands, so buckets with the same members are deduplicated.
    """
    band_keys_udf = text_udf(partial(band_keys, width=width), "array<bigint>")
    bands = distinct_sets.select(
        "node", F.explode_outer(band_keys_udf("sketch")).alias("group")
    )
    signature_aggs = (
        F.count("*").alias("size"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("checksum"),
    )
    shared_buckets = bands.groupBy("group").agg(*signature_aggs).filter("size > 1")
    distinct_buckets = shared_buckets.groupBy("size", "first", "checksum").agg(
        F.min("group").alias("group")
    )
    flagged_buckets = distinct_buckets.select(
        "group", (F.col("size") > SMALL_BLOCK_ROWS).alias("crowded")
    )
    return write_and_reload(join_with_minimal_shuffle(bands, flagged_buckets, "group"))


def _candidate_texts(
    texts: DataFrame, candidate_links: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Materialize the texts (node, payload) of nodes that have a candidate link or are in a ``crowded`` bucket."""
    linked_nodes = candidate_links.selectExpr(
        "explode(array(node, root)) AS node", "false AS crowded"
    )
    candidate_nodes = linked_nodes.union(
        buckets.filter("crowded").select("node", "crowded")
    )
    distinct_nodes = candidate_nodes.groupBy("node").agg(
        F.bool_or("crowded").alias("crowded")
    )
    return write_and_reload(
        join_with_minimal_shuffle(
            texts.toDF("node", "payload").filter("payload IS NOT NULL"),
            distinct_nodes,
            "node",
        )
    )


def _make_jaccard_comparer(
    texts: pa.Array, percent: int, width: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard similarity predicate. Shingles are compared by their words, not by a hash."""
    words = split_words(texts)
    columns, bounds = shingle_columns(
        words.values.dictionary_encode().indices.to_numpy() + 1, words.bounds, width
    )
    word_ids = np.stack(columns, axis=1)
    shingles = to_binary_array(
        word_ids.tobytes(), np.arange(len(word_ids) + 1) * width * word_ids.itemsize
    ).dictionary_encode()
    entries = np.sort(parent_indices(bounds) << 32 | shingles.indices.to_numpy())
    entries = entries[run_starts(entries)]
    shingle_ids = entries.astype(np.int32)
    sizes = np.bincount(entries >> 32, minlength=len(texts))
    bounds, in_query = sizes_to_bounds(sizes), np.zeros(len(shingles.dictionary), bool)

    def are_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = shingle_ids[bounds[query] : bounds[query + 1]]
        in_query[query_shingles] = True
        match_positions = np.flatnonzero(
            in_query[shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]]
        )
        in_query[query_shingles] = False
        overlap = np.diff(
            np.searchsorted(match_positions, sizes_to_bounds(sizes[candidates]))
        )
        return (overlap > 0) & (
            100 * overlap >= percent * (sizes[query] + sizes[candidates] - overlap)
        )

    return are_similar
