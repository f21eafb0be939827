"""Exact candidate generation for near-duplicate detection among many similar texts.

Pages that share a template collide in the same MinHash buckets without being duplicates, and comparing
them pairwise would take quadratic time. But if all shingle sets are sorted in one global order, two similar
sets must share a shingle in their prefixes (prefix and positional filtering; Xiao et al., 2008). With rare
shingles sorted first, the prefix comes from a page's own content rather than its template.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import collect_most_frequent
from starmart.llm.text import (
    distinct_shingles,
    hash_values,
    parent_indices,
    split_words,
    iter_text_slices,
)
from starmart.operators.keyed import join_lookup
from starmart.runtime import write_and_reload


def find_candidate_links(
    texts: DataFrame, percent: int, width: int, max_ranked_shingles: int = 1 << 20
) -> DataFrame:
    """Return edges (node, root) connecting all pairs of ``texts`` (node, payload) at least ``percent`` percent similar.

    The edges may include false positives and must be verified. ``max_ranked_shingles`` caps the frequency table
    that defines the sort order. No order misses a pair; a good one just yields fewer false positives.
    """
    frequent_shingles, counts = _find_frequent_shingles(
        texts, width, max_ranked_shingles
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingles, bounds in _iter_shingle_blocks(batches, width):
            text_idx = parent_indices(bounds)
            frequencies = np.append(counts, 0)[
                pc.index_in(shingles, frequent_shingles).fill_null(-1).to_numpy()
            ]
            sorted_shingles = shingles[np.lexsort((frequencies, text_idx))]
            set_size = np.diff(bounds)[text_idx]
            suffix_size = bounds[1:][text_idx] - np.arange(len(text_idx))
            # Positional filter: upper bound on the other set's size if this is the first shared shingle.
            max_match_size = suffix_size * (100 + percent) // percent - set_size
            batch = pa.record_batch(
                [nodes[text_idx], sorted_shingles, set_size, max_match_size],
                ["node", "shingle", "size", "reach"],
            )
            yield batch.filter(100 * suffix_size >= percent * set_size)

    prefixes = write_and_reload(
        texts.mapInArrow(
            extract_prefixes, "node long, shingle long, size long, reach long"
        )
    )
    # A set can only be the smaller of a pair if its size bound (``reach``) is at least its own size.
    smaller_by_shingle = prefixes.filter("reach >= size").groupBy("shingle")
    shingle_roots = smaller_by_shingle.agg(
        F.min("size").alias("least_size"), F.min("node").alias("root")
    )
    candidates = join_lookup(prefixes, shingle_roots, ["shingle"]).filter(
        "reach >= least_size AND node <> root"
    )
    return write_and_reload(candidates.select("node", "root").distinct())


def _find_frequent_shingles(
    texts: DataFrame, width: int, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent shingles and their counts, counting only text blocks in which they repeat."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shingles, _ in _iter_shingle_blocks(batches, width):
            unique_shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch(
                [unique_shingles[counts > 1], counts[counts > 1]], ["shingle", "count"]
            )

    shingle_counts = (
        texts.mapInArrow(count_repeated_shingles, "shingle long, count long")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    top_shingles = collect_most_frequent(
        write_and_reload(shingle_counts), "shingle", limit
    )
    return top_shingles["shingle"].combine_chunks(), top_shingles["count"].to_numpy()


def _iter_shingle_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (nodes, shingles, bounds) per block, with each node's shingles deduplicated and sorted by hash."""
    for batch in batches:
        for block in iter_text_slices(batch["payload"]):
            words = split_words(batch["payload"][block])
            shingles, bounds = distinct_shingles(
                hash_values(words.values), words.bounds, width
            )
            yield batch["node"][block].to_numpy(), shingles.view(np.int64), bounds
