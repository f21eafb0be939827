"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern matching.

Matching is done at the word level. A word is a run of letters, digits and non-ASCII characters, with A to Z
lowercased. The patterns are the benchmark's n-grams: every ``window`` consecutive words of an item, or
the whole item if it is shorter. The index is sent to the executors, so documents are never shuffled. A
benchmark too large for one index is split into shards, and the documents are scanned once per shard.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import (
    NOT_ALPHANUMERIC,
    to_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    to_struct_array,
    shingle_columns,
    split_words,
    text_udf,
)
from starmart.runtime import write_and_reload

# Target bytes of benchmark text per index. The index itself is about 12x larger.
INDEX_BYTES = 8 << 20

# The scan is vectorized over many cursors, each covering this many word positions.
_LANE_SIZE = 256


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Search ``documents`` (doc_id, text) for the n-grams of ``benchmark`` (item_id, text).

    Returns one row per document: ``doc_id``, ``n_words``, ``hit_words`` (sorted, 0-based positions of
    the words covered by any match) and ``item_ids`` (sorted, distinct ids of the matched items).

    Null and empty texts have no words and match nothing, and an empty benchmark produces no matches. Items
    with a null id contribute to ``hit_words`` but not ``item_ids``. Documents are not deduplicated.
    """
    df = documents.select("doc_id", "text")
    for shard, search_udf in enumerate(
        _build_search_udfs(benchmark, window, index_bytes)
    ):
        df = (write_and_reload(df) if shard else df).withColumn(
            "found", search_udf("text")
        )
        merged_columns = {
            name: (
                F.array_union(name, f"found.{name}")
                if shard
                else F.col(f"found.{name}")
            )
            for name in ("hit_words", "item_ids")
        }
        df = df.withColumns({"n_words": F.col("found.n_words"), **merged_columns}).drop(
            "found"
        )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return df.select(
        "doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop documents in which :func:`find_overlaps` would find a match. All columns are preserved."""
    for shard, search_udf in enumerate(
        _build_search_udfs(benchmark, window, index_bytes)
    ):
        documents = (write_and_reload(documents) if shard else documents).filter(
            F.size(search_udf("text")["hit_words"]) == 0
        )
    return documents


def _build_search_udfs(
    benchmark: DataFrame, window: int, index_bytes: int
) -> Iterator[Callable[..., Column]]:
    """Yield one search UDF per benchmark shard. The benchmark is sized before any text is collected to the driver."""
    items = benchmark.select("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = -(-total_bytes // index_bytes)
    schema = f"n_words bigint, hit_words array<int>, item_ids array<{items.schema['item_id'].dataType.simpleString()}>"
    for shard in range(num_shards):
        shard_df = items.filter(
            F.col("text").isNotNull()
            & (F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard)
        )
        yield text_udf(_BenchmarkIndex(shard_df.toArrow(), window).search, schema)


class _BenchmarkIndex:
    """N-gram index with one Wu-Manber table per pattern length, so short items don't limit shifts for longer ones."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.values.unique()
        columns, bounds = shingle_columns(
            self._codes(words.values), words.bounds, window
        )
        ngrams = np.stack(columns, axis=1)
        item_idx = parent_indices(bounds)
        lengths = np.count_nonzero(ngrams, axis=1)
        self.tables = [
            _WuManber(ngrams[lengths == n, :n], item_idx[lengths == n])
            for n in np.unique(lengths)
        ]

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        codes = self._codes(words.values)
        word_to_doc = parent_indices(words.bounds)
        hit_mask = np.zeros(len(codes), bool)
        item_count = max(len(self.item_ids), 1)
        doc_item_keys = [np.zeros(0, np.int64)]
        for table in self.tables:
            starts, pattern_idx = table.occurrences(codes)
            within_doc = word_to_doc[starts] == word_to_doc[starts + table.length - 1]
            starts = starts[within_doc]
            pattern_idx = pattern_idx[within_doc]
            for offset in range(table.length):
                hit_mask[starts + offset] = True
            doc_idx, item_idx = table.items_of(word_to_doc[starts], pattern_idx)
            doc_item_keys.append(doc_idx * item_count + item_idx)
        doc_idx, item_idx = np.divmod(
            np.unique(np.concatenate(doc_item_keys)), item_count
        )
        positions = (
            np.flatnonzero(hit_mask) - words.bounds[word_to_doc[hit_mask]]
        ).astype(np.int32)
        return to_struct_array(
            n_words=np.diff(words.bounds),
            hit_words=to_list_array(word_to_doc[hit_mask], positions, len(texts)),
            item_ids=to_list_array(doc_idx, self.item_ids.take(item_idx), len(texts)),
        )

    def _codes(self, words: pa.Array) -> np.ndarray:
        """Encode words as 1-based vocabulary indices, with 0 for out-of-vocabulary words."""
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1


class _WuManber:
    """Wu-Manber shift table and suffix buckets for equal-length patterns, using two-word blocks."""

    def __init__(self, ngrams: np.ndarray, item_idx: np.ndarray):
        self.length = ngrams.shape[1]
        self.block = min(2, self.length)
        self.patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
        pattern_idx, self.items = np.unique(np.stack([pattern_idx, item_idx]), axis=1)
        self.item_bounds = np.searchsorted(
            pattern_idx, np.arange(len(self.patterns) + 1)
        )

        # Shift table: the minimum distance from the end of each block to the end of a possible match.
        self.slot_bits = min(len(self.patterns).bit_length() + 7, 24)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        codes = self.patterns.ravel()
        ends = np.arange(self.length - 1, self.patterns.size, self.length)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(codes, ends - shift)] = shift

        keys = self._bucket_keys(codes, ends)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, verified word by word."""
        ends = self._possible_ends(codes)
        keys = self._bucket_keys(codes, ends)
        lo = np.searchsorted(self.keys, keys)
        hi = np.searchsorted(self.keys, keys, "right")
        starts = np.repeat(ends - self.length + 1, hi - lo)
        pattern_idx = self.bucketed[concat_ranges(lo, hi - lo)]
        is_match = (
            codes[starts[:, None] + np.arange(self.length)]
            == self.patterns[pattern_idx]
        ).all(axis=1)
        return starts[is_match], pattern_idx[is_match]

    def items_of(
        self, doc_idx: np.ndarray, pattern_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (document, pattern) pairs into (document, item) pairs."""
        doc_idx, pattern_idx = np.divmod(
            np.unique(doc_idx * len(self.patterns) + pattern_idx), len(self.patterns)
        )
        counts = self.item_bounds[pattern_idx + 1] - self.item_bounds[pattern_idx]
        return (
            np.repeat(doc_idx, counts),
            self.items[concat_ranges(self.item_bounds[pattern_idx], counts)],
        )

    def _possible_ends(self, codes: np.ndarray) -> np.ndarray:
        """Return candidate match end positions: those the shift table cannot skip."""
        cursors = np.arange(self.length - 1, len(codes), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(codes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(codes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slots(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position to a shift table slot."""
        packed_block = codes[ends - self.block + 1].astype(np.uint64) << 32 | codes[
            ends
        ].astype(np.uint64)
        return mix64(packed_block) >> (64 - self.slot_bits)

    def _bucket_keys(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix hash and prefix hash into a sort key, so large buckets can be binary searched by prefix."""
        prefix_hash = np.zeros(len(ends), np.uint64)
        for offset in range(self.block, self.length):
            prefix_hash = mix64(prefix_hash + codes[ends - offset].astype(np.uint64))
        return self._slots(codes, ends) << 32 | prefix_hash >> 32
