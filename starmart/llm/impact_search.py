"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size. Within a shard, each dimension is a term whose
postings are grouped into segments of equal quantized impact. A search adds segments to its score
accumulators in descending order of impact. A row's remaining score is bounded by the query norm times
the norm of the row's residual (its unprocessed part), so rows that cannot reach the top k can be safely
pruned. The search terminates early once few candidates remain, and rescores those exactly.

Each (query block, shard) pair is processed in one task and emits at most k rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import to_struct_array, run_starts
from starmart.operators.keyed import top_per_key
from starmart.runtime import write_and_reload

_IMPACT_LEVELS = 15
_QUERY_BATCH_SIZE = 64

# A search terminates early once all but this fraction of a shard has been pruned.
_RESCORE_FRACTION = 1 / 8

_INDEX_FIELDS = """shard int, ids array<bigint>, vectors array<array<bigint>>, step double,
    segments array<struct<impact: int, dimension: int, rows: array<int>>>"""


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null embedding, or any null or non-finite component.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    vector = F.transform(values, lambda value: F.floor(value * scale)).alias("vector")
    return embeddings.filter(is_finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), vector
    )


def build_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Build an index over ``vectors`` (vec_id, integer vector), materialized as a table with one row per shard.

    Exact duplicate rows are indexed once.
    """
    sharded_df = _assign_shards(vectors, shard_rows, "shard")
    return write_and_reload(
        sharded_df.groupBy("shard").applyInArrow(_index_shard, _INDEX_FIELDS)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Find the top ``k`` indexed rows by inner product for each row of ``queries`` (vec_id, vector).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Rows with the query's own id are
    excluded, and ties are broken by ascending id. A query with fewer than ``k`` candidates returns them all, and
    one with none returns no rows. Shorter vectors are zero-padded. The search fails if vector norms are large
    enough that a score could overflow 64 bits.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                shard = _Shard(pair)
                query_block = pair["queries"].values
                for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
                    yield shard.search(
                        query_block[start : start + _QUERY_BATCH_SIZE], k
                    )

    queries_agg = F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    query_blocks = write_and_reload(
        _assign_shards(queries, block_rows, "block").groupBy("block").agg(queries_agg)
    )
    shards_by_block = index.withColumn(
        "block", _explode_shard_ids(query_blocks, "block")
    )
    blocks_by_shard = query_blocks.withColumn(
        "shard", _explode_shard_ids(index, "shard")
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it could wrongly broadcast them.
    shard_block_pairs = shards_by_block.join(
        blocks_by_shard.hint("merge"), ["shard", "block"]
    )
    candidates = shard_block_pairs.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_key(
        candidates, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_shards(vectors: DataFrame, shard_rows: int, shard_col: str) -> DataFrame:
    """Deduplicate rows and assign shards by hash. The hash includes the id so identical vectors don't cause skew."""
    num_shards = max(-(-vectors.count() // shard_rows), 1)
    distinct_df = vectors.select("vec_id", "vector").distinct()
    return distinct_df.withColumn(
        shard_col, F.pmod(F.xxhash64("vec_id", "vector"), num_shards).cast("int")
    )


def _explode_shard_ids(shards: DataFrame, shard_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.lit(shards.agg(F.max(shard_col)).first()[0] or 0))
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``width``, whichever is greater."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _index_shard(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids, vectors = shard["vec_id"].combine_chunks(), shard["vector"].combine_chunks()
    matrix = _to_padded_matrix(vectors).astype(float)
    step = max(np.abs(matrix).max(initial=0) / _IMPACT_LEVELS, 1.0)
    quantized = np.rint(matrix / step).astype(np.int32)
    rows, dimensions = np.array(np.nonzero(quantized), np.int32)
    impacts = quantized[rows, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(run_starts(impacts) | run_starts(dimensions))
    postings = pa.ListArray.from_arrays(
        np.append(starts, len(rows)).astype(np.int32), rows
    )
    segments = to_struct_array(
        impact=impacts[starts], dimension=dimensions[starts], rows=postings
    )
    ids, vectors, segments = (
        pa.ListArray.from_arrays([0, len(array)], array)
        for array in (ids, vectors, segments)
    )
    row = to_struct_array(
        shard=shard["shard"].chunk(0)[:1],
        ids=ids,
        vectors=vectors,
        step=[step],
        segments=segments,
    )
    return pa.Table.from_struct_array(row)


class _Shard:
    """An index shard deserialized for search, with rows sorted by id."""

    def __init__(self, fields: pa.StructScalar):
        self.ids = fields["ids"].values.to_numpy()
        self.vectors = _to_padded_matrix(fields["vectors"].values)
        impacts, dimensions, postings = fields["segments"].values.flatten()
        segment_idx = pc.list_parent_indices(postings).to_numpy()
        rows = postings.flatten().to_numpy()
        impacts = impacts.to_numpy()[segment_idx]
        dimensions = dimensions.to_numpy()[segment_idx]

        # Store each impact level as a dense (dimension, row) matrix so many queries can be scored at once.
        # Each level also stores the rows' residual norms after that level, padded to cover floating-point error.
        residual = self.vectors.T.astype(float)
        self.levels = []
        self.lengths = np.linalg.norm(residual, axis=0)
        for level in np.split(
            np.arange(len(rows)), np.flatnonzero(run_starts(np.abs(impacts)))[1:]
        ):
            weights = np.zeros_like(residual)
            weights[dimensions[level], rows[level]] = (
                impacts[level] * fields["step"].as_py()
            )
            residual -= weights
            self.levels.append(
                (weights, np.linalg.norm(residual, axis=0) + 1e-9 * self.lengths)
            )

    def search(self, queries: pa.StructArray, k: int) -> pa.RecordBatch:
        """Return this shard's top ``k`` rows for each query."""
        query_ids = queries.field("vec_id").to_numpy()
        width = self.vectors.shape[1]
        query_matrix = _to_padded_matrix(queries.field("vector"), width)[:, :width]
        results = []
        for query_idx, is_candidate in self._possible_members(
            query_ids, query_matrix, k
        ):
            scores = self.vectors[is_candidate] @ query_matrix[query_idx]
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                [
                    np.full(len(top_k), query_ids[query_idx]),
                    self.ids[is_candidate][top_k],
                    scores[top_k],
                ]
            )
        return pa.record_batch(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    def _possible_members(
        self, query_ids: np.ndarray, query_matrix: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with a mask of the rows that remain top-``k`` candidates after pruning."""
        query_norms = np.linalg.norm(query_matrix, axis=1)
        if query_norms.max() * self.lengths.max() >= 2.0**62:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        active = np.arange(len(query_matrix))
        accumulators = np.where(query_ids[:, None] == self.ids, -np.inf, 0.0)
        for level, (weights, residual_norms) in enumerate(self.levels, 1):
            accumulators += query_matrix[active].astype(float) @ weights
            is_last_level = level == len(self.levels)
            # The bounds are too loose to prune much while the residuals exceed half of the rows' total norm.
            if not is_last_level and 2 * residual_norms.sum() > self.lengths.sum():
                continue
            upper_bounds = accumulators + np.outer(query_norms[active], residual_norms)
            is_candidate = (
                upper_bounds
                >= self._assured_scores(accumulators, query_matrix[active], k)
            ) & (upper_bounds > -np.inf)
            is_done = is_last_level | (
                is_candidate.sum(axis=1) <= k + _RESCORE_FRACTION * len(self.ids)
            )
            yield from zip(active[is_done], is_candidate[is_done])
            active = active[~is_done]
            accumulators = accumulators[~is_done]

    def _assured_scores(
        self, accumulators: np.ndarray, query_matrix: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its current top ``k``."""
        top_k = np.argpartition(accumulators, -min(k, len(self.ids)), axis=1)[:, -k:]
        scores = np.einsum("qkd,qd->qk", self.vectors[top_k], query_matrix)
        is_eligible = np.take_along_axis(accumulators, top_k, axis=1) > -np.inf
        return np.where(is_eligible, scores, -np.inf).min(axis=1, keepdims=True)
