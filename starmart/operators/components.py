"""Connected components of a graph with 64-bit node ids.

Each iteration links every node to its smallest neighbour, halves the resulting paths and relabels the endpoints
of the other edges (connect, shortcut and alter; Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
Connected Components", 2019). The number of iterations is logarithmic rather than linear in path length.
Before a shuffle, each task resolves the components of its local edges, and no step increases the edge count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import write_and_reload

# A task processes about this many edges at a time, which takes tens of megabytes of memory.
BLOCK_EDGES = 1 << 19


def connected_components(
    node_pairs: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Edges with a null endpoint are ignored.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_to_star_edges, _coalesce_batches(batches, block_edges))

    while True:
        endpoints = node_pairs.columns
        edges = node_pairs.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        ).filter("node > root")
        edges = write_and_reload(edges.mapInArrow(find_local_components, edges.schema))
        junctions = write_and_reload(_find_junctions(edges))
        if junctions.isEmpty():
            return edges
        node_pairs = _contract_edges(edges, junctions)


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Map each node (``code``) of degree > 1 to its ``smallest`` neighbour, if smaller. Empty for a star forest."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (code, smaller)")
    degrees = endpoints.groupBy("code").agg(
        F.min("smaller").alias("smallest"), F.count("*").alias("degree")
    )
    return degrees.filter("smallest IS NOT NULL AND degree > 1").drop("degree")


def _contract_edges(edges: DataFrame, junctions: DataFrame) -> DataFrame:
    """Replace each junction endpoint with its smallest neighbour. A junction keeps only the edge to its parent.

    Each join has its own shuffles, so adaptive query execution can split the skewed partition of a high-degree root.
    """

    def relabel_endpoint(df: DataFrame, endpoint: str) -> DataFrame:
        joined = df.join(junctions.toDF(endpoint, "smallest"), endpoint, "left")
        return (
            joined.withColumn(endpoint, F.coalesce("smallest", endpoint))
            .select("node", "root")
            .filter("node <> root")
        )

    return relabel_endpoint(relabel_endpoint(edges, "node").union(junctions), "root")


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they hold at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Convert ``edges`` to a star forest with the same connected components."""
    node_ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = node_ids != node_ids[root]
    return pa.record_batch(
        [node_ids[is_leaf], node_ids[root][is_leaf]], schema=edges.schema
    )
