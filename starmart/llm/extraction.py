"""Extract the main text of web pages using boosted trees over DOM nodes and tree-constrained decoding.

The classifier predicts the log odds that each node's subtree contains main text. Thresholding nodes independently
could keep a paragraph inside a dropped sidebar or drop the container of a kept article. Decoding therefore
picks the most probable labelling in which every kept node's parent is also kept.

Each page is parsed, scored and decoded in the task that scans it, so extraction requires no shuffle.
"""

from collections.abc import Iterator
from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.boosting import BoostedTrees, fit_trees
from starmart.llm.dom import Forest
from starmart.llm.dom_features import ForestArrays, node_features
from starmart.llm.text import (
    to_binary_array,
    hash_values,
    concat_bytes,
    mix64,
    iter_text_slices,
    text_udf,
)

_BLOCK_BYTES = 1 << 20


def fit_extractor(labeled_pages: DataFrame, max_nodes: int = 40_000) -> BoostedTrees:
    """Train the extractor on pages whose ``html`` is labeled as described in :class:`starmart.llm.dom.Forest`.

    The model is fitted on at most ``max_nodes`` nodes, sampled by hash across all pages. If no text is
    labeled, the model extracts nothing.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in (
            batch["html"][block]
            for batch in batches
            for block in iter_text_slices(batch["html"], _BLOCK_BYTES)
        ):
            dom = ForestArrays(Forest(pages.to_pylist()))
            matrix = node_features(dom).T
            sample_keys = mix64(
                hash_values(pages)[np.cumsum(dom.is_root) - 1]
                + (dom.node - dom.root).astype(np.uint64)
            )
            packed = to_binary_array(
                matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
            ).cast(pa.binary())
            yield pa.record_batch(
                [sample_keys.view(np.int64), dom.main_text > 0, packed],
                ["draw", "main", "features"],
            )

    nodes = (
        labeled_pages.select("html")
        .dropna()
        .mapInArrow(featurize, "draw bigint, main boolean, features binary")
    )
    sample = nodes.orderBy("draw").limit(max_nodes).toArrow()
    features = np.frombuffer(
        concat_bytes(sample["features"].combine_chunks())[0], np.float32
    )
    return fit_trees(
        features.reshape(max(len(sample), 1), -1).T, sample["main"].to_numpy(), trees=60
    )


def main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Extract a page's main text in document order, collapsing whitespace to single spaces.

    Character references are decoded. Returns an empty string for null or empty pages and pages without main text.
    Malformed markup is repaired as needed, and there is no limit on page length or nesting depth.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        forest = Forest(pages.to_pylist())
        dom = ForestArrays(forest)
        keep_mask = decode(dom.parent, model.log_odds(node_features(dom)))[
            dom.run_node
        ].tolist()
        page_slices = starmap(slice, pairwise(forest.first_runs))
        texts = (
            "".join(compress(forest.texts[page_slice], keep_mask[page_slice]))
            for page_slice in page_slices
        )
        return pa.array([" ".join(text.split()) for text in texts], pa.string())

    return text_udf(extract_batch, "string", _BLOCK_BYTES)(F.make_valid_utf8(html))


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, subject to keeping the parent of every kept node.

    Parents must precede their children. A root is its own parent and is always kept. On a tie, the node is dropped.
    """
    parent_ids = parents.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0:
            gains[parent_ids[node]] += gains[node]
    keep_mask = []
    for node, parent in enumerate(parent_ids):
        keep_mask.append(node == parent or (gains[node] > 0 and keep_mask[parent]))
    return np.array(keep_mask, bool)
