"""Find the connected components of each group under a pairwise predicate, without materializing the pairs.

Each task runs a breadth-first search over a tile of members and returns a spanning forest, so members that are
already connected are not compared and there are never more links than input members. A small group is a single
tile. A large group is split into blocks and processed in two passes:

1. Each block is searched together with the group's anchors, a few members replicated to every block.
   Members connected to the anchors' largest component are marked ``settled``. In a group of near-duplicates,
   that is nearly all of them.
2. Each block of unsettled members is compared with every other block. Two settled blocks need no comparison.

The links give exactly the same components as an all-pairs comparison, regardless of group size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import broadcast_if_small
from starmart.llm.text import BLOCK_BYTES, iter_block_slices, run_starts
from starmart.runtime import write_and_reload, get_task_count

# Takes payloads and returns a predicate that tests one row against several others. It must be symmetric.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

# A group is split into up to sixteen small blocks before its blocks grow to their full size.
SMALL_BLOCK_ROWS = 128
_SMALL_BLOCKS = 16
_BLOCK_ROWS = 2048

_TILE_KEY = ("group", "low", "high")


def link_groups(
    members: DataFrame, comparer: Comparer, small_block_rows: int = SMALL_BLOCK_ROWS
) -> DataFrame:
    """Return links (node, root) that span the matches within each group of ``members`` (group, node, payload)."""
    members = write_and_reload(members)
    block_counts = members.groupBy("group").agg(
        _block_count(F.lit(True), small_block_rows).alias("blocks")
    )
    with_block_counts = members.join(
        broadcast_if_small(block_counts.filter("blocks > 1")), "group", "left"
    ).fillna(1, "blocks")
    first_pass = write_and_reload(_link_within_blocks(with_block_counts, comparer))
    links = first_pass.select("node", "root")
    if not first_pass.filter("NOT settled").isEmpty():
        multi_block_members = first_pass.filter("settled IS NOT NULL")
        links = links.union(
            write_and_reload(
                _link_across_blocks(multi_block_members, comparer, small_block_rows)
            )
        )
    return links.filter("node <> root")


def _block_count(condition: Column, small_block_rows: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    num_rows = F.count_if(condition)
    num_bytes = F.sum(F.when(condition, F.octet_length("payload")))
    min_blocks = F.least(F.ceil(num_rows / small_block_rows), F.lit(_SMALL_BLOCKS))
    return F.least(
        num_rows,
        F.greatest(
            min_blocks, F.ceil(num_rows / _BLOCK_ROWS), F.ceil(num_bytes / BLOCK_BYTES)
        ),
    )


def _link_within_blocks(members: DataFrame, comparer: Comparer) -> DataFrame:
    """Run the first pass. Each member of a multi-block group is emitted once with ``settled`` and its payload."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _rebatch_by_tile(batches):
            matches = comparer(rows["payload"])
            is_anchor = rows["anchor"].to_numpy(zero_copy_only=False)
            roots = np.arange(len(rows))
            settled = np.zeros(len(rows), bool)
            for tile in tiles:
                roots[tile] = _label_components(tile, tile, matches)
                if len(anchors := tile[is_anchor[tile]]):
                    main_anchor = np.bincount(
                        _label_components(anchors, anchors, matches)
                    ).argmax()
                    settled[tile] = roots[tile] == roots[main_anchor]
            forwarded_indices = pc.if_else(
                rows["passed_on"], np.arange(len(rows)), None
            )
            forwarded_columns = pc.take(settled, forwarded_indices), rows[
                "payload"
            ].take(forwarded_indices)
            columns = [
                rows["group"],
                rows["node"],
                rows["node"].take(roots),
                *forwarded_columns,
            ]
            yield pa.record_batch(
                columns, ["group", "node", "root", "settled", "payload"]
            )

    # About an eighth of one block's members are sampled as anchors.
    bucket = F.pmod(F.xxhash64("node", "group"), 8 * F.col("blocks"))
    is_multi_block = F.col("blocks") > 1
    assigned_block = F.floor(bucket / 8)
    is_anchor = is_multi_block & (bucket == 0)
    target_blocks = F.when(
        is_anchor, F.sequence(assigned_block, F.col("blocks") - 1)
    ).otherwise(F.array(assigned_block))
    tiled = members.withColumn("low", F.explode(target_blocks)).withColumns(
        {
            "high": F.col("low"),
            "anchor": is_anchor,
            "passed_on": is_multi_block & (F.col("low") == assigned_block),
        }
    )
    payload_type = members.schema["payload"].dataType.simpleString()
    return _partition_by_tile(tiled).mapInArrow(
        link_tiles,
        f"group long, node long, root long, settled boolean, payload {payload_type}",
    )


def _link_across_blocks(
    members: DataFrame, comparer: Comparer, small_block_rows: int
) -> DataFrame:
    """Run the second pass. A group's unsettled blocks are numbered before its settled ones."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _rebatch_by_tile(batches):
            matches = comparer(rows["payload"])
            roots = np.arange(len(rows))
            sides = np.where(
                rows["low"].to_numpy() == rows["high"].to_numpy(),
                roots,
                rows["block"].to_numpy(),
            )
            for tile in tiles:
                roots[tile] = _label_components(tile, sides[tile], matches)
            links = pa.record_batch(
                [rows["node"], rows["node"].take(roots)], ["node", "root"]
            )
            yield links.filter(roots != np.arange(len(rows)))

    settled = F.col("settled")
    block = F.col("block")
    other_block = F.col("other")
    unsettled_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block_counts = members.groupBy("group").agg(
        _block_count(~settled, small_block_rows).alias("open_blocks"),
        _block_count(settled, small_block_rows).alias("settled_blocks"),
    )
    node_hash = F.xxhash64("node")
    assigned_block = F.when(
        settled, unsettled_blocks + F.pmod(node_hash, settled_blocks)
    ).otherwise(F.pmod(node_hash, unsettled_blocks))
    max_other_block = (
        unsettled_blocks + F.when(settled, 0).otherwise(settled_blocks) - 1
    )
    tiled = (
        members.join(
            broadcast_if_small(block_counts.filter(unsettled_blocks > 0)), "group"
        )
        .withColumn("block", assigned_block)
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("bigint"), max_other_block))
        )
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select(*_TILE_KEY, "block", "node", "payload")
    )
    return _partition_by_tile(tiled).mapInArrow(link_tiles, "node long, root long")


def _partition_by_tile(tiled: DataFrame) -> DataFrame:
    """Assign a group's tiles to consecutive partitions. Hash partitioning by tile would distribute them unevenly."""
    num_partitions = get_task_count(tiled.sparkSession)
    tile_index = (
        F.hash("group")
        + F.col("low")
        + (F.col("high") - F.col("low")) * (_SMALL_BLOCKS + 1)
    )
    return tiled.repartitionById(
        num_partitions, F.pmod(tile_index, num_partitions).cast("int")
    ).sortWithinPartitions(*_TILE_KEY, "node")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Regroup sorted rows into size-bounded batches of whole tiles, yielding each with its tiles' row indices."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            np.any([run_starts(rows[name].to_numpy()) for name in _TILE_KEY], axis=0)
        )
        sizes = np.add.reduceat(
            pc.binary_length(rows["payload"]).to_numpy().astype(np.int64), starts
        )
        for block in iter_block_slices(sizes[:-1], BLOCK_BYTES):
            bounds = starts[block.start : block.stop + 1]
            yield rows[bounds[0] : bounds[-1]], [
                np.arange(*tile) for tile in pairwise(bounds - bounds[0])
            ]
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, [np.arange(len(rows))]


def _label_components(
    rows: np.ndarray,
    sides: np.ndarray,
    matches: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Label each row with the first row of its connected component. Rows on the same side are not compared."""
    roots = rows.copy()
    unvisited = np.ones(len(rows), bool)
    for start in range(len(rows)):
        queue = [start] if unvisited[start] else []
        unvisited[start] = False
        for current in queue:
            if len(candidates := np.flatnonzero(unvisited & (sides != sides[current]))):
                neighbors = candidates[matches(rows[current], rows[candidates])]
                unvisited[neighbors], roots[neighbors] = False, rows[start]
                queue += neighbors.tolist()
    return roots
