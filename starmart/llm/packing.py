"""Bin-pack pieces into few fixed-capacity sequences, using exact complements first and then best fit.

Pieces of equal length are interchangeable, so the packing of a whole corpus is planned from its length
histogram, which has at most ``capacity`` rows. The plan lists length patterns and their repeat counts,
and its size does not depend on the number of pieces. Spark then assigns row numbers in order of length
and maps each row number to a sequence and an offset.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import sizes_to_bounds, to_struct_array
from starmart.operators.numbering import number_rows
from starmart.runtime import write_and_reload


class PackingPattern(NamedTuple):
    """An ordered combination of piece ``lengths``, used by ``times`` sequences."""

    lengths: tuple[int, ...]
    times: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to rows that have a ``length``.

    ``order_by`` breaks ties between pieces of equal length. Duplicate rows each get their own slot, and empty
    input produces no sequences. Existing columns with either output name are replaced. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    pieces = write_and_reload(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    first_row_numbers, first_sequence_ids, offsets = _slots(
        plan_patterns(histogram, capacity)
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(row_numbers: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_row_numbers, row_numbers.to_numpy(), "right") - 1
        sequence_ids = (
            first_sequence_ids[slot] + row_numbers.to_numpy() - first_row_numbers[slot]
        )
        return to_struct_array(sequence_id=sequence_ids, offset=offsets[slot])

    packed = number_rows(pieces, ["length", *order_by], "offset", start=0).withColumn(
        "offset", assign_slots("offset")
    )
    return packed.select(*pieces.columns, "offset.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces, returning ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan patterns that pack all pieces of a length histogram into few sequences.

    Exact fits made of short pieces can leave medium-length pieces without complements, and the impact depends
    on the corpus. Planning is cheap, so several tolerances are tried and the best plan is kept.
    """
    plans = (
        _plan_best_fit(histogram, capacity, tolerance)
        for tolerance in (capacity, capacity // 32, capacity // 256, 0)
    )
    return min(plans, key=lambda patterns: sum(pattern.times for pattern in patterns))


def _plan_best_fit(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> list[PackingPattern]:
    """Plan with best-fit decreasing: put each piece in the smallest gap it fits, or in a new sequence.

    If up to three available pieces fill the remaining space exactly, they are packed with it, as often as the
    counts allow. A piece with no such complement is placed by best fit right away. If it were deferred to the
    end, short pieces that could have filled its gap would already be packed into sequences of their own.
    """
    available, full_patterns = Counter(histogram), []
    sum_index = _SumIndex(available, tolerance)
    open_bins: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(histogram, reverse=True):
        while remaining := available[length]:
            best_index = bisect_left(open_bins, (length,))
            gap, packed, num_sequences = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (capacity, (), remaining)
            )
            exact_fits = (
                (length, *complement)
                for complement in sum_index.combinations(gap - length)
            )
            added = next(filter(sum_index.times_available, exact_fits), None) or (
                length,
            ) * min(gap // length, remaining)
            repeats = min(num_sequences, sum_index.times_available(added))
            for piece_length in added:
                available[piece_length] -= repeats
            if sum(added) == gap:
                full_patterns.append(PackingPattern(packed + added, repeats))
            else:
                insort(open_bins, (gap - sum(added), packed + added, repeats))
            if packed and repeats < num_sequences:
                insort(open_bins, (gap, packed, num_sequences - repeats))
    return full_patterns + [
        PackingPattern(packed, repeats) for _, packed, repeats in open_bins
    ]


class _SumIndex:
    """Index for looking up singles, pairs and triples of available lengths by their sum.

    The pairs for a sum are cached on first lookup and pruned as their lengths are exhausted. A triple is a
    length plus a pair. A combination must include a piece within ``tolerance`` of the longest that would fit.
    """

    def __init__(self, available: Counter, tolerance: int):
        self.available, self.leeway = available, tolerance
        self.lengths = sorted(available)
        self.pairs: dict[int, list[int]] = {}

    def combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield the combinations that sum to ``total``, those with fewer and longer pieces first."""
        if total == 0:
            yield ()
        if self.available[total]:
            yield (total,)
        candidates = [
            length
            for length in self.lengths[: bisect_right(self.lengths, total)]
            if self.available[length]
        ]
        min_length = max(candidates, default=0) - self.leeway
        yield from self._pairs(total, min_length, total)
        for longest in reversed(
            candidates[bisect_left(candidates, max(min_length, total / 3)) :]
        ):
            yield from (
                (longest, *pair) for pair in self._pairs(total - longest, 0, longest)
            )

    def times_available(self, lengths: tuple[int, ...]) -> int:
        return min(
            self.available[length] // count
            for length, count in Counter(lengths).items()
        )

    def _pairs(
        self, total: int, min_length: int, max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Return the pairs summing to ``total`` whose longer piece is between ``min_length`` and ``max_length``."""
        if total not in self.pairs:
            self.pairs[total] = self.lengths[
                bisect_left(self.lengths, total / 2) : bisect_left(self.lengths, total)
            ]
        longer = [
            length
            for length in self.pairs[total]
            if self.available[length] and self.available[total - length]
        ]
        self.pairs[total] = longer
        return (
            (length, total - length)
            for length in reversed(
                longer[
                    bisect_left(longer, min_length) : bisect_right(longer, max_length)
                ]
            )
        )


def _slots(patterns: list[PackingPattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first row number, first sequence id and offset of each pattern slot, ordered by piece length."""
    slots, sequence_id = [], 0
    for lengths, repeats in patterns:
        slots += [
            (length, sequence_id, offset, repeats)
            for length, offset in zip(lengths, sizes_to_bounds(lengths))
        ]
        sequence_id += repeats
    _, sequence_ids, offsets, counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return sizes_to_bounds(counts)[:-1], sequence_ids, offsets
