"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017), with LSH banding and Jaccard estimation.

Each shingle is hashed to one of 256 buckets, and each bucket stores its minimum hash in floating-point form: six
bits for the leading-zero count and ten for the mantissa. A register value of 0 marks an empty bucket.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starmart.llm.text import (
    to_binary_array,
    distinct_shingles,
    hash_values,
    concat_bytes,
    mix64,
    parent_indices,
    to_struct_array,
    run_starts,
    split_words,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])
SKETCH_FIELDS = "n_shingles bigint, fingerprint binary, sketch binary"

# A pair remains a candidate unless its estimate is this many standard errors below the threshold.
_ERROR_MARGIN = 5


def sketch_texts(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute the cardinality, 128-bit fingerprint and sketch of each text's set of ``width``-word shingles."""
    words = split_words(texts)
    hashes, bounds = distinct_shingles(hash_values(words.values), words.bounds, width)
    register_idx = parent_indices(bounds) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_hash_idx = np.flatnonzero(run_starts(register_idx))
    fraction, exponent = np.frexp(
        (hashes[min_hash_idx] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(texts), BUCKETS), np.uint16)
    registers.ravel()[register_idx[min_hash_idx]] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa

    sketches = np.zeros(len(texts), SKETCH_DTYPE)
    sketches["size"], sketches["registers"] = np.diff(bounds), registers
    packed = to_binary_array(
        sketches.tobytes(), np.arange(len(texts) + 1) * SKETCH_DTYPE.itemsize
    ).cast(pa.binary())
    fingerprints = pa.array(
        [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(bounds.tolist())
        ]
    )
    return to_struct_array(
        n_shingles=np.diff(bounds), fingerprint=fingerprints, sketch=packed
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``miss_rate``, or 1."""
    valid_widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(sketches: pa.Array, width: int) -> pa.ListArray:
    """Hash each band of ``width`` registers to an LSH key. The sketched sets must be non-empty."""
    num_bands = BUCKETS // width
    registers = _densify(_unpack_sketches(sketches)["registers"])
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(sketches), 1)
    )
    for i in range(width):
        keys = mix64(keys + registers[:, i * num_bands : (i + 1) * num_bands])
    return pa.ListArray.from_arrays(
        np.arange(len(keys) + 1, dtype=np.int32) * num_bands,
        keys.view(np.int64).ravel(),
    )


def estimate_jaccard(
    sketch: np.void, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates against ``others``, and the number of buckets each one uses."""
    non_empty = sketch["registers"] > 0
    matches = np.count_nonzero(
        (others["registers"] == sketch["registers"]) & non_empty, axis=1
    )
    sample_size = np.maximum(
        np.count_nonzero((others["registers"] > 0) | non_empty, axis=1), 1
    )
    return (
        np.maximum(matches - expected_collisions(sketch["size"], others["size"]), 0)
        / sample_size,
        sample_size,
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of registers that match by chance between two disjoint sets.

    Two minimum hashes in a bucket collide if they have the same exponent and the same truncated mantissa.
    """
    load = size / BUCKETS
    other_load = other_sizes / BUCKETS
    scales = 0.5 ** np.arange(32)
    exponent_probs = np.diff(np.exp(-np.outer(load + other_load, scales)))
    return (
        BUCKETS
        * load
        * other_load
        / np.maximum(load + other_load, 1e-9)
        * (exponent_probs @ scales[1:])
        / (1 << MANTISSA_BITS)
    )


def sketch_comparer(
    sketches: pa.Array, similarity: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that flags which candidates may meet the ``similarity`` threshold against a given sketch."""
    unpacked = _unpack_sketches(sketches)

    def may_be_similar(sketch_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
        sketch = unpacked[sketch_idx]
        candidates = unpacked[candidate_idx]
        estimate, sample_size = estimate_jaccard(sketch, candidates)
        # Finite population correction: buckets sample the union without replacement, so small sets are nearly exact.
        correction = np.maximum(
            1 - sample_size * (1 + similarity) / (sketch["size"] + candidates["size"]),
            0,
        )
        std_error = np.sqrt(similarity * (1 - similarity) * correction / sample_size)
        return estimate + _ERROR_MARGIN * std_error + 0.5 / sample_size >= similarity

    return may_be_similar


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(concat_bytes(sketches)[0], SKETCH_DTYPE)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed random probe sequence.

    This makes band collisions between short texts reflect their similarity rather than shared empty buckets.
    """
    original = registers.ravel()
    dense = original.copy()
    empty_idx = np.flatnonzero(original == 0)
    for probes in (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
        .T
    ):
        bucket = empty_idx & (BUCKETS - 1)
        dense[empty_idx] = fill_values = original[empty_idx - bucket + probes[bucket]]
        empty_idx = empty_idx[fill_values == 0]
    return dense.reshape(-1, BUCKETS)
