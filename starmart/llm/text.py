"""Vectorized helpers for the text in an Arrow batch: block slicing, word splitting and hashing.

Ragged lists are stored as one flat array plus offsets (``bounds``), where list ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays are about 20 times the size of the input text, so batches are processed in blocks.
BLOCK_BYTES = 2 << 20

_LOWER_CASE = bytes(range(256)).lower()


class Words(NamedTuple):
    """The words of several texts, as UTF-8 bytes in text order."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(
    list_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. The input must be sorted by ``list_indices``."""
    return pa.ListArray.from_arrays(
        sizes_to_bounds(np.bincount(list_indices, minlength=num_lists)).astype(
            np.int32
        ),
        values,
    )


def to_struct_array(**columns: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def iter_block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(run_starts(sizes_to_bounds(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` bytes each, without splitting any text."""
    return iter_block_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), block_bytes
    )


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy each retain freed memory, and Spark reuses workers across jobs, so their peak usage adds up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of whole texts. It must return one value per text."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_text_slices(texts, block_bytes)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their bounds. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of ``data`` split at ``bounds``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split on runs of the ASCII characters in ``separators``."""
    data, bounds = concat_bytes(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    values = to_binary_array(
        data.translate(_LOWER_CASE, separators),
        sizes_to_bounds(word_ends + 1 - word_starts),
    )
    return Words(values, np.searchsorted(word_starts, bounds))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value. Each distinct value is hashed only once."""
    encoded = values.dictionary_encode()
    unique_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_values), np.uint64, len(unique_values)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_columns(
    word_codes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles of ``width`` word codes as ``width`` columns, and the bounds of each text's shingles.

    A non-empty text with fewer than ``width`` words produces one zero-padded shingle.
    """
    word_counts = np.diff(bounds)
    text_starts = bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(word_codes) + width * len(word_counts), word_codes.dtype)
    padded[concat_ranges(text_starts, word_counts)] = word_codes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    return [
        padded[offset:][shingle_starts] for offset in range(width)
    ], sizes_to_bounds(shingle_counts)


def distinct_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order, and their bounds."""
    columns, bounds = shingle_columns(word_hashes, bounds, width)
    hashes = np.zeros(bounds[-1], np.uint64)
    for column in columns:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column
    hashes = mix64(hashes)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_starts(hashes)
    is_first_occurrence[bounds[bounds < len(hashes)]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return hashes[unique_indices], np.searchsorted(unique_indices, bounds)
