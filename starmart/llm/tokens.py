"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.text import (
    iter_block_slices,
    sizes_to_bounds,
    to_binary_array,
    concat_bytes,
    parent_indices,
    concat_ranges,
    release_memory,
    iter_text_slices,
)

ID_DTYPE = np.dtype("<u4")

# Size limit of the per-task cache that avoids re-tokenizing repeated words. The cache is cleared once it is exceeded.
_KNOWN_BYTES = 32 << 20

# The tokenizer is fastest on strings of about this size.
_CALL_BYTES = 1 << 10

# Lead bytes that cannot start a whitespace character: all except control characters, the ASCII space and the
# UTF-8 lead bytes of other Unicode spaces.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece may be
    shorter than ``capacity``. Null or empty text yields only ``eos_id``, and duplicate rows yield duplicate
    pieces. The tokenizer file is read once on the driver and shipped in the closure, so executors do not need it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(tokenizer_json)
            for block in iter_text_slices(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][block])
                yield _split_into_pieces(
                    batch["doc_id"][block],
                    np.insert(ids, bounds[1:], eos_id),
                    np.diff(bounds) + 1,
                    capacity,
                )
                release_memory()

    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {doc_id_type}, piece int, start bigint, length bigint, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = parent_indices(sizes_to_bounds(piece_counts))
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    serialized_ids = to_binary_array(
        ids, sizes_to_bounds(stop - start) * ID_DTYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        stop - start,
        serialized_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and produces exactly the same ids as the tokenizer.

    A plain byte-level tokenizer never merges across the space before a non-whitespace character, so text can
    safely be split there. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and their bounds."""
        data, bounds = concat_bytes(texts)
        split_offsets = self._cuts(np.frombuffer(data, np.uint8), bounds)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        token_counts = self.counts[cache_indices]
        return (
            self.pool[concat_ranges(self.starts[cache_indices], token_counts)],
            sizes_to_bounds(token_counts)[np.searchsorted(split_offsets, bounds)],
        )

    def _forget(self) -> None:
        self.known, self.pool = pa.array([], pa.large_binary()), np.zeros(0, ID_DTYPE)
        self.starts = self.counts = np.zeros(0, np.uint32)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, tokenizing and caching any that are missing."""
        if (
            sum(
                array.nbytes
                for array in (self.known, self.pool, self.starts, self.counts)
            )
            > _KNOWN_BYTES
        ):
            self._forget()
        # Look up the cached words in ``words``, so that the hash table is built on the smaller array.
        word_indices = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(uncached_words)
        )
        ids, starts, counts = self._encode_words(uncached_words)
        self.starts = np.append(
            self.starts, (starts + len(self.pool)).astype(np.uint32)
        )
        self.counts = np.append(self.counts, counts.astype(np.uint32))
        self.pool = np.append(self.pool, ids)
        self.known = pa.concat_arrays([self.known, uncached_words])
        return cache_indices

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.by_words:
            space_offsets = np.flatnonzero(data[:-1] == 0x20)
            is_split_point[space_offsets] = _IS_VISIBLE_LEAD_BYTE[
                data[1:][space_offsets]
            ]
            is_split_point[bounds - 1] = False
        is_split_point[bounds] = True
        return np.flatnonzero(is_split_point)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each word's start offset and token count.

        Words that begin at a safe split point are concatenated for tokenization, then separated by token byte lengths.
        """
        data, bounds = concat_bytes(words)
        data = np.frombuffer(data + b" ", np.uint8)
        word_lengths = np.diff(bounds)
        can_concat = (
            self.by_words
            & (word_lengths > 1)
            & (data[bounds[:-1]] == 0x20)
            & _IS_VISIBLE_LEAD_BYTE[data[bounds[:-1] + 1]]
        )
        data, bounds = concat_bytes(words.filter(can_concat))
        id_chunks = [np.zeros(0, ID_DTYPE)]
        counts = [np.zeros(0, np.int64)]
        for block in iter_block_slices(np.diff(bounds), _CALL_BYTES):
            word_bounds = bounds[block.start : block.stop + 1]
            id_chunks.append(
                np.array(
                    self._ids([data[word_bounds[0] : word_bounds[-1]].decode()])[0],
                    ID_DTYPE,
                )
            )
            counts.append(
                np.diff(
                    np.searchsorted(
                        sizes_to_bounds(self.token_bytes[id_chunks[-1]]),
                        word_bounds - word_bounds[0],
                    )
                )
            )
        standalone_words = words.filter(~can_concat).cast(pa.large_string())
        for block in iter_text_slices(standalone_words, _CALL_BYTES):
            encoded = self._ids(standalone_words[block].to_pylist())
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), ID_DTYPE))
            counts.append(np.fromiter(map(len, encoded), np.int64))
        counts = np.concatenate(counts)
        inverse_order = np.argsort(
            np.argsort(~can_concat, kind="stable"), kind="stable"
        )
        return (
            np.concatenate(id_chunks),
            sizes_to_bounds(counts)[inverse_order],
            counts[inverse_order],
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether token characters map one-to-one to input bytes and pre-tokenization uses the standard regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )
