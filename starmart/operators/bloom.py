"""A distributed Bloom filter, stored as a DataFrame so that it can scale to any size.

All bits of a key lie in one 64-bit word (the blocked Bloom filter of Putze, Sanders and Singler, 2007).
Building is therefore a grouped bitwise OR, and probing is an equi-join on the word index. No machine
holds the whole filter, except for the size-limited one that :func:`split_by_keys` broadcasts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keyed import join_lookup
from starmart.runtime import materialize

# About a 0.7% false positive rate. A word and its index take 16 bytes, which is under 4 bytes per key.
KEYS_PER_WORD = 4.5
BITS_PER_KEY = 6

# A broadcast filter is capped at 32 MiB of words, enough for 19 million keys. Its words are packed into blocks.
BROADCAST_WORDS, BLOCK_WORDS = 2**22, 16


def build_filter(keys_df: DataFrame, key: Sequence[str], capacity: int) -> DataFrame:
    """Build a Bloom filter sized for about ``capacity`` keys. Every row stores the filter's size in ``words``."""
    num_words = F.lit(math.ceil(capacity / KEYS_PER_WORD) + 1).cast("bigint")
    hashed = keys_df.select(
        _word(key, num_words).alias("word"), _mask(key).alias("bits")
    )
    return (
        hashed.groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumn("words", num_words)
    )


def probe_filter(
    rows: DataFrame, key: Sequence[str], bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add boolean column ``name``: true if the row's key may be in the filter, false if it is definitely absent."""
    size_row = bloom_filter.select("words").first()
    hashed = rows.withColumn(
        "_word", _word(key, F.lit(size_row.words if size_row else 1))
    )
    probed = join_lookup(
        hashed,
        bloom_filter.selectExpr("word AS _word", "bits AS _bits"),
        ["_word"],
        "left",
    )
    mask = _mask(key)
    return probed.select(
        *rows.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(name)
    )


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys_df`` and definite non-matches.

    The filter is sized for ``capacity`` keys, up to the broadcast cap. Overfilling it only adds false positives.
    """
    num_words = F.lit(
        min(math.ceil(capacity / KEYS_PER_WORD) + 1, BROADCAST_WORDS)
    ).cast("bigint")
    # Cast to the same key types first, because equal numbers of different types hash differently.
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(keys_df.schema[name].dataType) for name in key]
    )
    word_index = _word(["_key"], num_words)
    bit_columns = {
        "_block": F.floor(word_index / BLOCK_WORDS),
        "_slot": word_index % BLOCK_WORDS,
        "_mask": _mask(["_key"]),
    }
    build_df, probe_df = (
        df.withColumn("_key", key_hash).withColumns(bit_columns)
        for df in (keys_df, rows)
    )

    slots = [
        F.expr(f"bit_or(IF(_slot = {slot}, _mask, 0L))") for slot in range(BLOCK_WORDS)
    ]
    blocks = materialize(build_df.groupBy("_block").agg(F.array(*slots).alias("_bits")))
    probed = probe_df.join(F.broadcast(blocks), "_block", "left")
    might_match = F.expr("(_bits[int(_slot)] & _mask) <=> _mask")
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def _word(key: Sequence[str], num_words: Column) -> Column:
    return F.pmod(F.xxhash64(*key), num_words)


def _mask(key: Sequence[str]) -> Column:
    """Return the key's bitmask within its word. Each bit position comes from six bits of a second hash."""
    second_hash = f"xxhash64('bits', {', '.join(key)})"
    positions = [
        f"int(shiftright({second_hash}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    ]
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
