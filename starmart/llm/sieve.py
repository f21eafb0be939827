"""Pre-filter rows against a very large key set without shuffling them.

The keys are inserted into a blocked Bloom filter of bounded size. It is a table of bitmaps, and all bits of a
key fall in the same bitmap, so building it is a grouped aggregation and probing it is a broadcast join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime import write_and_reload

# Size of the bitmaps produced by ``bitmap_construct_agg``.
_BITMAP_BITS = 32_768

# Gives a false positive rate of about 1.4%.
_BITS_PER_KEY, _KEYS_PER_BITMAP = 3, 3000

# Caps the filter at 64 MiB. At ``MOST_KEYS`` keys, the false positive rate is about 30%.
_MAX_BITMAPS = 16_384
MOST_KEYS = 4 * _KEYS_PER_BITMAP * _MAX_BITMAPS


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, key: str, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``build_side`` and those whose key definitely is not.

    The filter is sized for ``capacity`` keys. Both outputs have only the columns of ``rows``. Rows with a null
    key go to the second output.
    """
    num_bitmaps = min(capacity // _KEYS_PER_BITMAP + 1, _MAX_BITMAPS)
    bitmap_idx, bits = _bit_positions(build_side[key], num_bitmaps)
    set_bits = build_side.select(
        bitmap_idx.alias("number"), F.explode(F.array(*bits)).alias("bit")
    )
    bitmaps = write_and_reload(
        set_bits.groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )

    # Cast to the build side's key type, because equal numbers of different types hash differently.
    bitmap_idx, bits = _bit_positions(
        rows[key].try_cast(build_side.schema[key].dataType), num_bitmaps
    )
    probed = rows.join(F.broadcast(bitmaps), bitmap_idx == bitmaps["number"], "left")
    might_match = reduce(
        and_, (_is_set(bitmaps["bitmap"], bit) for bit in bits), rows[key].isNotNull()
    ).eqNullSafe(True)
    return probed.filter(might_match).select(rows["*"]), probed.filter(
        ~might_match
    ).select(rows["*"])


def _bit_positions(key: Column, size: int) -> tuple[Column, list[Column]]:
    """Return a key's bitmap index and its bit positions within that bitmap."""
    bits = [
        F.pmod(F.xxhash64(key, F.lit(seed)), _BITMAP_BITS)
        for seed in range(_BITS_PER_KEY)
    ]
    return F.pmod(F.xxhash64(key), size), bits


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
