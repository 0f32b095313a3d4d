"""A bounded-size Bloom filter for dropping non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words. The false positive rate is about 1% at 4 million keys and 25% at 20 million.
WORDS = 2**20
_BIT_OFFSETS = (40, 46, 52)


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that is true if the row's ``key`` is non-null and may be in ``keys``.

    ``rows`` is not shuffled, and rows with the same key get the same flag. False positives are possible, so flagged
    rows still need an exact check. More keys raise the false positive rate, but the broadcast size stays bounded.
    """
    word_index, mask = _bloom_word_and_mask(xxhash64(key))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = col(key).isNotNull() & col("_bits").bitwiseAND(mask).eqNullSafe(
        mask
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn(name, might_contain).drop(*bloom_filter.columns)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep only the rows flagged by :func:`with_bloom_filter_flag`."""
    return (
        with_bloom_filter_flag(rows, keys, key, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the filter word index for a hash and its bitmask within that word."""
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(WORDS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
