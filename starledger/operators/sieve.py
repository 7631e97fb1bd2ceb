"""A Bloom filter that pre-filters a large table before it is shuffled for a selective join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a table of at most this many 64-bit words, which bounds the broadcast size. The
# false positive rate is about 1% at five million keys, and rises gradually beyond that.
MAX_WORDS = 2**20
BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Null is treated as a regular key. Follow this with the exact join.
    """
    return _probe_bloom_filter(df, keys_df, keys, "left_semi")


def exclude_bloom_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep exactly the rows that ``apply_bloom_filter`` drops."""
    return _probe_bloom_filter(df, keys_df, keys, "left_anti")


def flag_bloom_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a column that is true for the rows that ``apply_bloom_filter`` keeps."""
    probed_df = _probe_bloom_filter(df, keys_df, keys, "left")
    return probed_df.withColumn(flag_column, F.col("_word").isNotNull()).drop(
        "_word", "_bits"
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = keys_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index, mask = _get_word_index_and_mask(F.xxhash64(*keys))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _get_word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the high bits of a key's hash, and the bitmask from the low bits."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return F.shiftrightunsigned(key_hash, 32) % MAX_WORDS, mask
