"""Filter a large table by a set of keys, dropping most unmatched rows before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.assembly import join_null_safe

# Maximum number of 64-bit blocks in the Bloom filter, regardless of the key count. The false
# positive rate is about 1 in 1,000 for a million keys, and 1 in 15 for ten million.
_BLOCKS = 1 << 20


def bloom_filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match ``keys_df`` on all of its columns, plus some false positives.

    Only a bounded-size Bloom filter is broadcast, so hot keys add no cost. Rows with the same key
    are kept or dropped together. Matching is null-safe, and key column types must be identical.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    block = F.pmod(key_hash, F.lit(_BLOCKS))
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int")
        )
        for shift in (46, 52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys_df.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (block == F.col("_block")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "semi")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows matching ``keys_df``, using a Bloom filter to reduce the shuffle."""
    return join_null_safe(
        bloom_filter_by_keys(df, keys_df), keys_df, keys_df.columns, "semi"
    )
