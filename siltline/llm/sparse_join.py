"""Join a small set of keys to a large, wide table without shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def sparse_join(wide_df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join on ``join_key``, prefiltering ``wide_df`` with a broadcast bitmap of the key hashes in ``keys_df``.

    The filter has no false negatives. Its false positive rate grows with the number of keys.
    """
    word_index = pmod(xxhash64(join_key), lit(BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, hash({join_key}))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return wide_df.join(broadcast(bitmap), might_match, "semi").join(keys_df, join_key)
