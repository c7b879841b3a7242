"""Fixed-size bitmaps that filter out most rows of a large table before a shuffle.

A bitmap is a DataFrame with one row per non-zero 64-bit word, so it has at most about a million
rows. There are no false negatives, but the false positive rate grows as the bitmap fills up, so the
filter must be followed by an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

BITMAP_WORDS = 1 << 20


def _word_index(hash_col: Column) -> Column:
    return shiftright(hash_col, 6).bitwiseAND(BITMAP_WORDS - 1)


def _bit_mask(hash_col: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
    )


def build_bitmap(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a bitmap with a bit set for each row, indexed by the low bits of its hash."""
    return df.groupBy(_word_index(hash_col).alias("_word")).agg(
        bit_or(_bit_mask(hash_col)).alias("_bits")
    )


def filter_by_bitmap(
    df: DataFrame, hash_col: Column, bitmap: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose hash may be in the bitmap or, with `left_anti`, is definitely absent."""
    is_bit_set = (_word_index(hash_col) == col("_word")) & (
        col("_bits").bitwiseAND(_bit_mask(hash_col)) != 0
    )
    return df.join(broadcast(bitmap), is_bit_set, how)
