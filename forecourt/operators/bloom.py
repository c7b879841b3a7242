"""A distributed Bloom filter, stored as a DataFrame so that it can scale beyond one machine.

The filter has one row per 64-bit word. All bits for a key fall in the same word, so building it is
an aggregation and probing it is a single equi-join. With four keys per word and six bits per key,
the false positive rate is about 0.4 percent.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from forecourt.functions.nulls import all_not_null
from forecourt.operators.joins import lookup

KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def _word_index(key: str, n_words: int) -> Column:
    return pmod(xxhash64(key), lit(n_words))


def _bit_mask(key: str) -> Column:
    """Build the key's bit mask, using each six-bit slice of a second hash as a bit position."""
    hashes = [
        shiftright(xxhash64(key, lit(1)), 6 * index) for index in range(BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    masks = [
        call_function("shiftleft", one, h.bitwiseAND(63).cast("int")) for h in hashes
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, sized by approximate distinct count."""
    (n_keys,) = df.agg(approx_count_distinct(key)).first()
    n_words = math.ceil(n_keys / KEYS_PER_WORD) or 1
    return (
        df.filter(all_not_null(key))
        .groupBy(_word_index(key, n_words).alias("word"))
        .agg(
            bit_or(_bit_mask(key)).alias("bits"),
            lit(n_words).cast("bigint").alias("n_words"),
        )
    )


def might_contain(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every key in the filter and for rare false positives."""
    first_row = bloom_filter.select("n_words").first()
    indexed = df.withColumn(
        "_word", _word_index(key, first_row.n_words if first_row else 1)
    )
    words = bloom_filter.select(col("word").alias("_word"), col("bits").alias("_bits"))
    all_bits_set = col("_bits").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    flagged = lookup(indexed, words, ["_word"]).withColumn(
        flag_col, isnotnull(key) & all_bits_set
    )
    return flagged.drop("_word", "_bits")
