"""A distributed Bloom filter stored as a table of 64-bit words, so that it can scale beyond a single machine.

All the bits of a key fall in one word, so building takes one aggregation and probing takes one join on the word index,
which hashing distributes evenly. With four keys per word, the false positive rate is about 0.4%.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over ``keys`` as ``(word, bits, n_words)`` rows, using about four bytes per distinct key."""
    key_hash = F.xxhash64(*keys)
    n_keys = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key_hash))).first()[0]
    n_words = max(1, math.ceil(n_keys / KEYS_PER_WORD))
    bloom_df = df.groupBy(_word(key_hash, n_words).alias("word")).agg(
        F.bit_or(_bits(key_hash)).alias("bits")
    )
    return bloom_df.withColumn(
        "n_words", F.lit(n_words).cast("bigint")
    ).sortWithinPartitions("word")


def probe_bloom_filter(
    df: DataFrame, keys: Sequence[Column], bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is false only for keys that are definitely not in the filter.

    The keys must have the types that the filter was built from, and ``df`` should have one row per key.
    """
    size_row = bloom_df.select("n_words").first()
    if size_row is None:
        return df.withColumn(output_col, F.lit(False))
    key_hash = F.xxhash64(*keys)
    probe_df = df.withColumns(
        {"word": _word(key_hash, size_row["n_words"]), "wanted": _bits(key_hash)}
    )
    might_contain = (
        F.col("bits").bitwiseAND(F.col("wanted")).eqNullSafe(F.col("wanted"))
    )
    return probe_df.join(bloom_df, "word", "left").select(
        *df.columns, might_contain.alias(output_col)
    )


def _word(key_hash: Column, n_words: int) -> Column:
    return F.pmod(key_hash, F.lit(n_words))


def _bits(key_hash: Column) -> Column:
    rehashed = F.xxhash64(key_hash)
    positions = (
        F.shiftright(rehashed, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ),
    )
