"""Bloom filter pre-filtering to avoid shuffling wide rows that have no matching key."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.storage.scratch import materialize

# The filter table holds at most this many 64-bit words regardless of the number of keys, so it is safe to broadcast.
FILTER_WORDS = 1 << 20


class BloomSplit(NamedTuple):
    """Rows split into possible key matches (``suspects``) and definite non-matches (``others``)."""

    suspects: DataFrame
    others: DataFrame


def split_by_bloom_filter(rows: DataFrame, wanted: DataFrame, key: str) -> BloomSplit:
    """Split rows by a Bloom filter of the ``wanted`` keys, without shuffling them.

    Candidate matches still need an exact join or grouping. The false positive rate rises as the filter saturates,
    from about ten million keys; this affects performance but not correctness.
    """
    bloom_df = materialize(_build_bloom_words(wanted, key))
    return BloomSplit(
        _probe_bloom_filter(rows, bloom_df, key, passing=True),
        _probe_bloom_filter(rows, bloom_df, key, passing=False),
    )


def get_bloom_candidates(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return only the candidates of :func:`split_by_bloom_filter`. Read them once: the filter is not materialized."""
    return _probe_bloom_filter(rows, _build_bloom_words(wanted, key), key, passing=True)


def _build_bloom_words(wanted: DataFrame, key: str) -> DataFrame:
    word_idx, mask = _place(key)
    return wanted.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _probe_bloom_filter(
    rows: DataFrame, bloom_df: DataFrame, key: str, passing: bool
) -> DataFrame:
    word_idx, mask = _place(key)
    joined_df = rows.join(F.broadcast(bloom_df), word_idx == F.col("_word"), "left")
    return joined_df.filter(
        F.col("_bits").bitwiseAND(mask).eqNullSafe(mask) == passing
    ).drop("_word", "_bits")


def _place(key: str) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), _bloom_bit_mask(key_hash)


def _bloom_bit_mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, _extract_bit_index(key_hash, shift))
        for shift in (40, 46, 52)
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _extract_bit_index(key_hash: Column, shift: int) -> Column:
    return F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
