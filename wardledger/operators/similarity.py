"""Similarity self-join that finds all string pairs within edit distance 2 without an all-pairs comparison.

When a string is split into segments, two edits affect at most two of them. The rest appear unchanged, at nearly the
same offset, in any matching string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each string therefore gets one
signature per pair of masked segments, and only strings that share a signature are compared.

Three segments produce few signatures, but with low selectivity: common first names create oversized buckets. Strings
in those buckets are re-bucketed with twice as many segments, until the buckets are small or the segments are so short
that a bucket contains only near matches. Refinement never drops a matching pair.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.frames import union_all
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.session import get_shuffle_partitions
from wardledger.storage.scratch import materialize, materialize_and_count

MAX_EDIT_DISTANCE = 2
INITIAL_SEGMENTS = 3
MAX_SEGMENTS = 48
BUCKET_SIZE_THRESHOLD = 128


def find_similar_text_pairs(
    texts: DataFrame, bucket_size_threshold: int = BUCKET_SIZE_THRESHOLD
) -> DataFrame:
    """Return ``(block, text_a, text_b, distance)`` pairs at edit distance 1 or 2 from distinct ``(block, text)`` rows.

    Both strings in a pair belong to the same block, and ``text_a`` sorts first. ``texts`` is scanned several times.
    """
    pair_dfs = []
    n_segments = INITIAL_SEGMENTS
    while True:
        signatures = _generate_signatures(texts, n_segments)
        bucket_stats = signatures.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.max("own").alias("has_own"),
            F.max("can_refine").alias("can_refine"),
        )
        needs_refinement = (F.col("size") > bucket_size_threshold) & F.col("can_refine")
        candidate_buckets = bucket_stats.filter(
            F.col("has_own") & (F.col("size") > 1)
        ).select("bucket", needs_refinement.alias("crowded"))
        candidate_buckets, n_oversized = materialize_and_count(
            candidate_buckets, F.col("crowded")
        )
        signatures = materialize(
            join_splitting_hot_keys(
                signatures.drop("can_refine"), candidate_buckets, ["bucket"]
            )
        )
        pair_dfs.append(_verify_candidate_pairs(signatures.filter(~F.col("crowded"))))
        if not n_oversized:
            return union_all(pair_dfs).distinct()
        # More segments multiply the row count, so repartition across all tasks even if few strings remain.
        texts_to_refine = signatures.filter("crowded").select("block", "text")
        texts = texts_to_refine.repartition(
            get_shuffle_partitions(texts.sparkSession), "block", "text"
        ).distinct()
        n_segments *= 2


def _enumerate_segment_masks(n_segments: int) -> list[tuple[int, int, int, int]]:
    """List every way to mask two segments as ``(first, second, length_diff, shift)``.

    The string is assumed to be ``length_diff`` characters longer than its match, with ``shift`` of them in the first
    masked segment. Adjacent masked segments form one gap that absorbs both edits; non-adjacent ones take one edit each.
    """
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(n_segments), 2)
        for length_diff in range(MAX_EDIT_DISTANCE + 1)
        for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
    ]


def _generate_signatures(texts: DataFrame, n_segments: int) -> DataFrame:
    """Generate each string's index signatures (``own``) and probe signatures for matches of equal or shorter length."""
    masks_sql = ", ".join(
        f"struct{mask}" for mask in _enumerate_segment_masks(n_segments)
    )
    with_masks = texts.select(
        "block",
        "text",
        F.expr(f"inline(array({masks_sql})) AS (first, second, growth, shift)"),
    )
    text, first, second, length_diff, shift = map(
        F.col, ("text", "first", "second", "growth", "shift")
    )
    match_length = F.length(text) - length_diff

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment.cast("bigint") * match_length / n_segments).cast("int")

    prefix = F.substr(text, F.lit(1), segment_offset(first))
    middle = F.substr(
        text,
        segment_offset(first + 1) + shift + 1,
        segment_offset(second) - segment_offset(first + 1),
    )
    suffix = F.substr(text, segment_offset(second + 1) + length_diff + 1)
    return with_masks.filter(match_length >= 0).select(
        F.xxhash64("block", match_length, first, second, prefix, middle, suffix).alias(
            "bucket"
        ),
        "block",
        "text",
        ((length_diff == 0) & (shift == 0)).alias("own"),
        ((match_length > n_segments) & F.lit(n_segments < MAX_SEGMENTS)).alias(
            "can_refine"
        ),
    )


def _verify_candidate_pairs(signatures: DataFrame) -> DataFrame:
    index_signatures = signatures.filter("own").select(
        "bucket", "block", F.col("text").alias("partner")
    )
    candidates = join_splitting_hot_keys(
        signatures, index_signatures, ["bucket", "block"]
    ).filter(F.col("text") != F.col("partner"))
    return candidates.select(
        "block",
        F.least("text", "partner").alias("text_a"),
        F.greatest("text", "partner").alias("text_b"),
        F.levenshtein("text", "partner", MAX_EDIT_DISTANCE).alias("distance"),
    ).filter(F.col("distance") > 0)
