"""Near-duplicate detection with ProbMinHash.

Texts are represented as frequency-weighted bags of word shingles. Exact duplicates are collapsed, signatures are split
into LSH bands, and texts that share a band are verified by their exact probability Jaccard similarity (see
``near_links``). A cluster is a connected component of the verified pairs. Only texts that share a band with a
different text are shuffled.

Case and whitespace are ignored. Null and blank texts form one cluster. A text shorter than a shingle matches only texts
with the same words. Each cluster keeps the row with the smallest id (nulls last), and only one copy of a duplicate row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.exact_dedup import precedence
from wardledger.llm.near_links import (
    SimilarityConfig,
    collect_bucket_leaders,
    cluster_bucket_members,
)
from wardledger.llm.prob_minhash import compute_band_keys, build_shingle_bags
from wardledger.llm.sieve import split_by_bloom_filter, get_bloom_candidates
from wardledger.llm.texts import plain_text, apply_text_udf
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.scratch import materialize, storing_only_result

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's retained id), ``class_size`` and ``kept`` for each input row."""
    rows = _add_content_hash(docs, id_col, text_col)
    sketches = _compute_sketches(rows, similarity)
    components = _find_content_components(rows, sketches, similarity)
    labelled = materialize(
        join_splitting_hot_keys(sketches.drop("bands"), components, ["content"], "left")
    )
    duplicates = labelled.filter("component IS NOT NULL")
    representative = F.min(
        F.struct(precedence(F.col("doc_id")).alias("precedence"), "number", "doc_id")
    )
    clusters = materialize(
        duplicates.groupBy("component").agg(
            representative.alias("first"), F.count("*").alias("size")
        )
    )
    cluster_members = join_splitting_hot_keys(duplicates, clusters, ["component"])
    clustered = cluster_members.select(
        "doc_id", "first.doc_id", "size", F.col("first.number") == F.col("number")
    )
    singletons = labelled.filter("component IS NULL").select(
        "doc_id", "doc_id", F.lit(1), F.lit(True)
    )
    output_cols = ("doc_id", "class_id", "class_size", "kept")
    return clustered.toDF(*output_cols).union(singletons.toDF(*output_cols))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, with all their original columns."""
    rows = _add_content_hash(docs, id_col, text_col)
    components = _find_content_components(
        rows, _compute_sketches(rows, similarity), similarity
    )
    candidates, singletons = split_by_bloom_filter(
        rows.drop("text"), components, "content"
    )
    sort_key = precedence(F.col("doc_id"))
    deduped = candidates.groupBy("content").agg(
        F.min_by("row", sort_key).alias("row"), F.min("doc_id").alias("doc_id")
    )
    labelled = deduped.join(components, "content", "left")
    clusters = labelled.groupBy(
        "component", F.when(F.col("component").isNull(), F.col("content"))
    )
    return singletons.select("row.*").union(
        clusters.agg(F.min_by("row", sort_key).alias("row")).select("row.*")
    )


def _add_content_hash(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(id_col, plain_text(text_col), F.struct("*")).toDF(
        "doc_id", "text", "row"
    )
    return rows.withColumn("content", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))


def _compute_sketches(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize the rows with LSH ``bands`` in place of the text and a unique row id in ``number``."""
    sketches = rows.select(
        "doc_id",
        "content",
        F.octet_length("text").alias("text_bytes"),
        _lsh_bands(similarity),
    )
    return materialize(sketches.withColumn("number", F.monotonically_increasing_id()))


def _lsh_bands(similarity: SimilarityConfig) -> Column:
    def compute_bands(texts: pa.Array) -> pa.Array:
        keys = compute_band_keys(
            build_shingle_bags(texts, similarity.shingle_words),
            similarity.bands,
            similarity.band_size,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * similarity.bands, keys.ravel()
        )

    return apply_text_udf(
        compute_bands, "array<bigint>", "text", slice_bytes=1 << 20
    ).alias("bands")


@storing_only_result
def _find_content_components(
    rows: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``content`` hash that has an exact or near duplicate."""
    content_aggs = (F.first(name).alias(name) for name in ("text_bytes", "bands"))
    nodes = sketches.groupBy("content").agg(
        F.min("number").alias("node"), F.count("*").alias("copies"), *content_aggs
    )
    nodes = materialize(nodes)
    members = _bucket_members(nodes)
    node_leaders = materialize(collect_bucket_leaders(members))
    candidates = get_bloom_candidates(
        rows.select("content", "text"), node_leaders, "content"
    ).dropDuplicates(["content"])
    texts = materialize(
        candidates.join(node_leaders, "content").select("node", "leaders", "text")
    )
    labelled = nodes.join(
        cluster_bucket_members(members, texts, similarity), "node", "left"
    )
    duplicates = labelled.filter("component IS NOT NULL OR copies > 1")
    return duplicates.select(
        "content", F.coalesce("component", "node").alias("component")
    )


@storing_only_result
def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one text, deduplicating buckets with identical members."""
    node_buckets = nodes.select(
        F.explode("bands").alias("bucket"), "node", "content", "text_bytes"
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.count("*").alias("bucket_size"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    by_membership = buckets.filter("bucket_size > 1").groupBy(
        "leader", "bucket_size", "roster"
    )
    distinct_buckets = materialize(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    )
    candidates = materialize(
        get_bloom_candidates(node_buckets, distinct_buckets, "bucket")
    )
    return join_splitting_hot_keys(candidates, distinct_buckets, ["bucket"])
