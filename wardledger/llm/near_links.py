"""Find near duplicates within LSH buckets without enumerating all pairs in a bucket.

1. Every bucket member is compared with the bucket's leader. This connects a group of near duplicates of any size with
   a few comparisons per member.
2. Buckets that still span several components are resolved exactly. Members outside the largest component are compared
   with all others in tiles (see ``bucket_tiles``), and each tile emits only the edges that merge two components.
3. Large buckets of unrelated texts with a common passage are pruned first. A member is dropped if so much of its weight
   is on shingles unique to it that it cannot reach the threshold with any other text.
4. If many members remain outside the largest component, they are compared with a few blocks at first and more in each
   pass. Members that have merged into the largest component drop out, so a loosely connected group of near duplicates
   never needs an all-pairs comparison.

All pairs that share a bucket and meet the threshold therefore end up in one component; bucket sizes are never capped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.bucket_tiles import (
    TILE_KEY,
    assign_blocks,
    exceeds_block_limit,
    merge_buckets,
    replicate_to_tiles,
)
from wardledger.llm.prob_minhash import (
    probability_jaccard,
    build_shingle_bags,
    similarity_upper_bounds,
)
from wardledger.llm.texts import map_slices, apply_text_udf
from wardledger.operators.graphs import connected_components
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.session import get_shuffle_partitions
from wardledger.storage.scratch import materialize, materialize_and_count

# A similarity equal to the threshold must pass despite floating-point summation error.
SIMILARITY_TOLERANCE = 1e-9

# Minimum size counted for a text when sizing tile blocks, which also bounds the number of texts per block.
MIN_TEXT_BYTES = 2_048

# Approximate number of members per salt value in the leader join. Salting spreads a large bucket across many tasks.
MEMBERS_PER_PART = 32

# The number of blocks each minor block is compared with in the first pass, and its growth factor per pass.
FIRST_REACH, REACH_GROWTH = 2, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``: by default 2 in 100,000
    at 0.8 and 1 in 10 ** 12 at 0.9. ``block_bytes`` controls the tile size and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 6
    block_bytes: int = 1 << 20


def collect_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return one row per ``content`` and ``node`` with the ``leaders`` of its buckets, at most one per band.

    Each ``leader`` is paired with ``parts``, the number of salt values for the largest bucket it shares with the node.
    """
    n_salts = F.least(
        F.ceil(F.col("bucket_size") / MEMBERS_PER_PART),
        F.lit(get_shuffle_partitions(members.sparkSession)),
    )
    pairs = members.groupBy("content", "node", "leader").agg(
        F.max(n_salts).alias("parts")
    )
    return pairs.groupBy("content", "node").agg(
        F.collect_list(F.struct("leader", "parts")).alias("leaders")
    )


def cluster_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a near duplicate.

    ``members`` needs the columns ``bucket``, ``leader``, ``bucket_size``, ``node`` and ``text_bytes``. ``texts`` needs
    each node's ``text`` and its ``leaders`` from :func:`collect_bucket_leaders`. Both should be materialized because
    they are read several times.
    """
    components = connected_components(_find_leader_edges(texts, similarity))
    labelled = members.filter("bucket_size > 2").join(components, "node", "left")
    cost = F.greatest("text_bytes", F.lit(MIN_TEXT_BYTES)) / similarity.block_bytes
    labelled = labelled.select(
        "bucket",
        "node",
        F.coalesce("component", "node").alias("component"),
        cost.alias("cost"),
    )
    block_members = _prune_isolated_nodes(
        assign_blocks(merge_buckets(materialize(labelled), components)),
        texts,
        similarity,
    )
    block_limit = FIRST_REACH
    while True:
        block_members, n_unresolved = materialize_and_count(
            block_members, exceeds_block_limit(block_limit)
        )
        merges = connected_components(
            _find_tile_edges(
                replicate_to_tiles(block_members.join(texts, "node"), block_limit),
                similarity,
            )
        )
        components = (
            _apply_component_merges(components, merges).union(merges).distinct()
        )
        if not n_unresolved:
            return components
        components = materialize(components)
        block_members = assign_blocks(
            _apply_component_merges(
                block_members.filter(exceeds_block_limit(block_limit)), merges
            )
        )
        block_limit *= REACH_GROWTH


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``component`` with the component it was merged into, if any."""
    joined = join_splitting_hot_keys(
        df, merges.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )


def _find_leader_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between leaders and their near duplicates. Each text lists its leaders, so one join suffices."""

    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(
            pa.concat_arrays([left_texts, right_texts]), similarity.shingle_words
        )
        n = len(left_texts)
        scores = np.array([probability_jaccard(bags[i], bags[n + i]) for i in range(n)])
        return pa.array(scores >= similarity.threshold - SIMILARITY_TOLERANCE)

    node_leaders = texts.select("node", "text", F.inline("leaders"))
    salt = F.pmod(F.xxhash64("node"), F.col("parts"))
    all_salts = F.sequence(F.lit(0), F.col("parts") - 1)
    salted_members = node_leaders.filter("node <> leader").select(
        "leader", salt.alias("part"), "node", "text"
    )
    replicated_leaders = node_leaders.filter("node = leader").select(
        "leader", F.explode(all_salts), "text"
    )
    pairs = salted_members.join(
        replicated_leaders.toDF("leader", "part", "leader_text"), ["leader", "part"]
    )
    verified = pairs.filter(
        apply_text_udf(are_similar, "boolean", "leader_text", "text")
    )
    # Materialize so that the tasks holding the texts do not also have to aggregate the edges.
    return materialize(verified.select("leader", "node").toDF("a", "b"))


def _prune_isolated_nodes(
    block_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """In buckets with several minor blocks, drop the nodes from :func:`_find_isolated_nodes` and reassign blocks."""
    block_members, n_over_limit = materialize_and_count(
        block_members, exceeds_block_limit(1)
    )
    if not n_over_limit:
        return block_members
    large_buckets = block_members.filter(exceeds_block_limit(1))
    isolated_nodes = _find_isolated_nodes(
        texts.join(large_buckets.select("node").distinct(), "node"), similarity
    )
    return block_members.filter(~exceeds_block_limit(1)).unionByName(
        assign_blocks(large_buckets.join(isolated_nodes, "node", "left_anti"))
    )


def _find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes whose fraction of shingle weight shared with all other texts combined is below the threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = build_shingle_bags(batch["text"], similarity.shingle_words)
        columns = [
            bags.shingles.view(np.int64),
            batch["node"].take(bags.owners),
            bags.shares,
        ]
        return pa.record_batch(columns, names=["shingle", "node", "share"])

    by_shingle = map_slices(
        texts, explode_shingles, "shingle bigint, node bigint, share double"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("share").alias("share"),
    )
    unique_weights = (
        shingle_stats.filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
    )
    return unique_weights.filter(
        F.col("share") > 1 - similarity.threshold + 2 * SIMILARITY_TOLERANCE
    ).select("node")


def _find_tile_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges between components that have a near-duplicate pair within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        is_candidate = np.triu(
            similarity_upper_bounds(bags)
            >= similarity.threshold - 2 * SIMILARITY_TOLERANCE,
            1,
        )
        components = tile["component"].to_numpy().copy()
        edges = []
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (components != components[i])):
                disconnected = components[i] != components[j]
                if (
                    disconnected
                    and probability_jaccard(bags[i], bags[j])
                    >= similarity.threshold - SIMILARITY_TOLERANCE
                ):
                    edges.append((components[i], components[j]))
                    components[components == components[j]] = components[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    return (
        tiles.select(*TILE_KEY, "component", "text")
        .groupBy(*TILE_KEY)
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
