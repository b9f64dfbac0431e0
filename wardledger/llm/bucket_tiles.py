"""Partition each bucket's remaining pairwise comparisons into tiles of bounded size.

A *member* is a ``node`` in a ``bucket``, with its current connected ``component`` and its ``cost``, the fraction of a
block that its text occupies. Members of the same component need no comparison, so only minor members (those outside the
bucket's largest component) are compared, both with each other and with the rest. A tile is a pair of blocks in a bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.scratch import materialize

MEMBER_COLUMNS = ("bucket", "node", "component", "cost")
TILE_KEY = ("bucket", "low", "high")

# Only merge buckets holding at least this fraction of a component, so the result is never much larger than its inputs.
BUCKET_MERGE_FRACTION = 1 / 8


def merge_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, merging buckets that are dominated by the same component.

    A cluster of near-duplicates dominates one bucket per band, with mostly the same members. Merging sends each text
    to the tiles once instead of once per band. Members that shared a bucket still share one afterwards.
    """
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    buckets = _find_multi_component_buckets(members).select(
        "bucket", "total", "major.*"
    )
    should_merge = (2 * F.col("cost") >= F.col("total")) & (
        F.col("members") >= F.col("size") * BUCKET_MERGE_FRACTION
    )
    merged_id = F.when(should_merge, F.xxhash64("component")).otherwise(F.col("bucket"))
    mapping = join_splitting_hot_keys(
        buckets, component_sizes, ["component"], "left"
    ).select("bucket", merged_id.alias("pool"))
    mapped_members = join_splitting_hot_keys(members, materialize(mapping), ["bucket"])
    return (
        mapped_members.withColumn("bucket", F.col("pool"))
        .select(*MEMBER_COLUMNS)
        .distinct()
    )


def assign_blocks(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, each assigned to a ``block`` by hash.

    The first ``minor_blocks`` of a bucket's ``blocks`` hold the minor members.
    """
    members = materialize(members.select(*MEMBER_COLUMNS))
    minor_blocks = F.ceil(F.col("total") - F.col("major.cost"))
    major_blocks = F.ceil("major.cost")
    node_hash = F.xxhash64("node")
    is_major = F.col("component") == F.col("major.component")
    block = F.when(is_major, minor_blocks + F.pmod(node_hash, major_blocks)).otherwise(
        F.pmod(node_hash, minor_blocks)
    )
    return join_splitting_hot_keys(
        members, _find_multi_component_buckets(members), ["bucket"]
    ).select(
        *MEMBER_COLUMNS,
        block.alias("block"),
        minor_blocks.alias("minor_blocks"),
        (minor_blocks + major_blocks).alias("blocks")
    )


def exceeds_block_limit(block_limit: int) -> Column:
    """Return whether an assigned member's bucket has more than ``block_limit`` minor blocks."""
    return F.col("minor_blocks") > block_limit


def replicate_to_tiles(assigned_members: DataFrame, block_limit: int) -> DataFrame:
    """Replicate each member to every tile that contains its block, adding the tile's ``low`` and ``high`` blocks.

    Each minor block is paired with every other block, which fully resolves the bucket. If :func:`exceeds_block_limit`
    is true, each minor block selects at most ``block_limit`` partners and the bucket needs another round of assignment.
    """
    block = F.col("block")
    blocks = F.col("blocks")
    minor_blocks = F.col("minor_blocks")
    is_minor = block < minor_blocks
    all_partners = F.sequence(
        F.lit(0), F.when(is_minor, blocks).otherwise(minor_blocks) - 1
    )
    offsets = F.sequence(minor_blocks, minor_blocks + block_limit - 1)
    outgoing = F.transform(offsets, lambda offset: F.pmod(block + offset, blocks))
    incoming = F.filter(
        F.transform(offsets, lambda offset: F.pmod(block - offset, blocks)),
        lambda index: index < minor_blocks,
    )
    partners = (
        F.when(~exceeds_block_limit(block_limit), all_partners)
        .when(is_minor, F.array_union(outgoing, incoming))
        .otherwise(incoming)
    )
    paired = assigned_members.withColumn("partner", F.explode(partners)).filter(
        "partner <> block"
    )
    return paired.withColumns(
        {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket with its ``total`` cost and its ``major`` (highest-cost) component."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("cost").alias("cost"), F.count("*").alias("members")
    )
    major = F.max(F.struct("cost", "component", "members")).alias("major")
    buckets = component_stats.groupBy("bucket").agg(
        major, F.sum("cost").alias("total"), F.count("*").alias("parts")
    )
    return materialize(buckets.filter("parts > 1").drop("parts"))
