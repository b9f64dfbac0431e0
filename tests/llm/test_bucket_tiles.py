"""Tests that bucket tiling co-locates all required candidate pairs with limited replication."""

from collections import defaultdict
from itertools import combinations

from tests.llm.corpora import frame
from wardledger.llm.bucket_tiles import (
    TILE_KEY,
    assign_blocks,
    merge_buckets,
    replicate_to_tiles,
)

MEMBERS_SCHEMA = "bucket bigint, node bigint, component bigint, cost double"


def collect_tiles(spark, members, reach):
    tiles = defaultdict(list)
    for *tile_key, node in replicate_to_tiles(
        assign_blocks(frame(spark, MEMBERS_SCHEMA, members)), reach
    )[*TILE_KEY, "node"].collect():
        tiles[tuple(tile_key)].append(node)
    return list(tiles.values())


def test_all_cross_component_pairs_share_a_tile_within_reach(spark):
    components = {node: 0 if node < 60 else node for node in range(90)}
    tiles = collect_tiles(
        spark,
        [(1, node, component, 1 / 8) for node, component in components.items()],
        reach=4,
    )
    colocated_pairs = {pair for tile in tiles for pair in combinations(sorted(tile), 2)}
    assert colocated_pairs >= {
        (a, b) for a, b in combinations(components, 2) if components[a] != components[b]
    }


def test_small_components_are_tiled_with_few_blocks_of_largest_component_beyond_reach(
    spark,
):
    tiles = collect_tiles(
        spark,
        [(1, node, 0 if node < 2_000 else node, 1 / 32) for node in range(3_000)],
        reach=2,
    )
    assert sum(map(len, tiles)) < 2 * 3_000
    assert {node for tile in tiles if min(tile) < 2_000 for node in tile} >= set(
        range(2_000, 3_000)
    )


def test_merges_only_buckets_dominated_by_same_component(spark):
    dominant_rows = [
        (band, node, 0, 0.01)
        for band in range(20)
        for node in range(100)
        if (node + band) % 2
    ]
    singleton_rows = [(band, 100 + band, 100 + band, 0.01) for band in range(20)]
    low_overlap_rows = [(50, 1, 0, 0.01), (50, 2, 0, 0.01), (50, 200, 200, 0.01)]
    resolved_rows = [(60, 1, 0, 0.01), (60, 2, 0, 0.01)]
    components_df = frame(
        spark, "node bigint, component bigint", [(node, 0) for node in range(100)]
    )
    nodes_by_bucket = defaultdict(list)
    for member in merge_buckets(
        frame(
            spark,
            MEMBERS_SCHEMA,
            dominant_rows + singleton_rows + low_overlap_rows + resolved_rows,
        ),
        components_df,
    ).collect():
        nodes_by_bucket[member.bucket].append(member.node)
    assert sorted(map(sorted, nodes_by_bucket.values())) == [
        list(range(120)),
        [1, 2, 200],
    ]
