"""Graph traversals of any depth in a logarithmic number of iterations, each materialized before the next begins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.operators.frames import union_all
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.scratch import (
    materialize,
    materialize_and_count,
    storing_only_result,
)

# A graph contracted to this many edges is finished in one step, as further iterations would be pure overhead.
SMALL_GRAPH_MAX_EDGES = 1_000


@storing_only_result
def connected_components(
    edges: DataFrame, few_edges: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Label each non-isolated ``node`` of the undirected edges ``(a, b)`` with a representative of its ``component``.

    Each iteration contracts every node into the first node of its neighbourhood in a pseudorandom order, so the graph
    shrinks by a constant factor and the total cost is little more than that of the first (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Once at most ``few_edges`` remain, a single task finishes.
    """
    edges, n_edges = materialize_and_count(_normalize_edges(edges))
    contractions = []
    while n_edges > few_edges:
        representatives = materialize(_select_representatives(edges, len(contractions)))
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined_edges = join_splitting_hot_keys(
                edges, representatives.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined_edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, n_edges = materialize_and_count(_normalize_edges(edges))
    labels = _label_small_graph_components(edges)
    for representatives in reversed(contractions):
        joined_labels = join_splitting_hot_keys(
            representatives,
            materialize(labels).toDF("leader", "final"),
            ["leader"],
            "left",
        )
        labels = joined_labels.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _label_small_graph_components(edges: DataFrame) -> DataFrame:
    """Label each node of a small graph with the minimum node of its component, merging components edge by edge."""

    def merge_components(acc: Column, edge: Column) -> Column:
        overlapping = F.filter(acc, lambda component: F.arrays_overlap(component, edge))
        disjoint = F.filter(acc, lambda component: ~F.arrays_overlap(component, edge))
        return F.array_append(disjoint, F.array_union(F.flatten(overlapping), edge))

    edge_list_df = edges.agg(F.collect_list(F.array("a", "b")).alias("edges"))
    components = edge_list_df.select(
        F.explode(F.aggregate("edges", F.slice("edges", 1, 0), merge_components)).alias(
            "group"
        )
    )
    return components.select(
        F.explode("group").alias("node"), F.array_min("group").alias("leader")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which collapses stars centred on their minimum node. After that, each pseudorandom
    order is used for two iterations: one gives a hub the lowest-ranked label around it and the next merges its spokes.
    """

    def rank(node: Column) -> Column:
        return F.xxhash64(F.lit((iteration + 1) // 2), node) if iteration else node

    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(rank(a) < rank(b), a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank(F.col("leader"))).alias("leader")
    )


def group_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Given ``(node, key)`` rows, return the :func:`connected_components` of nodes linked transitively by shared keys.

    Nodes that share a key are linked to its minimum node rather than pairwise, so a key with n nodes costs n edges.
    """
    node_ranges = node_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_keys = materialize(
        node_ranges.filter(F.col("a") != F.col("last")).drop("last")
    )
    return connected_components(
        join_splitting_hot_keys(node_keys, shared_keys, ["key"]).select(
            "a", F.col("node").alias("b")
        )
    )


@storing_only_result
def chain_ends(links: DataFrame) -> DataFrame:
    """Follow links ``(node, next)``, one per node, to the terminal node ``end``, counting ``hops``.

    Both are null if the path enters a cycle. Pointer jumping doubles the length of unresolved paths each iteration.
    Distances to a terminal node are contiguous, so once an iteration resolves no path, all the rest lead to cycles.
    """
    links = materialize(links)
    first_hop = links.select(
        "node", F.col("next").alias("end"), F.lit(1).cast("bigint").alias("hops")
    )
    non_terminal_nodes = links.select(
        F.col("node").alias("end"), F.lit(True).alias("goes_on")
    )
    paths = join_splitting_hot_keys(
        first_hop, non_terminal_nodes, ["end"], "left"
    ).withColumn("ended", F.col("goes_on").isNull())
    resolved_dfs = []
    while True:
        paths, n_resolved = materialize_and_count(
            paths.select("node", "end", "hops", "ended"), F.col("ended")
        )
        all_paths = union_all([*resolved_dfs, paths])
        if not n_resolved:
            return all_paths.select(
                "node",
                *(
                    F.when(F.col("ended"), F.col(name)).alias(name)
                    for name in ("end", "hops")
                ),
            )
        resolved_dfs.append(paths.filter("ended"))
        unresolved_df = paths.filter(~F.col("ended")).drop("ended")
        joined_df = join_splitting_hot_keys(
            unresolved_df,
            all_paths.toDF("end", "further", "more_hops", "ended"),
            ["end"],
        )
        paths = joined_df.withColumns(
            {"end": F.col("further"), "hops": F.col("hops") + F.col("more_hops")}
        )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Given links ``(node, parent)``, one per node, return every ``(node, ancestor, steps)`` at its shortest distance.

    A node on a cycle is its own ancestor. Each iteration continues from the farthest known ancestor, which doubles
    the depth covered while keeping the work proportional to the result size.
    """
    depth = 1
    ancestors = links.select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("steps")
    )
    while True:
        ancestors, n_frontier = materialize_and_count(
            ancestors, F.col("steps") == depth
        )
        if not n_frontier:
            return ancestors
        frontier_df = ancestors.filter(F.col("steps") == depth).select(
            "node", F.col("ancestor").alias("via")
        )
        joined_df = join_splitting_hot_keys(
            frontier_df, ancestors.withColumnRenamed("node", "via"), ["via"]
        )
        extended_df = joined_df.select(
            "node", "ancestor", (F.col("steps") + depth).alias("steps")
        )
        ancestors = (
            ancestors.unionByName(extended_df)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
