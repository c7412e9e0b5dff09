"""Iterative join-based graph algorithms. Edges have ``src`` and ``dst`` columns and an optional ``weight``.

Each iteration is persisted to shared storage, so losing an executor costs at most that iteration. All algorithms
run until convergence, with no iteration limit.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hubbub.operators.joins import skew_join
from hubbub.scratch import LoopState, shuffles_sized_for, written

_RANK_STEPS_PER_PASS = 8
_LABEL_STEPS_PER_PASS = 5
_POINTER_HOPS = 4
_EDGES_OF_A_HUB = 200_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the weighted PageRank ``rank`` of each ``node``, scaled so that a node with no in-edges has rank 1.

    Redistributing rank from dangling nodes only scales all ranks uniformly, so callers can normalise instead.
    Each node starts at 1 and propagates its residual (``held``) only once it exceeds a threshold, so later
    iterations mostly touch the graph's cycles. Once no residual exceeds ``tolerance``, the relative error
    of any rank is at most ``tolerance``.

    Each step shuffles the ranks once. A second shuffle is used only if a node has too many edges for one task,
    so that Spark can split the skewed partition.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    normalized_edges = skew_join(edges, out_weights, ["src"]).select(
        col("src").alias("node"),
        "dst",
        (col("weight") * damping / col("sent")).alias("share"),
    )
    # Add a self-loop with a null share to carry each node's own state through the same join.
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    transitions = written(
        normalized_edges.unionByName(
            nodes.withColumn("dst", col("node")), allowMissingColumns=True
        )
    )

    is_state_row = col("share").isNull()
    is_active = col("held") > tolerance / 2
    contribution = col("share") * col("held")
    rank_updates = [
        F.sum(when(is_state_row, col("rank")).otherwise(contribution)).alias("rank"),
        zeroifnull(F.sum(when(is_active, contribution).otherwise(col("held")))).alias(
            "held"
        ),
    ]

    has_hub = (
        not transitions.groupBy("node")
        .count()
        .filter(col("count") > _EDGES_OF_A_HUB)
        .isEmpty()
    )
    join = skew_join if has_hub else DataFrame.join

    ranks = transitions.filter(is_state_row).select(
        "node", lit(1.0).alias("rank"), lit(1.0).alias("held")
    )
    state = LoopState(edges.sparkSession, "page-rank")
    max_residual = 1.0
    with shuffles_sized_for(transitions):
        while max_residual and max_residual > tolerance:
            active_ranks = ranks.filter(is_active)
            for _ in range(_RANK_STEPS_PER_PASS):
                messages = join(transitions, active_ranks, ["node"]).filter(
                    is_state_row | is_active
                )
                active_ranks = messages.groupBy(col("dst").alias("node")).agg(
                    *rank_updates
                )
            grouped = ranks.filter(~is_active).unionByName(active_ranks).groupBy("node")
            totals = grouped.agg(
                F.sum("rank").alias("rank"), F.sum("held").alias("held")
            )
            ranks, max_residual = state.save(totals, F.max("held"))
    return ranks.select("node", "rank")


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` in which every node meets its column's minimum degree."""
    state = LoopState(edges.sparkSession, "core")
    edges, edge_count = state.save(edges, F.count("*"))
    with shuffles_sized_for(edges):
        while True:
            for column, min_degree in min_degrees.items():
                core_nodes = (
                    edges.groupBy(column).count().filter(col("count") >= min_degree)
                )
                edges = skew_join(edges, core_nodes, [column], "left_semi")
            previous_count = edge_count
            edges, edge_count = state.save(edges, F.count("*"))
            if edge_count in (previous_count, 0):
                return edges


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` in a forest that has a ``parent``.

    Uses pointer jumping, so a chain of n nodes takes about log2(n) iterations.
    """
    state = LoopState(forest.sparkSession, "roots")
    pointers = forest.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("depth")
    )
    pointers, max_depth = state.save(pointers, F.max("depth"))
    with shuffles_sized_for(pointers):
        for iteration in count():
            if max_depth != 2**iteration:
                return pointers
            joined_df = skew_join(
                pointers, pointers.toDF("root", "next", "further"), ["root"], "left"
            )
            depth = col("depth") + zeroifnull("further")
            next_pointers = joined_df.select(
                "node", coalesce("next", "root").alias("root"), depth.alias("depth")
            )
            pointers, max_depth = state.save(next_pointers, F.max("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node ID (``group``) and ``size``.

    Each iteration merges every node into the node with the smallest hash within a few hops. The hash is
    reseeded per iteration, so even a long chain shrinks by a constant factor each time.
    """

    def propagate_min_labels(graph: DataFrame, seed: int) -> DataFrame:
        non_loop_edges = graph.filter(col("src") != col("dst"))
        adjacency = non_loop_edges.select(
            col("src").alias("node"), explode(array("src", "dst")).alias("dst")
        )
        labelled_edges = adjacency.withColumn(
            "label", struct(xxhash64("node", lit(seed)), "node")
        )
        for _ in range(_LABEL_STEPS_PER_PASS):
            labels = labelled_edges.groupBy(col("dst").alias("node")).agg(
                F.min("label").alias("label")
            )
            labelled_edges = skew_join(adjacency, labels, ["node"])
        return labels.select("node", col("label.node").alias("group"))

    return _merge_until_stable(
        edges.select("src", "dst", lit(1).alias("weight")), propagate_min_labels
    )


def detect_communities(edges: DataFrame, cohesion: float) -> DataFrame:
    """Label each ``node`` with its community (``group``) and the community's ``size``, ignoring edge direction.

    In every community, the fraction of edge weight that is internal exceeds ``cohesion``. Nodes start as singletons,
    and each iteration merges the communities that fail this threshold into their most strongly connected neighbour.
    """
    if not 0 <= cohesion < 1:
        raise ValueError("cohesion must be at least 0 and less than 1")

    def find_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
        is_external = col("src") != col("dst")
        # Both endpoints rank an edge identically, so the only possible cycles are two groups that select each other.
        edge_priority = struct(
            "weight",
            xxhash64(least("src", "dst"), greatest("src", "dst"), lit(seed)),
            "dst",
        )
        merge_targets = written(
            graph.groupBy(col("src").alias("node"))
            .agg(
                F.max(when(is_external, edge_priority))["dst"].alias("group"),
                (
                    F.sum(when(is_external, 0).otherwise(col("weight")))
                    / F.sum("weight")
                ).alias("inside"),
            )
            .filter(col("inside") <= cohesion)
            .drop("inside")
        )
        next_hops = merge_targets.toDF("group", "next")
        pointers = merge_targets.withColumn("came_from", col("node"))
        for _ in range(_POINTER_HOPS):
            is_mutual = col("next") == col("came_from")
            pointers = skew_join(pointers, next_hops, ["group"], "left").select(
                "node",
                when(is_mutual, least("group", "next"))
                .otherwise(coalesce("next", "group"))
                .alias("group"),
                when(is_mutual, greatest("group", "next"))
                .otherwise(col("group"))
                .alias("came_from"),
            )
        return pointers.select("node", "group")

    return _merge_until_stable(edges, find_merge_targets)


def _merge_until_stable(
    edges: DataFrame, assign_groups: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Contract the undirected graph using the node-to-group mapping from ``assign_groups`` until no merges remain."""
    reversed_edges = edges.select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    graph = written(_merge_parallel_edges(edges.unionByName(reversed_edges)))
    state = LoopState(edges.sparkSession, "contracted")
    members = (
        graph.select(col("src").alias("node"))
        .distinct()
        .withColumn("group", col("node"))
    )
    with shuffles_sized_for(graph):
        for seed in count():
            assignments = written(assign_groups(graph, seed))
            if assignments.isEmpty():
                break
            members = _relabel_nodes(members, assignments, "group")
            contracted = _merge_parallel_edges(
                _relabel_nodes(
                    _relabel_nodes(graph, assignments, "src"), assignments, "dst"
                )
            )
            graph, external_edge_count = state.save(
                contracted, count_if(col("src") != col("dst"))
            )
            if not external_edge_count:
                break
    members = written(members)
    groups = members.groupBy("group").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    return skew_join(members, groups, ["group"]).select(
        "node", col("first").alias("group"), "size"
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Merge parallel edges by summing their weights."""
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _relabel_nodes(df: DataFrame, assignments: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in ``column`` with their assigned groups, leaving unassigned nodes unchanged."""
    joined_df = skew_join(df, assignments.toDF(column, "_target"), [column], "left")
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")
