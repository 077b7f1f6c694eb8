"""Iterative graph algorithms built from joins and aggregations.

Each runs until convergence and materializes its state between passes, which truncates the lineage
and lets the job survive executor loss. Edges have the columns `source` and `target`.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_add,
    when,
)

from flagfall.operators.joins import SaltedJoiner, lookup_join
from flagfall.sources.workspace import materialize, materialize_with_metrics

# Steps chained into one Spark job before the state is materialized and checked for convergence.
_RANK_STEPS_PER_PASS = 8
_PATH_STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another with its `component`, the smallest reachable node.

    Every edge points from a node to a smaller one, its parent. Each pass redirects the edge to a
    node's minimum parent to that parent's own minimum parent, and rewires the node's other edges to
    connect its parents, until all components are stars. This is connect, shortcut and alter from
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). The
    number of passes is logarithmic in a chain's length, and the number of edges never grows.
    """
    parent_edges = materialize(_orient_edges(edges, col("source"), col("target")))
    while True:
        nodes, metrics = materialize_with_metrics(
            _summarize_nodes(parent_edges), unsettled=count_if("is_unsettled")
        )
        if not metrics["unsettled"]:
            return nodes.select("node", coalesce("least", "node").alias("component"))
        parent_edges = materialize(
            _shortcut_edges(parent_edges, nodes.filter("is_unsettled"))
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return `weight_out`, `weight_in` and the PageRank `score` per `node`. Scores sum to 1.

    `edges` has one row per ordered pair of nodes, with a positive `weight`. From a dangling node
    (one without outgoing edges) the random walk teleports to any node.
    """
    edges = materialize(edges)
    is_dangling = col("weight_out") == 0
    nodes, graph_stats = materialize_with_metrics(
        _node_weights(edges), nodes=count("*"), dead_ends=count_if(is_dangling)
    )
    if not graph_stats["nodes"]:
        return nodes.withColumn("score", lit(0.0))

    out_weights = nodes.select(col("node").alias("source"), "weight_out")
    transition_prob = (col("weight") / col("weight_out")).alias("weight")
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", transition_prob
    )
    edge_joiner = _edges_with_self_loops(transitions, nodes)

    # Teleportation is uniform, so each step adds 1 and the scores are normalized at the end.
    # Rescaling to the steady-state total at the start of each pass speeds up convergence.
    updated_score = (1 + damping * F.sum(col("score") * col("weight"))).alias("score")
    state = nodes.withColumn("score", lit(1.0))
    total_mass = graph_stats["nodes"]
    dangling_mass = graph_stats["dead_ends"]
    while True:
        scale = graph_stats["nodes"] / (
            total_mass - damping * (total_mass - dangling_mass)
        )
        state = scores = state.withColumn("score", col("score") * scale)
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = _propagate_state(scores, edge_joiner).agg(updated_score)
        state, metrics = materialize_with_metrics(
            state.select(*nodes.columns, col("score").alias("earlier")).join(
                scores, "node"
            ),
            total=F.sum("score"),
            stranded=F.sum(when(is_dangling, col("score")).otherwise(0.0)),
            change=F.sum(F.abs(col("score") - col("earlier"))),
        )
        total_mass = metrics["total"]
        dangling_mass = metrics["stranded"]
        if metrics["change"] <= tolerance * total_mass:
            return state.select(
                *nodes.columns, (col("score") / total_mass).alias("score")
            )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest `distance` and `hops` for each `node` reachable from `origins`.

    `edges` has one row per ordered pair of nodes, with a non-negative integer `weight`. `hops` is
    the minimum number of edges among the shortest paths.
    """
    initial_path = struct(lit(0).cast("bigint").alias("distance"), lit(0).alias("hops"))
    state = materialize(origins.select("node", initial_path.alias("best")))
    nodes = (
        edges.select(col("target").alias("node")).union(state.select("node")).distinct()
    )
    edge_joiner = _edges_with_self_loops(edges, nodes)

    distance = try_add("best.distance", "weight")
    hops = col("best.hops") + (col("source") != col("target")).cast("int")
    path = when(
        distance.isNotNull(), struct(distance.alias("distance"), hops.alias("hops"))
    )
    while True:
        next_state = state
        for _ in range(_PATH_STEPS_PER_PASS):
            next_state = _propagate_state(next_state, edge_joiner).agg(
                F.min(path).alias("best"),
                F.min(when(col("source") == col("target"), col("best"))).alias(
                    "earlier"
                ),
            )
        improved_count = count_if(~col("best").eqNullSafe(col("earlier")))
        state, metrics = materialize_with_metrics(next_state, improved=improved_count)
        if not metrics["improved"]:
            return state.filter(col("best").isNotNull()).select("node", "best.*")


def _edges_with_self_loops(edges: DataFrame, nodes: DataFrame) -> SaltedJoiner:
    """Build an edge joiner with zero-weight self-loops, to retain nodes without an outer join."""
    loops = nodes.selectExpr("node AS source", "node AS target", "0 AS weight")
    return SaltedJoiner(
        materialize(edges.select(loops.columns).union(loops)), ["source"]
    )


def _propagate_state(state: DataFrame, edge_joiner: SaltedJoiner) -> GroupedData:
    """Propagate each node's state along its outgoing edges and group by target node."""
    messages = edge_joiner.join(state.withColumnRenamed("node", "source"))
    return messages.groupBy(col("target").alias("node"))


def _node_weights(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_outgoing = col("end") == "source"
    return endpoints.groupBy("node").agg(
        F.sum(when(is_outgoing, col("weight")).otherwise(0)).alias("weight_out"),
        F.sum(when(is_outgoing, 0).otherwise(col("weight"))).alias("weight_in"),
    )


def _orient_edges(edges: DataFrame, source: Column, target: Column) -> DataFrame:
    endpoints = greatest(source, target).alias("node"), least(source, target).alias(
        "parent"
    )
    return edges.filter(source != target).select(*endpoints)


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's `least` parent. Set `is_unsettled` if it also has a child or other parent."""
    endpoints = edges.unionByName(
        edges.selectExpr("parent AS node"), allowMissingColumns=True
    )
    min_parent = F.min("parent")
    has_child = bool_or(col("parent").isNull())
    is_active = min_parent.isNotNull() & (has_child | (min_parent != F.max("parent")))
    return endpoints.groupBy("node").agg(
        min_parent.alias("least"), is_active.alias("is_unsettled")
    )


def _shortcut_edges(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Run one shortcut pass. All join inputs are materialized, so AQE can split a hub's edges."""
    node_labels = active_nodes.selectExpr("node", "least AS own_least")
    parent_labels = active_nodes.selectExpr("node AS parent", "least AS least_above")
    joined_df = edges.join(node_labels, "node", "left").join(
        parent_labels, "parent", "left"
    )
    new_source = when(col("own_least") != col("parent"), col("own_least"))
    return _orient_edges(
        joined_df, new_source.otherwise(col("node")), coalesce("least_above", "parent")
    )
