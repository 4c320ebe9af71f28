"""Centrality and community detection for weighted, undirected graphs."""

import math
from dataclasses import dataclass
from itertools import cycle
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.components import connected_components
from hirelens.operators.joins import prepare_lookup, fits_broadcast, lookup_join
from hirelens.sources import materialize, release

# PageRank iterations between convergence checks.
ITERATIONS_PER_CHECK = 6


@dataclass(frozen=True)
class WeightedGraph:
    """A materialized graph with numeric node ids, so that iterations shuffle integers instead of names.

    ``nodes`` has ``name``, ``strength`` (weighted degree), ``degree`` and ``node``, an id with the same sort order as
    the name. ``arcs`` holds every edge in both directions: ``weight``, ``node``, ``strength``, ``neighbour`` and
    ``neighbour_strength``.
    """

    nodes: DataFrame
    arcs: DataFrame
    node_cnt: int
    total_strength: float

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Build a graph from ``edges``, each listed once as ``a``, ``b`` and ``weight``."""
        edges = materialize(edges)
        directed_edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (name, other)", "weight"
        )
        nodes = materialize(
            directed_edges.groupBy("name")
            .agg(F.sum("weight").alias("strength"), F.count("*").alias("degree"))
            .orderBy("name")
            .withColumn("node", F.monotonically_increasing_id())
        )
        node_lookup = nodes.select("name", "node", "strength")
        arcs = lookup_join(directed_edges, node_lookup, ["name"])
        arcs = lookup_join(
            arcs,
            node_lookup.toDF("other", "neighbour", "neighbour_strength"),
            ["other"],
        )
        [(node_cnt, total_strength)] = nodes.agg(
            F.count("*"), F.sum("strength")
        ).collect()
        return cls(
            nodes,
            materialize(arcs.drop("name", "other")),
            node_cnt,
            float(total_strength or 0),
        )


def pagerank(
    graph: WeightedGraph, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node``, iterating until no relative change exceeds ``tolerance``.

    In an undirected graph the iteration matrix has real eigenvalues bounded by the damping factor. This allows the
    second-order Richardson method, which adds momentum from the previous iteration: at a damping of 0.85 the error
    shrinks by a factor of 0.56 per iteration instead of 0.85.
    """
    if graph.node_cnt == 0:
        return graph.nodes.select("node", F.lit(0.0).alias("score"))
    teleport_prob = (1 - damping) / graph.node_cnt
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))

    # Self-loops with a null share carry each node's last two scores through the same join.
    normalized_arcs = graph.arcs.select(
        "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    self_loops = graph.nodes.select("node", F.col("node").alias("neighbour"))
    transitions = materialize(
        normalized_arcs.unionByName(self_loops, allowMissingColumns=True)
    )
    can_broadcast = fits_broadcast(transitions)
    checkpoints: list[DataFrame] = []

    def checkpoint_scores(scores: DataFrame) -> DataFrame:
        stale, checkpoints[:] = checkpoints[:], [materialize(scores)]
        release(*stale)
        return checkpoints[0]

    def join_transitions(scores: DataFrame) -> DataFrame:
        if can_broadcast:
            return scores.join(F.broadcast(transitions), "node")
        return lookup_join(transitions, checkpoint_scores(scores), ["node"])

    def get_self_loop_value(column: str) -> Column:
        return F.sum(F.when(F.col("share").isNull(), F.col(column)))

    inflow = teleport_prob + damping * F.sum(F.col("score") * F.col("share"))
    update_exprs = (
        relaxation * inflow + (1 - relaxation) * get_self_loop_value("previous")
    ).alias("score"), get_self_loop_value("score").alias("previous")

    initial_score = teleport_prob + damping * F.col("strength") / graph.total_strength
    scores = graph.nodes.select(
        "node", initial_score.alias("score"), initial_score.alias("previous")
    )
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            scores = (
                join_transitions(scores)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(*update_exprs)
            )
        scores = checkpoint_scores(scores)
        if scores.where(
            F.abs(F.col("score") - F.col("previous")) > tolerance * F.col("score")
        ).isEmpty():
            release(transitions)
            return scores.drop("previous")


def detect_communities(graph: WeightedGraph, min_gain: float = 0.005) -> DataFrame:
    """Find connected communities with high modularity, using the smallest ``node`` in each as its ``component`` id.

    This is the local moving phase of the Louvain method with synchronous updates: each node joins the neighbouring
    community with the largest modularity gain. Two halves of a community could swap nodes indefinitely, so every second
    iteration only allows moves to higher-volume communities. The loop stops when such an iteration gains less than
    ``min_gain``. Disconnected communities are then split into connected components, which never lowers modularity.
    """
    if graph.node_cnt == 0:
        return graph.nodes.select("node", F.col("node").alias("component"))

    labels = graph.nodes.select("node", "strength", F.col("node").alias("label"))
    best_labels, best_modularity = labels, -1.0
    for restrict_moves in cycle([False, True]):
        moves = materialize(
            _find_best_moves(graph, labels.drop("present_gain"), restrict_moves)
        )
        # This is the modularity of the input labels, so it evaluates the result of the previous iteration.
        [(modularity,)] = moves.agg(
            F.sum("present_gain") / graph.total_strength
        ).collect()
        gain = modularity - best_modularity
        release(best_labels if gain > 0 else labels)
        if gain > 0:
            best_labels, best_modularity = labels, modularity
        if gain < min_gain and not restrict_moves:
            release(moves)
            break
        labels = moves

    best_labels = best_labels.select("node", "label")
    labelled_edges = lookup_join(
        graph.arcs.where(F.col("node") < F.col("neighbour")), best_labels, ["node"]
    )
    internal_edges = lookup_join(
        labelled_edges,
        best_labels.toDF("neighbour", "label"),
        ["neighbour", "label"],
        "semi",
    )
    components = connected_components(
        internal_edges.select(F.col("node").alias("a"), F.col("neighbour").alias("b"))
    )
    return best_labels.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _find_best_moves(
    graph: WeightedGraph, labels: DataFrame, restrict_moves: bool
) -> DataFrame:
    """Return each node's best ``label`` and ``present_gain`` (current modularity contribution times total strength)."""
    neighbour_labels = labels.select(F.col("node").alias("neighbour"), "label")
    labelled_arcs = lookup_join(graph.arcs, neighbour_labels, ["neighbour"]).selectExpr(
        *labels.columns, "weight", "false AS is_own"
    )
    candidates = (
        labelled_arcs.union(labels.selectExpr("*", "0 AS weight", "true AS is_own"))
        .groupBy("node", "strength", "label")
        .agg(F.sum("weight").alias("weight"), F.bool_or("is_own").alias("is_own"))
    )
    volumes = prepare_lookup(
        labels.groupBy("label").agg(F.sum("strength").alias("volume"))
    )
    strength = F.col("strength")
    is_own = F.col("is_own")

    def compute_gain(volume: Column) -> Column:
        return F.col("weight") - strength * (volume / graph.total_strength)

    # Two singleton nodes joining each other would only swap labels, so only the one with lower strength may move.
    community = F.struct("volume", "label")
    is_allowed = is_own | (
        community > F.struct(strength.alias("volume"), F.col("node").alias("label"))
    )
    volume_without_node = F.col("volume") - F.when(is_own, strength).otherwise(0)
    best_community = F.max(
        F.when(
            is_allowed,
            F.struct(
                compute_gain(volume_without_node), is_own, community.alias("community")
            ),
        )
    )["community"]
    if restrict_moves:
        best_community = F.greatest(best_community, F.max(F.when(is_own, community)))
    return (
        lookup_join(candidates, volumes, ["label"])
        .groupBy("node", "strength")
        .agg(
            best_community["label"].alias("label"),
            F.sum(F.when(is_own, compute_gain(F.col("volume")))).alias("present_gain"),
        )
    )
