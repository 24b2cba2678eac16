"""Iterative algorithms on weighted graphs, given as edges of ``source``, ``target`` and ``weight``.

Edges and node state stay distributed. Only a few aggregates are collected to the driver between
iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.workspace import materialize_table

_ITERATIONS_PER_CHECK = 8
# Modularity gains below this fraction of the total edge weight are treated as rounding error.
_MIN_MODULARITY_GAIN = 1e-12


def page_rank(edges: DataFrame, damping: float, tolerance: float = 1e-9) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` and weighted in-degree ``weight_in``.

    The score is the stationary probability of a random walk that follows an edge with probability
    ``damping``. Otherwise, and always from a dangling node, it teleports to a random node. The
    teleport probability is only recomputed at convergence checks, which gives the same fixed point.
    """
    edges = materialize_table(edges)
    score = F.col("score")
    zero = F.col("weight") * 0
    endpoints = F.stack(F.lit(2), "source", "weight", zero, "target", zero, "weight")
    nodes = materialize_table(
        edges.select(endpoints.alias("node", "out", "in"))
        .groupBy("node")
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in"))
        .withColumns({"score": F.lit(1.0), "change": F.lit(1.0)})
    )
    transitions = materialize_table(
        _compute_transition_probabilities(edges, nodes, damping)
    )
    while True:
        non_dangling_mass = F.sum(
            F.when(F.col("weight_out") > 0, score).otherwise(0)
        ) / F.sum(score)
        teleport_expr = (1 - damping * non_dangling_mass) / F.count("*")
        total_score, teleport_prob, residual = nodes.agg(
            F.sum(score), teleport_expr, F.sum("change")
        ).first()
        scores = nodes = nodes.withColumn("score", score / F.lit(total_score))
        if total_score is None or residual <= tolerance:
            return nodes.select("node", "score", "weight_in")
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = (
                transitions.join(
                    scores.select(F.col("node").alias("source"), "score"), "source"
                )
                .groupBy(F.col("target").alias("node"))
                .agg((teleport_prob + F.sum(score * F.col("chance"))).alias("score"))
            )
        joined = nodes.withColumnRenamed("score", "before").join(scores, "node")
        residual = F.abs(score - F.col("before"))
        nodes = materialize_table(joined.withColumn("change", residual).drop("before"))


def _compute_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability of each edge as ``chance``.

    Zero-probability self-loops are added so that no node is dropped during iteration.
    """
    probability = (damping * F.col("weight") / F.col("weight_out")).alias("chance")
    out_edges = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    return out_edges.select("source", "target", probability).union(
        nodes.select("node", "node", F.lit(0))
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a community ``label`` by greedy modularity optimization.

    Also returns the node's weighted degree (``strength``) and intra-community weight (``inside``).

    ``edges`` must list each edge in both directions and contain no self-loops. Nodes move to the
    neighbouring community with the highest modularity gain until no move improves it. Modularity
    increases on every iteration, which guarantees termination.
    """
    edges = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    edges = materialize_table(edges)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = nodes.withColumns({"label": F.col("node"), "volume": F.col("strength")})
    while True:
        updated_nodes = _apply_non_conflicting_moves(
            _find_best_moves(edges, nodes, total_weight), total_weight
        )
        volume = F.sum("strength").over(Window.partitionBy("label"))
        nodes = materialize_table(updated_nodes.withColumn("volume", volume))
        if nodes.filter("moved").isEmpty():
            return nodes.select("node", "label", "strength", "inside")


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Find each node's best other community (``wanted``) and the modularity ``gain`` of moving."""
    strength = F.col("strength")
    is_current_community = F.col("wanted") == F.col("label")
    excess_weight = F.col("weight") - strength * (F.col("wanted_volume") / total_weight)
    internal_weight = F.sum(F.when(is_current_community, F.col("weight")).otherwise(0))
    current_excess_weight = internal_weight - strength * (
        (F.col("volume") - strength) / total_weight
    )
    best_move = F.max(
        F.when(~is_current_community, F.struct(excess_weight.alias("excess"), "wanted"))
    )
    neighbours = nodes.select("node", "label", "volume").toDF(
        "source", "wanted", "wanted_volume"
    )
    return (
        edges.join(neighbours, "source")
        .groupBy(F.col("target").alias("node"), "wanted", "wanted_volume")
        .agg(F.sum("weight").alias("weight"))
        .join(nodes, "node")
        .groupBy("node", "label", "strength", "volume")
        .agg(
            internal_weight.alias("inside"),
            best_move["wanted"].alias("wanted"),
            (best_move["excess"] - current_excess_weight).alias("gain"),
        )
    )


def _apply_non_conflicting_moves(moves: DataFrame, total_weight: float) -> DataFrame:
    """Apply the moves that still increase modularity when applied simultaneously.

    The highest-gain move involving a community determines whether it only gains or only loses
    members. A move must also keep a positive gain after accounting for the higher-ranked moves
    that involve the same communities.
    """
    affected_communities = F.posexplode(
        F.array_compact(F.array("label", "wanted"))
    ).alias("joins", "community")
    gain_window = Window.partitionBy("community").orderBy(F.desc("gain"), "node")
    preceding_strength = F.sum("strength").over(gain_window) - F.col("strength")
    gain_lower_bound = F.col("gain") - F.col("strength") * (
        F.sum("ahead") / total_weight
    )
    should_move = F.bool_and("agrees") & (
        F.zeroifnull(gain_lower_bound) > _MIN_MODULARITY_GAIN * total_weight
    )
    return (
        moves.select("*", affected_communities)
        .withColumns(
            {
                "agrees": F.col("joins") == F.first("joins").over(gain_window),
                "ahead": preceding_strength,
            }
        )
        .groupBy(moves.columns)
        .agg(should_move.alias("moved"))
        .withColumn(
            "label", F.when(F.col("moved"), F.col("wanted")).otherwise(F.col("label"))
        )
        .select("node", "label", "strength", "inside", "moved")
    )
