"""PageRank for weighted graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import create_literal_df
from tripflow.workspace import materialize


def rank_by_flow(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``, given weighted edges (``source``, ``target``, ``volume``).

    Scores start uniform and sum to 1. In each iteration a node distributes the fraction ``damping`` of its
    score over its outgoing edges, or over all nodes if it is dangling; the rest is spread over all nodes.

    The score component shared by all nodes is stored once, on a virtual node with a null id. This avoids a
    global sum and an edge to every node, so each iteration is one join and one aggregation.
    """
    node_count = max(nodes_df.count(), 1)
    transitions_df = materialize(
        _build_transitions(nodes_df, edges_df, node_count), "transitions"
    )
    scores_df = create_literal_df(
        nodes_df.sparkSession,
        [(None, 1 / node_count)],
        {"node": "bigint", "score": "double"},
    )
    teleport_score = F.when(
        F.col("node").isNull(), (1 - damping) / node_count
    ).otherwise(0.0)
    damped_score = (F.col("score") * damping + teleport_score).alias("score")
    for _ in range(iterations):
        scores_df = _propagate_scores(scores_df, transitions_df).select(
            "node", damped_score
        )
    final_transitions_df = nodes_df.select(
        F.explode(F.array("node", F.lit(None))).alias("source"),
        F.col("node").alias("target"),
        F.lit(1.0).alias("share"),
    )
    return _propagate_scores(scores_df, final_transitions_df)


def _build_transitions(
    nodes_df: DataFrame, edges_df: DataFrame, node_count: int
) -> DataFrame:
    """Return the transition weight (``share``) from each ``source`` to ``target``, including the virtual node."""
    totals_df = edges_df.groupBy("source").agg(F.sum("volume").alias("total"))
    transitions_df = (
        nodes_df.select(F.col("node").alias("source"))
        .join(edges_df.join(totals_df, "source"), "source", "left")
        .select(
            "source",
            "target",
            F.coalesce(F.col("volume") / F.col("total"), F.lit(1 / node_count)).alias(
                "share"
            ),
        )
    )
    # Every node has the shared score component, so the virtual node gets a copy of every node's transitions.
    expanded_df = transitions_df.withColumn(
        "source", F.explode(F.array("source", F.lit(None)))
    )
    virtual_self_loop_df = create_literal_df(
        nodes_df.sparkSession, [(None, None, 0.0)], dict(transitions_df.dtypes)
    )
    return (
        expanded_df.unionByName(virtual_self_loop_df)
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )


def _propagate_scores(scores_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    return (
        scores_df.join(transitions_df, F.expr("node <=> source"))
        .groupBy(F.col("target").alias("node"))
        .agg(F.expr("sum(score * share) AS score"))
    )
