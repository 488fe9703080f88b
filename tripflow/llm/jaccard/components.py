"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import salted_join
from tripflow.workspace import ScratchFolder


def connected_components(pairs: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the minimum id in its component (``least``).

    The minimum node itself is omitted. The number of iterations is logarithmic in the component size. Adjacency
    lists are never collected, and salted joins spread high-degree nodes over several tasks.
    """
    src, dst = (F.col(name) for name in pairs.columns)
    edges = pairs.filter(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    use_large_star = False
    while True:
        edges = scratch.store(edges.toDF("node", "smaller").distinct())
        node_stats = scratch.store(_compute_node_stats(edges))
        if node_stats.filter(
            F.col("least").isNotNull() & (F.col("degree") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("smaller", "least")
        edges = (
            _large_star(edges, node_stats)
            if use_large_star
            else _small_star(edges, node_stats)
        )
        use_large_star = not use_large_star


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and minimum neighbour (``least``), which is null if no neighbour is smaller."""
    endpoints = edges.union(edges.select("smaller", F.lit(None)))
    return endpoints.groupBy("node").agg(
        F.min("smaller").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    centres = node_stats.withColumnRenamed("node", "smaller")
    joined = salted_join(edges, centres, "smaller", uses="degree", spread_by="node")
    return joined.select("node", F.coalesce("least", "smaller"))


def _small_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, node_stats, "node", uses="degree", spread_by="smaller")
    src = F.when(F.col("smaller") == F.col("least"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return joined.select(src, "least")
