"""Personalised PageRank on a weighted directed graph.

The score that teleports back to the seeds is a sum over all nodes, which would require a global
aggregation in every iteration. Instead it is routed through a virtual teleport node, whose outgoing
edges are the average of the seeds' edges. Each iteration is then just a join and a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from tillstone.operators.joins import HotKeys, lookup_join
from tillstone.operators.keys import assign_sequential_ids
from tillstone.session import shuffle_partitions
from tillstone.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)
from tillstone.sources.tables import create_literal_df

_TELEPORT_NODE_ID = 0
_CHECKPOINT_INTERVAL = 5


def personalized_pagerank(
    edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return each `node` with `is_seed` and its `score` after a fixed number of iterations.

    Edges have a `source`, a `target`, a positive `weight`, and a `seeds_target` flag that marks the
    target as a seed. Seeds start with equal scores that sum to 1. In each iteration a node
    distributes a `damping` fraction of its score in proportion to its outgoing edge weights. The
    remainder, and the entire score of a dangling node, is split evenly among the seeds. If there
    are no seeds, all scores are 0.
    """
    pairs = materialize(
        edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight"),
            (count_if("seeds_target") > 0).alias("is_seed"),
        )
    )
    nodes, metrics = materialize_with_metrics(
        _assign_node_ids(pairs), seeds=count_if("is_seed")
    )
    if not metrics["seeds"]:
        return nodes.select("node", "is_seed", lit(0.0).alias("score"))

    scores = _run_power_iteration(
        _transitions(pairs, nodes, metrics["seeds"], damping), iterations
    )
    teleport_score = (
        scores.filter(col("id") == _TELEPORT_NODE_ID).select("score").scalar()
    )
    teleport_share = when(col("is_seed"), teleport_score / metrics["seeds"]).otherwise(
        0.0
    )
    return nodes.join(scores, "id", "left").select(
        "node", "is_seed", (coalesce("score", lit(0.0)) + teleport_share).alias("score")
    )


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Build the node table with integer ids, which are cheaper join keys than names."""
    endpoints = edges.select(col("source").alias("node"), "weight").unionByName(
        edges.select(col("target").alias("node"), "is_seed"), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("sent"), (count_if("is_seed") > 0).alias("is_seed")
    )
    return assign_sequential_ids(
        materialize(nodes), "id", ["node"], after=_TELEPORT_NODE_ID
    )


def _transitions(
    edges: DataFrame, nodes: DataFrame, num_seeds: int, damping: float
) -> DataFrame:
    """Compute transition probabilities (`share`) from `id` to `next_id`, teleport node included."""
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select(col("node").alias("target"), col("id").alias("next_id"))
    with_sources = lookup_join(edges.drop("is_seed"), sources, ["source"], "inner")
    edge_probs = lookup_join(
        with_sources, targets, ["target"], "inner", key_source=edges
    ).select(
        "id",
        "is_seed",
        "next_id",
        (damping * col("weight") / col("sent")).alias("share"),
    )
    teleport_prob = when(isnull("sent"), 1.0).otherwise(1 - damping)
    node_transitions = materialize(
        edge_probs.union(
            nodes.select("id", "is_seed", lit(_TELEPORT_NODE_ID), teleport_prob)
        )
    )
    teleport_transitions = (
        node_transitions.filter("is_seed")
        .groupBy(lit(_TELEPORT_NODE_ID).alias("id"), "next_id")
        .agg((F.sum("share") / num_seeds).alias("share"))
    )
    return node_transitions.drop("is_seed").unionByName(teleport_transitions)


def _run_power_iteration(transitions: DataFrame, iterations: int) -> DataFrame:
    """Run power iteration, partitioning and sorting transitions once so only scores shuffle."""
    spark = transitions.sparkSession
    hot_keys = HotKeys.find(transitions, ["id"])
    checkpoint = IterationCheckpoint()
    partitioned = (
        hot_keys.spread(transitions)
        .repartition(shuffle_partitions(spark), *hot_keys.join_keys)
        .sortWithinPartitions(*hot_keys.join_keys)
        .persist()
    )
    try:
        scores = create_literal_df(
            spark, [(_TELEPORT_NODE_ID, 1.0)], "id bigint, score double"
        )
        for iteration in range(1, iterations + 1):
            scores = (
                partitioned.join(
                    hot_keys.replicate(scores).hint("merge"), hot_keys.join_keys
                )
                .groupBy(col("next_id").alias("id"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores, _ = checkpoint.advance(scores)
        return scores
    finally:
        partitioned.unpersist()
