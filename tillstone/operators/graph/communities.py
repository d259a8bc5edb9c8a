"""Modularity-based detection of connected communities, using joins and aggregations.

Clusters are merged first, then individual nodes are moved as in the Louvain method, but in
parallel. A cluster's *volume* is the sum of its nodes' weighted degrees. The *surplus* of two
clusters is the edge weight between them minus the weight expected from their volumes. Merging them
increases modularity by their surplus divided by half the total volume.
"""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillstone.execution import run_in_parallel
from tillstone.operators.graph.components import connected_components
from tillstone.operators.graph.contraction import compose_mappings, relabel
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Moving all eligible nodes at once would make neighbours swap communities indefinitely.
_MOVE_PROBABILITY = 0.7

# Relative jitter on merge scores, so that near ties are not all broken in the same direction.
_JITTER = 0.1


def find_communities(edges: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Return each `node` with its community `label`, given undirected edges `a`, `b`, `weight`.

    Each phase stops when its estimated remaining modularity gain is below `tolerance`. All
    randomness is hash-based, so the result is deterministic.
    """
    symmetric = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    links, metrics = materialize_with_metrics(
        _sum_edge_weights(edges.select(inline(symmetric), "weight")),
        volume=F.sum("weight"),
    )
    total = metrics["volume"] or 1.0
    merged = _merge_clusters(links, total, tolerance)
    refined = _move_nodes(links, merged, total, tolerance)
    return (
        merged if refined is merged else _split_disconnected_communities(links, refined)
    )


def _deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns and seed to a reproducible pseudo-random number between 0 and 1."""
    return xxhash64(*columns, lit(seed)) / 2.0**64 + 0.5


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("a", "b").agg(F.sum("weight").cast("double").alias("weight"))


def _with_endpoint_attributes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join attributes keyed by `node` to both edge endpoints as `<column>_a` and `<column>_b`."""
    joined = links
    for endpoint in "ab":
        names = [
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        ]
        joined = lookup_join(
            joined, nodes.toDF(*names), [endpoint], "inner", key_source=links
        )
    return joined


def _merge_clusters(links: DataFrame, total: float, tolerance: float) -> DataFrame:
    """Start from singleton clusters and merge along edges, so that clusters stay connected."""
    volumes = _volumes(links, "a", "weight")
    mappings = []
    checkpoint = IterationCheckpoint()
    for iteration in itertools.count():
        choices, metrics = materialize_with_metrics(
            _choices(_with_endpoint_attributes(links, volumes), total, iteration),
            surplus=F.sum("open_surplus"),
        )
        merges = materialize(_select_merges(choices, total, iteration))
        mappings.append(merges.drop("volume"))
        if (metrics["surplus"] or 0) / total < tolerance:
            return compose_mappings(mappings)
        (links, _), volumes = run_in_parallel(
            links.sparkSession,
            partial(
                checkpoint.advance, _sum_edge_weights(relabel(links, merges, "a", "b"))
            ),
            partial(_volumes, merges, "label", "volume"),
        )


def _volumes(rows: DataFrame, node: str, weight: str) -> DataFrame:
    return materialize(
        rows.groupBy(col(node).alias("node")).agg(F.sum(weight).alias("volume"))
    )


def _choices(links: DataFrame, total: float, seed: int) -> DataFrame:
    """Propose a merge target (`choice`) for each cluster and aggregate its incoming proposals.

    `best_suitor` is the best incoming proposal and `suitor_volume` is the proposers' total volume.
    Normalising the surplus by volume lets many small clusters form in parallel, instead of a large
    one absorbing one neighbour per iteration. Scores are the same in both edge directions.
    """
    volume_product = col("volume_a") * col("volume_b")
    surplus = col("weight") - volume_product / total
    is_candidate = (col("a") != col("b")) & (surplus > 0)
    noise = _deterministic_uniform(seed, least("a", "b"), greatest("a", "b"))
    proposal = struct(
        (surplus / sqrt(volume_product) * (1 + _JITTER * noise)).alias("merit"),
        col("b").alias("other"),
        col("volume_b").alias("volume"),
        "weight",
    )
    best_proposals = links.groupBy("a", "volume_a").agg(
        F.max(when(is_candidate, proposal)).alias("choice"),
        F.sum(when(is_candidate, surplus)).alias("open_surplus"),
    )
    choice = col("choice")
    is_outgoing = col("node") == col("a")
    incoming = choice.withField("other", col("a")).withField("volume", col("volume_a"))
    return (
        best_proposals.withColumn("node", explode(array("a", "choice.other")))
        .filter(isnotnull("node"))
        .groupBy("node")
        .agg(
            F.max(when(is_outgoing, col("volume_a"))).alias("volume"),
            F.max(when(is_outgoing, choice)).alias("choice"),
            F.max(when(is_outgoing, col("open_surplus"))).alias("open_surplus"),
            F.max(when(~is_outgoing, incoming)).alias("best_suitor"),
            F.sum(when(~is_outgoing, col("volume_a"))).alias("suitor_volume"),
        )
    )


def _select_merges(choices: DataFrame, total: float, seed: int) -> DataFrame:
    """Merge mutually matched clusters, and those with no incoming proposals into their targets.

    Accepting every proposal for a target (`host`) could reduce modularity. Each proposer therefore
    gets a pseudo-random queue position, and merges only if its surplus is still positive after the
    volume ahead of it is added to the target.
    """
    is_mutual = col("choice.other") == col("best_suitor.other")
    base_label = when(is_mutual, least("node", "choice.other")).otherwise(col("node"))
    partner_volume = when(is_mutual, col("choice.volume")).otherwise(0.0)
    targets = choices.filter(isnotnull("suitor_volume")).select(
        col("node").alias("host"),
        base_label.alias("host_label"),
        (col("volume") + partner_volume).alias("host_volume"),
        (col("suitor_volume") - partner_volume).alias("queue_volume"),
    )
    volume_ahead = _deterministic_uniform(seed, "node") * (
        col("queue_volume") - col("volume")
    )
    expected_weight = col("volume") * (col("host_volume") + volume_ahead) / total
    accept = isnull("suitor_volume") & (col("choice.weight") > expected_weight)
    return lookup_join(
        choices.withColumn("host", col("choice.other")), targets, ["host"]
    ).select(
        "node",
        when(accept, col("host_label")).otherwise(base_label).alias("label"),
        "volume",
    )


def _move_nodes(
    links: DataFrame, labels: DataFrame, total: float, tolerance: float
) -> DataFrame:
    """Move nodes to their best neighbouring community until modularity converges."""
    best_labels, best_modularity = labels, -1.0
    for iteration in itertools.count():
        gain = col("elsewhere.surplus") - col("surplus")
        scored_moves, metrics = materialize_with_metrics(
            _score_moves(links, labels, total),
            modularity=F.sum(col("surplus") - col("degree") ** 2 / total) / total,
            promised=F.sum(when(gain > 0, gain)) * 2 / total,
        )
        modularity = metrics["modularity"] or 0
        if modularity < best_modularity + tolerance / 20:
            return best_labels
        if (metrics["promised"] or 0) < tolerance:
            return labels
        best_labels, best_modularity = labels, modularity
        is_sampled = (
            _deterministic_uniform(iteration, "node", "label") < _MOVE_PROBABILITY
        )
        label = when(is_sampled & (gain > 0), col("elsewhere.label")).otherwise(
            col("label")
        )
        labels = scored_moves.select("node", label.alias("label"))


def _score_moves(links: DataFrame, labels: DataFrame, total: float) -> DataFrame:
    """Compute each node's `surplus` with the rest of its community and best move (`elsewhere`)."""
    weights = materialize(
        _with_endpoint_attributes(links, labels)
        .groupBy(col("a").alias("node"), col("label_a").alias("label"), "label_b")
        .agg(F.sum("weight").alias("weight"))
    )

    def sum_weights_by(column: str, alias: str) -> DataFrame:
        return materialize(weights.groupBy(column).agg(F.sum("weight").alias(alias)))

    def surplus(weight: Column, volume: Column) -> Column:
        return (weight - col("degree") * volume / total).alias("surplus")

    volumes = sum_weights_by("label", "volume")
    joined = weights
    for lookup in (
        sum_weights_by("node", "degree"),
        volumes,
        volumes.toDF("label_b", "volume_b"),
    ):
        joined = lookup_join(
            joined, lookup, lookup.columns[:1], "inner", key_source=weights
        )

    is_internal = col("label") == col("label_b")
    internal_weight = F.sum(when(is_internal, col("weight")).otherwise(0.0))
    move = struct(
        surplus(col("weight"), col("volume_b")), col("label_b").alias("label")
    )
    return joined.groupBy("node", "label", "degree", "volume").agg(
        surplus(internal_weight, col("volume") - col("degree")),
        F.max(when(~is_internal, move)).alias("elsewhere"),
    )


def _split_disconnected_communities(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Split communities left disconnected by node moves. This can only increase modularity."""
    is_internal = col("label_a") == col("label_b")
    neighbour_or_self = when(is_internal, col("b")).otherwise(col("a")).alias("b")
    return connected_components(
        materialize(
            _with_endpoint_attributes(links, labels).select("a", neighbour_or_self)
        )
    )
