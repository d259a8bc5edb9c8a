"""Group near-duplicates into connected components without enumerating all pairs in a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillstone.operators.graph.components import connected_components
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges' sorted distinct nodes, and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root, (src, dst) = np.arange(len(nodes)), np.split(node_indices, 2)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return nodes, nodes[root]


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add `group` and `component_id` to distinct nodes, given links with endpoints `a` and `b`.

    `group` is the connected component's label. `component_id` is the smallest `first_id` in the
    component, or null if none of its nodes has one.
    """
    labels = connected_components(links.filter(col("a") != col("b")))
    min_ids = materialize(
        nodes.join(labels, "node")
        .groupBy("label")
        .agg(F.min("first_id").alias("smallest"))
    )
    return nodes.join(lookup_join(labels, min_ids, ["label"]), "node", "left").select(
        *nodes.columns,
        coalesce("label", "node").alias("group"),
        coalesce("smallest", "first_id").alias("component_id"),
    )
