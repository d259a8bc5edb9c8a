"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration draws a new pseudo-random ranking, relabels every node with the lowest-ranked node it
is known to be connected to, and drops the resulting self-loops. The graph shrinks by a constant
factor on average, so even a long chain needs only O(log n) iterations. Tasks first compute
components within their own partition, like a map-side combine, which speeds up convergence once few
edges remain.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit, min_by, struct, xxhash64

from tillstone.operators.graph.contraction import compose_mappings, relabel
from tillstone.sources.scratch import IterationCheckpoint, materialize

# Maximum number of Arrow batches of edges processed at once, to bound task memory.
_BATCHES_AT_A_TIME = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's unique `label`, given undirected edges `a`, `b`."""
    mappings = []
    remaining = edges.select("a", "b")
    checkpoint = IterationCheckpoint()
    for iteration in itertools.count():
        mappings.append(materialize(_local_min_labels(remaining, seed=iteration)))
        pair = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        merged = relabel(remaining, mappings[-1], "a", "b").filter(
            F.col("a") != F.col("b")
        )
        remaining, metrics = checkpoint.advance(
            merged.select(*pair).distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            return compose_mappings(mappings)


def _local_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    max_batches = _BATCHES_AT_A_TIME

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, max_batches)):
            endpoints = pa.concat_arrays(
                [batch[col] for col in "ab" for batch in chunk]
            )
            ranks = np.concatenate(
                [batch[f"{col}_rank"] for col in "ab" for batch in chunk]
            )
            encoded = endpoints.dictionary_encode()
            codes = encoded.indices.to_numpy()

            node_ranks = np.empty(len(encoded.dictionary), np.int64)
            node_ranks[codes] = ranks
            rank_order = np.argsort(node_ranks)
            a, b = np.split(np.argsort(rank_order)[codes], 2)

            root = np.arange(len(rank_order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = encoded.dictionary.take(rank_order)
            yield pa.record_batch([nodes, nodes.take(root)], ["node", "label"])

    ranked = edges.select(
        "a", "b", *(xxhash64(c, lit(seed)).alias(f"{c}_rank") for c in "ab")
    )
    node_type = dict(edges.dtypes)["a"]
    min_rank_label = min_by("label", struct(xxhash64("label", lit(seed)), "label"))
    return (
        ranked.mapInArrow(union_find, f"node {node_type}, label {node_type}")
        .groupBy("node")
        .agg(min_rank_label.alias("label"))
    )
