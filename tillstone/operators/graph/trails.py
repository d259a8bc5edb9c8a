"""Time-respecting paths: each edge starts at the previous edge's target, and no earlier in time.

Every edge tracks the minimum hop count of any known path ending with it. Each iteration propagates
improved counts to successor edges and prunes edges that can no longer improve, so it reads only
active edges and writes only new arrivals. Tasks first traverse paths within their own partition,
like a map-side combine, so a long path doesn't need one iteration per hop.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    inline,
    least,
    struct,
    when,
)

from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import IterationCheckpoint, materialize

_UNREACHED = 1 << 30

# Maximum number of Arrow batches of edges processed at once, to bound task memory.
_BATCHES_AT_A_TIME = 50


def temporal_reachability(edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with its earliest `time` and minimum `hops` over all paths.

    Edges have a `source`, a `target` and an integer `time`. Paths begin at edges where
    `starts_trail` is true.
    """
    hops = col("hops")
    time = col("time")
    improved = col("improved")
    checkpoint = IterationCheckpoint()
    aggs = {name: F.min(when(improved, col(name))) for name in ("hops", "time")}
    active, minima = checkpoint.advance(
        edges.groupBy("source", "target", "time")
        .agg(when(bool_or("starts_trail"), 1).otherwise(_UNREACHED).alias("hops"))
        .withColumn("improved", hops == 1),
        **aggs,
    )
    arrivals = []
    while True:
        frontier = (
            active.filter(improved)
            .groupBy("target", "hops")
            .agg(F.min(time).alias("time"))
        )
        updates = collect_list(struct("time", "hops")).alias("offers")
        arrivals.append(
            materialize(frontier.groupBy(col("target").alias("source")).agg(updates))
        )
        if minima["hops"] is None:
            break
        # The frontier's minimum time and hop count are lower bounds for all later updates.
        unsettled = active.filter(
            (hops > minima["hops"] + 1) & (time >= minima["time"])
        )
        if len(arrivals) == 1:
            unsettled = _filter_continuable_edges(unsettled, active)
        valid_updates = F.filter("offers", lambda update: update["time"] <= time)
        relaxed = lookup_join(unsettled, arrivals[-1], ["source"]).select(
            *active.drop("improved").columns,
            least(hops, array_min(valid_updates["hops"]) + 1).alias("best"),
        )
        active, minima = checkpoint.advance(
            _traverse_within_partitions(relaxed, active), **aggs
        )
    return (
        reduce(DataFrame.union, arrivals)
        .select(col("source").alias("node"), inline("offers"))
        .groupBy("node")
        .agg(F.min(time).alias("time"), F.min(hops).alias("hops"))
    )


def _filter_continuable_edges(edges: DataFrame, all_edges: DataFrame) -> DataFrame:
    """Keep edges that can extend a path: those at or after the first arrival at their source."""
    arrivals = all_edges.groupBy(col("target").alias("source")).agg(
        F.min("time").alias("since")
    )
    joined = lookup_join(edges, materialize(arrivals), ["source"], "inner")
    return joined.filter(col("time") >= col("since"))


def _traverse_within_partitions(
    relaxed: DataFrame, schema_source: DataFrame
) -> DataFrame:
    max_batches = _BATCHES_AT_A_TIME
    unreached = _UNREACHED

    def relax_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, max_batches)):
            edges = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                [*edges["target"].chunks, *edges["source"].chunks]
            )
            nodes = endpoints.dictionary_encode().indices.to_numpy().astype(np.int64)
            # Sort events by node and time, with arrivals before departures on ties. Offsets put
            # each node's values below the previous node's, so the running minimum resets per node.
            events = np.lexsort((np.tile(edges["time"].to_numpy(), 2), nodes))
            is_departure, edge_idx = np.divmod(events, len(edges))
            is_departure = is_departure.astype(bool)
            offsets = nodes[events] * 2 * unreached
            min_hops = edges["best"].to_numpy().copy()
            while True:
                shifted_hops = (
                    np.where(is_departure, unreached, min_hops[edge_idx]) - offsets
                )
                candidate_hops = np.minimum.accumulate(shifted_hops) + offsets + 1
                is_shorter = is_departure & (candidate_hops < min_hops[edge_idx])
                if not is_shorter.any():
                    break
                min_hops[edge_idx[is_shorter]] = candidate_hops[is_shorter]
            updated = edges.drop_columns(["hops", "best"]).append_column(
                "hops", [min_hops]
            )
            improved = min_hops < edges["hops"].to_numpy()
            yield from updated.append_column("improved", [improved]).to_batches()

    return relaxed.mapInArrow(relax_edges, schema_source.schema)
