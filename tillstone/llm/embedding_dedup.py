"""Detect near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Each vector is assigned to its nearest (home) cell and also probes the next nearest cells. Two
vectors are a candidate pair if either probes the other's home cell, and are linked only if their
exact cosine similarity meets the threshold. The probe depth increases until the target recall is
met on both synthetic pairs at exactly the threshold (the worst case) and the true neighbours of
sampled vectors, found by brute force over all rows. Both checks use held-out vectors: a training
vector pulls its codewords towards itself, so using it would overestimate recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    size,
    transform,
)

from tillstone.llm.frames import bounded_sample, stored, uniform
from tillstone.llm.groups import spanning_links, with_components
from tillstone.llm.multi_index import MultiIndex
from tillstone.llm.tasks import Columns, limit_batch_size
from tillstone.llm.tiles import compare_in_tiles
from tillstone.llm.vectors import as_matrix, is_finite
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.tables import empty_table

_LINKS = "a long, b long, partners long"
_ROWS_PER_CELL, _SAMPLES_PER_CODEWORD = 16, 8
# Group adjacent cells so that a vector is shuffled once per group rather than once per probe.
_ROWS_PER_CELL_GROUP = 2048
_RECALL_PROBES, _RECALL_QUERIES = 2048, 256
_PROBE_BATCH_SIZE = 128


@stored
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    target_recall: float = 0.98,
    sample_values: int = 1 << 21,
    tile_shape: tuple[int, int] = (4096, 16384),
) -> DataFrame:
    """Return each row's `vec_id`, near-duplicate count `n_links` and `component_id`.

    `component_id` is the smallest id in the row's connected component, or null if it has no ids.
    Every link has a cosine similarity of at least `threshold` in double precision. The codebooks
    are trained on a sample of at most `sample_values` vector elements, but every row is indexed.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other, as do rows with a null id.
    """
    limit_batch_size(embeddings.sparkSession)
    vectors_df = embeddings.select("vec_id", "embedding")
    vector = col("embedding")
    # Deduplicate identical vectors into a single node.
    nodes, metrics = materialize_with_metrics(
        vectors_df.filter(is_finite(vector) & exists(vector, lambda x: x != 0))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id()),
        count=count("*"),
        dimensions=F.max(size(vector)),
    )
    links = empty_table(vectors_df.sparkSession, _LINKS)
    if node_count := metrics["count"]:
        dimensions = metrics["dimensions"]
        index, depth = _tune_index(
            nodes, node_count, dimensions, threshold, target_recall, sample_values
        )
        residents, visitors = _place(nodes, node_count, dimensions, index, depth)
        find_links = partial(_link, dimensions=dimensions, threshold=threshold)
        links = materialize(
            compare_in_tiles(residents, visitors, find_links, _LINKS, tile_shape)
        )

    link_counts = links.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    n_links = col("rows") - 1 + coalesce("partners", lit(0))
    components = materialize(
        with_components(nodes, links)
        .join(link_counts, "node", "left")
        .select("embedding", n_links.alias("n_links"), "component_id")
    )
    return lookup_join(vectors_df, components, ["embedding"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _tune_index(
    nodes: DataFrame,
    node_count: int,
    dimensions: int,
    threshold: float,
    target_recall: float,
    sample_values: int,
) -> tuple[MultiIndex, int]:
    """Fit the index and return it with the probe depth needed to reach `target_recall`."""
    train, held_out = _sample_train_and_query_vectors(
        nodes, node_count, dimensions, max(sample_values // dimensions, 64)
    )
    n_codewords = min(
        math.isqrt(node_count // _ROWS_PER_CELL), len(train) // _SAMPLES_PER_CODEWORD
    )
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(train, max(n_codewords, 1), rng)
    if index.cell_count == 1:
        return index, 1

    anchors = held_out[np.arange(_RECALL_PROBES) % len(held_out)]
    rotated = _rotate_randomly(anchors, threshold, rng)

    def synthetic_recall(depth: int) -> float:
        return _is_candidate_pair(
            index.nearest_cells(anchors, depth), index.nearest_cells(rotated, depth)
        ).mean()

    def tune_depth(depth: int, recall_fn: Callable[[int], float]) -> int:
        while depth < index.cell_count and recall_fn(depth) < target_recall:
            depth = min(math.ceil(1.25 * depth), index.cell_count)
        return depth

    empirical_recall = partial(
        _measure_recall, nodes, index, held_out[:_RECALL_QUERIES], threshold
    )
    return index, tune_depth(tune_depth(1, synthetic_recall), empirical_recall)


def _sample_train_and_query_vectors(
    nodes: DataFrame, node_count: int, dimensions: int, max_train: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample disjoint sets of unit vectors for training the codebooks and measuring recall."""
    sample_df = bounded_sample(
        nodes, uniform("embedding"), node_count, max_train + _RECALL_PROBES
    )
    unit_vectors = _unit_vectors(
        sample_df.select("embedding").toArrow()["embedding"], dimensions
    )
    n_train = min(
        max_train, len(unit_vectors) - min(_RECALL_PROBES, len(unit_vectors) // 2)
    )
    return unit_vectors[:n_train], unit_vectors[n_train:]


def _measure_recall(
    nodes: DataFrame,
    index: MultiIndex,
    queries: np.ndarray,
    threshold: float,
    depth: int,
) -> float:
    """Return the fraction of the queries' true neighbours that the index finds at `depth`."""
    query_cells = index.nearest_cells(queries, depth)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _unit_vectors(batch["embedding"], queries.shape[1])
            is_match = unit_vectors @ queries.T >= threshold
            has_link = is_match.any(axis=1)
            cells = index.nearest_cells(unit_vectors[has_link], depth)
            n_found = sum(
                int(_is_candidate_pair(cells[neighbours], probed_cells[None]).sum())
                for neighbours, probed_cells in zip(is_match[has_link].T, query_cells)
            )
            yield pa.record_batch({"found": [n_found], "links": [int(is_match.sum())]})

    counts = nodes.select("embedding").mapInArrow(
        count_matches, "found long, links long"
    )
    # Exclude self-matches, since each query is also a node.
    n_found, n_links = (
        total - len(queries) for total in counts.groupBy().sum().first()
    )
    return n_found / n_links if n_links > 0 else 1.0


def _is_candidate_pair(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    return (cells == other_cells[:, :1]).any(axis=1) | (
        other_cells == cells[:, :1]
    ).any(axis=1)


def _rotate_randomly(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random plane by the angle with the given cosine."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _place(
    nodes: DataFrame, node_count: int, dimensions: int, index: MultiIndex, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each node to its `home` cell group (residents) and each group it probes (visitors)."""

    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(_unit_vectors(vectors, dimensions), depth)
        return pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, depth), cells.ravel()
        )

    probed_cells = arrow_udf(nearest_cells, "array<long>")("embedding")
    assigned = materialize(
        nodes.select("node", "rows", "embedding", probed_cells.alias("visits"))
    )
    assigned = assigned.withColumn("home", col("visits")[0])
    cells_per_group = math.ceil(index.cell_count * _ROWS_PER_CELL_GROUP / node_count)

    def to_cell_group(cell: Column) -> Column:
        return floor(cell / cells_per_group)

    visitors = assigned.withColumn(
        "cell", explode(array_distinct(transform("visits", to_cell_group)))
    ).withColumn(
        "visits", F.filter("visits", lambda probe: to_cell_group(probe) == col("cell"))
    )
    return assigned.withColumn("cell", to_cell_group(col("home"))), visitors


class _TileSide:
    """NumPy arrays for the indexed side (residents) or probe side (visitors) of a tile."""

    def __init__(self, table: pa.Table, dimensions: int) -> None:
        self.node, self.rows, self.home = (
            table[c].to_numpy() for c in ("node", "rows", "home")
        )
        self.vectors, self.lengths = _scaled(table["embedding"], dimensions)
        probed_cells = table["visits"].combine_chunks()
        self.visitor = pc.list_parent_indices(probed_cells).to_numpy()
        self.visited = probed_cells.flatten().to_numpy()


def _link(
    residents: pa.Table, visitors: pa.Table, dimensions: int, threshold: float
) -> Iterator[Columns]:
    """Verify a tile's candidate pairs. Yield linked nodes, their local roots and link counts."""
    left = _TileSide(residents, dimensions)
    right = _TileSide(visitors, dimensions)
    left_probes = left.visited.reshape(len(left.node), -1)
    cell_order = np.argsort(right.visited)
    probed_cells = right.visited[cell_order]
    probe_rows = right.visitor[cell_order]
    for cell in np.unique(left.home):
        left_idx = np.flatnonzero(left.home == cell)
        cell_start, cell_end = np.searchsorted(probed_cells, [cell, cell + 1])
        for start in range(cell_start, cell_end, _PROBE_BATCH_SIZE):
            right_idx = probe_rows[start : min(start + _PROBE_BATCH_SIZE, cell_end)]
            products = left.vectors[left_idx] @ right.vectors[right_idx].T
            is_match = (
                products / np.outer(left.lengths[left_idx], right.lengths[right_idx])
                >= threshold
            )
            is_match &= left.node[left_idx, None] != right.node[right_idx]
            # Mutual probes produce a pair twice. Count it only in the lower node's home cell.
            for home_cell in np.unique(right.home[right_idx[is_match.any(axis=0)]]):
                probes_home_cell = (left_probes[left_idx] == home_cell).any(axis=1)
                is_mutual = np.outer(
                    probes_home_cell, right.home[right_idx] == home_cell
                )
                is_match &= ~(
                    is_mutual & (left.node[left_idx, None] > right.node[right_idx])
                )
            i, j = np.nonzero(is_match)
            if len(i):
                linked, roots = spanning_links(
                    left.node[left_idx[i]], right.node[right_idx[j]]
                )
                endpoints = np.concatenate([left.node[left_idx], right.node[right_idx]])
                degrees = np.concatenate(
                    [is_match @ right.rows[right_idx], left.rows[left_idx] @ is_match]
                )
                link_counts = np.zeros(len(linked), np.int64)
                np.add.at(
                    link_counts,
                    np.searchsorted(linked, endpoints[degrees > 0]),
                    degrees[degrees > 0],
                )
                yield linked, roots, link_counts


def _scaled(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by powers of two so that squaring cannot overflow."""
    matrix = as_matrix(vectors, dimensions, np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix, norms = _scaled(vectors, dimensions)
    return matrix / norms[:, None]
