"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

This follows Anh and Moffat (2006). Each vector shard has one posting list per dimension, split into
segments by quantised impact. A batch of queries scans the segments in descending impact order,
updating each posting's accumulator. By the Cauchy-Schwarz inequality, a vector's residual (unread
postings plus quantisation error) contributes at most its norm times the query's norm, which gives
an upper bound on each score. A query terminates early once the bounds show that only a few
candidates can still reach its k-th best exact score, and those candidates are scored exactly.

Queries and vectors both grow with the data, so neither is broadcast. Query blocks are compared
with shards in tiles, and the per-tile top-k results are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    row_number,
    size,
    transform,
)

from tillstone.llm.frames import stored
from tillstone.llm.tasks import Columns
from tillstone.llm.tiles import compare_in_tiles
from tillstone.llm.vectors import as_matrix, is_finite
from tillstone.sources.scratch import materialize_with_metrics

_LEVELS, _QUERIES_AT_A_TIME = 32, 128
# The fraction of postings read between early-termination checks, and the maximum fraction of
# vectors that may remain as candidates for a check to pass.
_SHARE_BETWEEN_PROOFS, _OPEN_SHARE = 1 / 10, 1 / 8


@stored
def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    tile_shape: tuple[int, int] = (8192, 512),
) -> DataFrame:
    """Return the `rank`, `vec_id` and `score` of the top `k` vectors for each `query_id`.

    Both inputs have `vec_id` and `embedding` columns. Each element x is quantised to
    floor(scale * x), and shorter vectors are zero-padded. Ties go to the smaller id. A query never
    matches its own id, and returns all candidates if there are fewer than `k`. Rows are
    deduplicated, and different queries with the same id share one ranking. Rows are dropped if the
    id or vector is null, an element is null or non-finite, or the squared norm overflows int64.
    """
    metric_exprs = {"dimensions": F.max(size("vector"))}
    vectors_df, vector_metrics = materialize_with_metrics(
        _quantise(embeddings, scale), **metric_exprs
    )
    queries_df, query_metrics = materialize_with_metrics(
        _quantise(queries, scale), **metric_exprs
    )
    dimensions = max(
        vector_metrics["dimensions"] or 1, query_metrics["dimensions"] or 1
    )

    def search_tile(shard: pa.Table, query_block: pa.Table) -> Iterator[Columns]:
        index = ImpactIndex(
            shard["node"].to_numpy(), as_matrix(shard["vector"], dimensions, np.int64)
        )
        for batch in query_block.to_batches(_QUERIES_AT_A_TIME):
            query_matrix = as_matrix(batch["vector"], dimensions, np.int64)
            for result in index.search(query_matrix, batch["node"].to_numpy(), k):
                yield np.full(
                    len(result.ids), result.query_id
                ), result.ids, result.scores

    schema = "query_id long, vec_id long, score long"
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        compare_in_tiles(vectors_df, queries_df, search_tile, schema, tile_shape)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def _quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    sq_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    vector = transform(scaled, lambda x: floor(x))
    return (
        embeddings.filter(
            col("vec_id").isNotNull()
            & is_finite(col("embedding"))
            & (sq_norm_bound < 2.0**63)
        )
        .select(col("vec_id").alias("node"), vector.alias("vector"))
        .distinct()
        .withColumn("cell", lit(0))
    )


class SearchResult(NamedTuple):
    query_id: int
    ids: np.ndarray
    scores: np.ndarray
    postings_read: int


class Segment(NamedTuple):
    dimension: int
    impact: float
    rows: np.ndarray


class ImpactIndex:
    """Inverted index of a shard of integer vectors, segmented by dimension and quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        step = np.abs(vectors).max() // _LEVELS + 1
        levels = np.rint(vectors / step)
        # Runs of segments in descending impact order, each with the residual norms after that run.
        self._runs: list[tuple[list[Segment], np.ndarray]] = []
        run, postings_per_run = [], _SHARE_BETWEEN_PROOFS * np.count_nonzero(levels)
        for level in range(_LEVELS, 0, -1):
            for signed in (level, -level):
                postings = enumerate(map(np.flatnonzero, (levels == signed).T))
                run += [
                    Segment(d, float(signed * step), rows)
                    for d, rows in postings
                    if len(rows)
                ]
            if (
                level == 1
                or sum(len(segment.rows) for segment in run) > postings_per_run
            ):
                residuals = vectors - levels * step * (np.abs(levels) >= level)
                self._runs.append((run, np.linalg.norm(residuals, axis=1)))
                run = []

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> Iterator[SearchResult]:
        """Yield each query's top `k` vectors, excluding its own id, as soon as they are final."""
        accumulators = np.where(self._ids[:, None] == query_ids, -np.inf, 0.0)
        postings_read = 0
        tolerance = 1e-9 * np.linalg.norm(self._vectors, axis=1)
        for run_number, (segments, residual_norms) in enumerate(self._runs, start=1):
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * queries[:, dimension]
                postings_read += len(rows)

            max_candidates = (
                np.inf
                if run_number == len(self._runs)
                else _OPEN_SHARE * len(self._ids)
            )
            is_pending = np.ones(len(queries), bool)
            for i, (query, partial_scores) in enumerate(
                zip(queries, accumulators.T.copy())
            ):
                upper_bounds = partial_scores + np.linalg.norm(query) * (
                    residual_norms + tolerance
                )
                candidates = np.flatnonzero(
                    upper_bounds >= self._score_to_beat(query, partial_scores, k)
                )
                if len(candidates) <= max(k, max_candidates):
                    is_pending[i] = False
                    ids = self._ids[candidates]
                    scores = self._vectors[candidates] @ query
                    top_k = np.lexsort((ids, -scores))[:k]
                    yield SearchResult(
                        query_ids[i], ids[top_k], scores[top_k], postings_read
                    )
            if not is_pending.any():
                return
            queries = queries[is_pending]
            query_ids = query_ids[is_pending]
            accumulators = accumulators.compress(is_pending, axis=1)

    def _score_to_beat(
        self, query: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> float:
        """Return the pruning threshold: the lowest exact score of the top `k` by partial score."""
        if np.count_nonzero(partial_scores > -np.inf) <= k:
            return np.finfo(float).min
        return (self._vectors[np.argpartition(partial_scores, -k)[-k:]] @ query).min()
