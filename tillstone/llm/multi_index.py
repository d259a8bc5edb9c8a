"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook, and each pair of codewords defines a cell. K codewords
per half give a grid of K^2 cells, and a vector's distance to a cell is the sum of two table lookups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ITERATIONS = 8
_BATCH_ROWS = 1024


class MultiIndex(NamedTuple):
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, vectors: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Train the codebooks by running k-means on each half of the sampled unit vectors."""
        halves = np.array_split(vectors, 2, axis=1)
        return cls(*(_k_means(half, n_codewords, rng) for half in halves))

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return the `depth` nearest cells for each unit vector, nearest first."""
        batch_starts = range(0, max(len(vectors), 1), _BATCH_ROWS)
        return np.concatenate(
            [self._traverse(vectors[i : i + _BATCH_ROWS], depth) for i in batch_starts]
        )

    def _traverse(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorised over a batch.

        With both codebooks sorted by distance, the next nearest cell is the first unvisited cell in
        some row of the grid. `frontier` holds the distances to those cells.
        """
        tables = list(map(_distances, np.array_split(vectors, 2, axis=1), self))
        rows, columns = (np.argsort(table, axis=1)[:, :depth] for table in tables)
        row_dists = np.take_along_axis(tables[0], rows, axis=1)
        column_dists = np.take_along_axis(tables[1], columns, axis=1)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), depth), np.int64)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros_like(rows)
        for step in range(depth):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vec_idx, row]
            cells[:, step] = (
                rows[vec_idx, row] * len(self.second) + columns[vec_idx, column]
            )
            next_column[vec_idx, row] = column + 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, column + 1]
            )
        return cells


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.choice(len(points), k, replace=False)]
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    for _ in range(_ITERATIONS):
        labels = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook
