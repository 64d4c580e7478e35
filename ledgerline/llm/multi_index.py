"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and a cell is a pair of centroids. With k centroids per
half there are k * k cells, and a cell's distance from a query is the sum of two distances that are cheap to enumerate.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_ITERATIONS = 15
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Self:
        """Run k-means on each half of the sample's distinct unit vectors."""
        directions = np.random.default_rng(0).permutation(
            np.unique(unit_vectors(sample), axis=0)
        )
        return cls(
            *[
                _k_means(half, num_centroids)
                for half in np.array_split(directions, 2, axis=1)
            ]
        )

    @property
    def dimension(self) -> int:
        """The dimensionality of the vectors."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells. Cell ids are zero-based."""
        return len(self.first) ** 2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first, second = np.array_split(unit_vectors(vectors), 2, axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def half_distances(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the normalized vector to that half's centroids."""
        halves = np.array_split(unit_vectors(vector), 2)
        return [
            ((centroids - half) ** 2).sum(axis=1)
            for centroids, half in zip((self.first, self.second), halves)
        ]

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first. The heap holds only the frontier of the two sorted centroid lists."""
        distances = self.half_distances(vector)
        row_order, column_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        num_centroids = len(row_order)
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_order[row] * num_centroids + column_order[column]
            if column + 1 < num_centroids:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < num_centroids:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            sums[:, axis] = np.bincount(assignments, values, len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
