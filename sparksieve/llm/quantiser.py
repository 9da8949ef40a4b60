"""Product quantiser for the inverted multi-index: two codebooks and nearest-first cell traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 2048
_ROUNDING_TOLERANCE = 1e-9


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(points, axis=0))[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """Codebooks for the ``first`` and ``second`` halves of a vector. Each centroid pair defines a cell."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Quantiser":
        """Fit up to ``num_centroids`` centroids for each half using k-means."""
        rng = np.random.default_rng(seed)
        return cls(
            *[
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            ]
        )

    @property
    def cell_count(self) -> int:
        """Total number of cells, including empty ones."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return (
            _find_nearest_centroids(first, self.first) * len(self.second)
            + _find_nearest_centroids(second, self.second)
        ).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query half's centroid distances as negated inner products, which are additive across halves."""
        first, second = np.array_split(query, 2)
        return -(self.first @ first), -(self.second @ second)

    def reach(self, query: np.ndarray, last_cell: int) -> float:
        """Return a distance threshold covering all cells up to ``last_cell``, allowing for rounding across machines."""
        first_dists, second_dists = self.distances(query)
        row, column = divmod(last_cell, len(second_dists))
        return (
            first_dists[row]
            + second_dists[column]
            + _ROUNDING_TOLERANCE
            * (np.abs(first_dists).max() + np.abs(second_dists).max())
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by ascending summed distance. The heap holds at most one cell per first-half centroid."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        first_dists, second_dists = (np.sort(half).tolist() for half in distances)
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (first_dists[row] + second_dists[column + 1], row, column + 1)
                )
            if not column and row + 1 < len(rows):
                heapq.heappush(
                    heap, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )
