"""Kernels for weighted k-means clustering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barloom.kernels.vectors import Rows, to_matrix, nearest_indices

SEED = 7


def cluster_totals(
    centroids: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted sum, total weight and weighted squared error of the points nearest to each centroid."""
    assignments = nearest_indices(points, centroids, 1)[:, 0]
    terms = [*points.T, 1, ((points - centroids[assignments]) ** 2).sum(axis=1)]
    return np.column_stack(
        [np.bincount(assignments, term * weights, len(centroids)) for term in terms]
    )


def batch_cluster_totals(starts: np.ndarray, rows: Rows) -> np.ndarray:
    """Compute ``cluster_totals`` on a batch of (vector, weight) rows for each set of centroids in ``starts``."""
    return np.stack(
        [
            cluster_totals(
                centroids, to_matrix(rows["vector"]), rows["weight"].to_numpy()
            )
            for centroids in starts
        ]
    )


def kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct centroids by squared distance (k-means++; Arthur and Vassilvitskii, 2007)."""
    centroids = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centroids)


def build_partition_coreset(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's (vector, weight) rows to a coreset of at most ``size`` weighted cluster means.

    Unlike with sampling, every row contributes, and a small outlying cluster keeps its own representative point.
    """
    rng, coreset = np.random.default_rng(SEED), []
    for batch in filter(len, batches):
        points, weights = map(
            np.concatenate,
            zip(*coreset, (to_matrix(batch["vector"]), batch["weight"].to_numpy())),
        )
        centroids = kmeans_plus_plus(points, weights, size, rng)
        totals = cluster_totals(centroids, points, weights)
        centroids = centroids[totals[:, -2] > 0]
        totals = totals[totals[:, -2] > 0]
        coreset = [
            (
                np.where(
                    totals[:, -1:] > 0, totals[:, :-2] / totals[:, -2:-1], centroids
                ),
                totals[:, -2].copy(),
            )
        ]
    for points, weights in coreset:
        yield pa.record_batch({"vector": list(points), "weight": weights})
