"""Vector utilities for Spark array columns and NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from dockclock.llm.arrays import slices_by_weight

MAX_BLOCK_ELEMENTS = 2**20
KMEANS_ITERATIONS = 8


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite."""
    all_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Return row slices for processing a large matrix in blocks to limit memory use."""
    return slices_by_weight(np.full(n_rows, n_columns), MAX_BLOCK_ELEMENTS)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between points and centroids."""
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += np.square(points).sum(1)[:, None]
    sq_distances += np.square(centroids).sum(1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    nearest_idx = np.zeros(len(points), np.int64)
    for block in row_blocks(len(points), len(centroids)):
        nearest_idx[block] = squared_distances(points[block], centroids).argmin(1)
    return nearest_idx


def kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` distinct centroids to a sample of points, which must be in random order."""
    centroids = points[:k]
    for _ in range(KMEANS_ITERATIONS):
        cluster_ids = find_nearest_centroids(points, centroids)
        counts = np.bincount(cluster_ids)
        sums = np.stack(
            [np.bincount(cluster_ids, column) for column in points.T], axis=1
        )
        centroids = (sums[counts > 0] / counts[counts > 0, None]).astype(points.dtype)
    return centroids
