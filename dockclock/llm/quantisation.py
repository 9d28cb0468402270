"""Inverted index over unit vectors with product quantisation (Jégou, Douze and Schmid, 2011).

The coarse quantiser is itself a product of two codebooks (Babenko and Lempitsky, 2012). A thousand
centroids in each give a million inverted lists, which keeps the lists short and the model small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from dockclock.llm.vectors import (
    kmeans,
    find_nearest_centroids,
    squared_distances,
    l2_normalize,
)

CODES_PER_SUBSPACE = 256
CALIBRATION_PAIRS = 20_000
# Well above the rounding error of a single-precision squared distance.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProductQuantiser:
    """Vector quantiser with one codebook per subspace (a contiguous range of dimensions)."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, points: np.ndarray, n_subspaces: int, n_codes: int
    ) -> ProductQuantiser:
        subspaces = np.array_split(points, min(n_subspaces, points.shape[1]), axis=1)
        return cls(
            [
                kmeans(np.ascontiguousarray(subvectors), n_codes)
                for subvectors in subspaces
            ]
        )

    def _split(self, points: np.ndarray) -> zip:
        return zip(
            np.array_split(points, len(self.codebooks), axis=1),
            self.codebooks,
            strict=True,
        )

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Encode each point as the index of its nearest centroid in each subspace."""
        return np.stack(
            [
                find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in self._split(points)
            ],
            axis=1,
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct an approximate point from each row of codes."""
        return np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self.codebooks, codes.T, strict=True)
            ]
        )

    def tables(self, points: np.ndarray) -> list[np.ndarray]:
        """Return a lookup table of squared centroid-to-point distances for each subspace."""
        return [
            squared_distances(codebook, subvectors)
            for subvectors, codebook in self._split(points)
        ]


@dataclass(frozen=True)
class InvertedIndex:
    """Index that assigns points to inverted lists with a coarse quantiser and encodes the residuals.

    A point probes each list whose squared distance exceeds that of its own by at most ``margin``.
    """

    coarse: ProductQuantiser
    residual: ProductQuantiser
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        n_subspaces: int,
        cosine: float,
        recall: float,
    ) -> InvertedIndex:
        """Fit an index calibrated to reach ``recall`` on pairs with similarity exactly ``cosine``."""
        sample = sample.astype(np.float32)
        coarse = ProductQuantiser.fit(sample, 2, math.ceil(math.sqrt(n_lists)))
        residual_vectors = sample - coarse.decode(coarse.encode(sample))
        residual = ProductQuantiser.fit(
            residual_vectors, n_subspaces, CODES_PER_SUBSPACE
        )
        return cls(
            coarse,
            residual,
            _calibrate_probe_margin(coarse, sample, cosine, recall) + TOLERANCE,
        )

    @property
    def shape(self) -> list[int]:
        """Sizes of the coarse codebooks. One code from each identifies an inverted list."""
        return [len(codebook) for codebook in self.coarse.codebooks]

    def file(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, residual codes and reconstruction error."""
        coarse_codes = self.coarse.encode(points)
        residual_vectors = points - self.coarse.decode(coarse_codes)
        residual_codes = self.residual.encode(residual_vectors)
        error = np.linalg.norm(
            residual_vectors - self.residual.decode(residual_codes), axis=1
        )
        return np.ravel_multi_index(coarse_codes.T, self.shape), residual_codes, error

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list ids to probe, flattened in point order, and the probe count per point."""
        point_idx = np.arange(len(points))
        list_ids = np.zeros(len(points), np.int64)
        excess = np.zeros(len(points), np.float32)
        for table in self.coarse.tables(points):
            candidate_excess = excess[:, None] + (table - table.min(0)).T[point_idx]
            prefix_idx, code = np.nonzero(candidate_excess <= self.margin)
            point_idx = point_idx[prefix_idx]
            excess = candidate_excess[prefix_idx, code]
            list_ids = list_ids[prefix_idx] * len(table) + code
        return list_ids, np.bincount(point_idx, minlength=len(points))

    def squared_distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to points via lookup tables."""
        centroid = self.coarse.decode(np.array([np.unravel_index(list_id, self.shape)]))
        tables = self.residual.tables(points.astype(np.float32) - centroid)
        return sum(table[code] for table, code in zip(tables, codes.T, strict=True))


def _calibrate_probe_margin(
    coarse: ProductQuantiser, sample: np.ndarray, cosine: float, recall: float
) -> float:
    """Estimate the probe margin needed to reach ``recall`` on synthetic pairs.

    Each pair is built by rotating a sample point towards another until its similarity to the
    original is ``cosine``. A pair counts as found if either point probes the other's list.
    """
    if recall == 1:
        return math.inf
    rng = np.random.default_rng(0)
    points, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + 1e-3 * rng.standard_normal(targets.shape, np.float32)
    orthogonal = l2_normalize(
        targets - points * (targets * points).sum(1, keepdims=True)
    )
    neighbours = cosine * points + math.sqrt(1 - cosine**2) * orthogonal
    point_centroids, neighbour_centroids = (
        coarse.decode(coarse.encode(vectors)) for vectors in (points, neighbours)
    )

    def required_margin(
        vectors: np.ndarray,
        assigned_centroids: np.ndarray,
        probed_centroids: np.ndarray,
    ) -> np.ndarray:
        return np.square(vectors - probed_centroids).sum(1) - np.square(
            vectors - assigned_centroids
        ).sum(1)

    margins = np.minimum(
        required_margin(points, point_centroids, neighbour_centroids),
        required_margin(neighbours, neighbour_centroids, point_centroids),
    )
    return max(float(np.quantile(margins, recall)), 0.0)
