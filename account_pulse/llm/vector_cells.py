"""Partition unit vectors into overlapping cells that scale with the corpus, and detect dense near-duplicate clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from account_pulse.llm.vector_graph import spherical_k_means

_CENTROIDS_PER_BOOK = 1024
_DIMENSION_BITS = 20
_DENSE_CLUSTER_SEEDS = 512
# Tolerance well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


def count_required_codebooks(num_cells: int) -> int:
    """Return the number of codebooks needed for ``num_cells`` cells."""
    return max(1, math.ceil(math.log(num_cells, _CENTROIDS_PER_BOOK)))


@dataclass(frozen=True)
class ProductQuantizer:
    """Assigns vectors to cells. A cell combines one centroid per codebook, and each codebook covers its own subspace.

    One codebook is plain k-means. Two give up to a million cells and three a billion, from the same small sample.
    """

    books: list[np.ndarray]
    width: int

    @classmethod
    def fit(cls, sample: Sequence[np.ndarray], count: int) -> ProductQuantizer:
        """Fit a quantizer with about ``count`` cells. The sample must be in random order."""
        dim = int(np.median([len(vector) for vector in sample]))
        num_codebooks = min(dim, count_required_codebooks(count))
        num_centroids = min(
            math.ceil(count ** (1 / num_codebooks)), _CENTROIDS_PER_BOOK
        )
        points = _resize_vectors(sample, dim)
        return cls(
            [
                spherical_k_means(points[:, i::num_codebooks], num_centroids)
                for i in range(num_codebooks)
            ],
            dim,
        )

    def nearest(self, vectors: Sequence[np.ndarray], overlap: int) -> np.ndarray:
        """Return each vector's ``overlap`` nearest cell IDs. Vectors of different dimensions never share a cell."""
        points = _resize_vectors(vectors, self.width)
        row_indices = np.arange(len(vectors))[:, None]
        cells = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for i, centroids in enumerate(self.books):
            similarities = points[:, i :: len(self.books)] @ centroids.T
            top_centroids = np.argsort(-similarities, axis=1, kind="stable")[
                :, :overlap
            ]
            cells = (
                cells[:, :, None] * len(centroids) + top_centroids[:, None, :]
            ).reshape(len(vectors), -1)
            scores = (
                scores[:, :, None]
                + similarities[row_indices, top_centroids][:, None, :]
            ).reshape(len(vectors), -1)
            top_cells = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
            cells = cells[row_indices, top_cells]
            scores = scores[row_indices, top_cells]
        return cells << _DIMENSION_BITS | np.array(
            [[len(vector)] for vector in vectors]
        )


@dataclass(frozen=True)
class DenseClusters:
    """Clusters in the densest regions, whose members are known to match without a similarity search.

    Each cluster's radius is half the threshold ``angle``, so by the triangle inequality all its members
    match each other. Centroids are more than twice that angle apart, so members of different clusters never match.
    """

    centres: list[np.ndarray]
    angle: float

    @classmethod
    def fit(
        cls, samples: Sequence[np.ndarray], threshold: float, least_size: float
    ) -> DenseClusters:
        """Find clusters around vectors with at least ``least_size`` matches.

        Each sample must hold vectors of the same dimension, in random order.
        """
        angle, centroids = math.acos(threshold), []
        max_centroid_similarity = math.cos(min(2 * angle, math.pi)) - _MARGIN
        for vectors in samples:
            selected = vectors[:0]
            adjacency = np.vstack(
                [
                    seeds @ vectors.T >= threshold
                    for seeds in np.array_split(vectors[:_DENSE_CLUSTER_SEEDS], 8)
                ]
            )
            for match_mask in sorted(
                adjacency[adjacency.sum(axis=1) >= least_size], key=np.sum, reverse=True
            ):
                centroid = vectors[match_mask].sum(axis=0)
                centroid /= np.linalg.norm(centroid)
                if (selected @ centroid < max_centroid_similarity).all():
                    selected = np.vstack([selected, centroid])
            centroids.extend(selected)
        return cls(centroids, angle)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cluster ID, or -1 if it is not in a cluster."""
        return self._centre_within(vectors, self.angle / 2)

    def thinned(self, samples: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Replace the sample vectors in and near each dense cluster with its centroid, so k-means does not split it."""
        unclustered = (
            vectors[self._centre_within(vectors, self.angle) < 0] for vectors in samples
        )
        return [vector for vectors in unclustered for vector in vectors] + self.centres

    def _centre_within(self, vectors: np.ndarray, max_angle: float) -> np.ndarray:
        cluster_ids = np.full(len(vectors), -1)
        for cluster_id, centroid in enumerate(self.centres):
            if len(centroid) == vectors.shape[1]:
                cluster_ids[vectors @ centroid >= math.cos(max_angle) + _MARGIN] = (
                    cluster_id
                )
        return cluster_ids


def _resize_vectors(vectors: Sequence[np.ndarray], dim: int) -> np.ndarray:
    return np.array(
        [
            vector if len(vector) == dim else np.resize(vector, dim)
            for vector in vectors
        ],
        np.float32,
    )
