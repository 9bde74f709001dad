"""The in-memory part of the vector index: balanced centroids and their search graph.

All vectors have unit length, so squared Euclidean distance is ``2 * (1 - cosine similarity)``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
SPLIT_ROUNDS = 6
# Added to every distance so that ratios stay finite when a vector equals a centroid.
DISTANCE_TOLERANCE = 1e-6
# Maximum number of cosine similarities held in memory at once.
BLOCK_CELLS = 1 << 21


def balanced_centroids(
    sample: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Return the centroids of equal-sized clusters, using bisecting k-means with median splits."""
    rng = np.random.default_rng(seed)
    centroids, pending = [], [(sample, num_clusters)]
    while pending:
        points, k = pending.pop()
        if k == 1:
            mean = points.mean(axis=0)
            centroids.append(mean / np.linalg.norm(mean) if mean.any() else points[0])
            continue
        split_index = len(points) * (k // 2) // k
        axis = rng.normal(size=points.shape[1]).astype(points.dtype)
        for _ in range(SPLIT_ROUNDS):
            low, high = np.split(
                points[np.argsort(points @ axis, kind="stable")], [split_index]
            )
            axis = high.mean(axis=0) - low.mean(axis=0)
        pending += [(low, k // 2), (high, k - k // 2)]
    return np.array(centroids, np.float32)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each vector's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    indices, distances = [], []
    for block in np.array_split(
        vectors, len(vectors) * len(centroids) // BLOCK_CELLS + 1
    ):
        block_distances = cosine_distance(block @ centroids.T)
        top_k = np.argpartition(block_distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.argsort(np.take_along_axis(block_distances, top_k, 1)), 1
        )
        indices.append(top_k)
        distances.append(np.take_along_axis(block_distances, top_k, 1))
    return np.concatenate(indices), np.concatenate(distances)


def cosine_distance(similarity: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to distance (half the squared distance between unit vectors)."""
    return np.maximum(1 - similarity, 0) + DISTANCE_TOLERANCE


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of posting-list centroids (``centres``) and their adjacency lists (``links``)."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Link each centroid to its nearest neighbors and to offsets 1, 2, 4... in split order.

        The long-range edges keep the graph connected and let a search cross it in a few hops.
        """
        neighbors, _ = find_nearest_centroids(centroids, centroids, GRAPH_DEGREE + 1)
        offsets = 2 ** np.arange(len(centroids).bit_length())
        skip_links = (
            np.arange(len(centroids))[:, None] + np.append(offsets, -1)
        ) % len(centroids)
        return cls(centroids, np.hstack((neighbors, skip_links)).astype(np.int32))

    def lists_of(self, vectors: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Return the posting lists assigned to each vector, padded with -1.

        A vector is assigned to its nearest centroid and replicated to others within ``ratio`` times
        that distance. To diversify replicas, a centroid is pruned if it is closer to an already
        selected centroid than to the vector.
        """
        indices, distances = find_nearest_centroids(vectors, self.centres, 2 * replicas)
        selected = distances <= ratio * distances[:, :1]
        for rank in range(1, indices.shape[1]):
            candidate = self.centres[indices[:, rank]]
            closer = self.centres[indices[:, :rank]]
            similarities = np.einsum("vd,vrd->vr", candidate, closer)
            pruned = selected[:, :rank] & (
                cosine_distance(similarities) < distances[:, [rank]]
            )
            selected[:, rank] &= ~pruned.any(axis=1) & (
                selected[:, :rank].sum(axis=1) < replicas
            )
        return np.where(selected, indices, -1)

    def search(self, query: np.ndarray, min_lists: int, ratio: float) -> np.ndarray:
        """Return the lists within ``ratio`` times the nearest distance, and at least ``min_lists``.

        The best-first search stops when the next centroid would not be in the result.
        """
        seen = np.zeros(len(self.centres), bool)
        frontier: list[tuple[float, int]] = []
        visited: list[tuple[float, int]] = []
        beam = [-np.inf] * min_lists
        unseen, min_distance = np.array([0]), np.inf
        while True:
            seen[unseen] = True
            for entry in zip(
                cosine_distance(self.centres[unseen] @ query).tolist(), unseen.tolist()
            ):
                heapq.heappush(frontier, entry)
            radius = max(ratio * min_distance, -beam[0])
            if not frontier or frontier[0][0] > radius:
                return np.array(
                    [node for distance, node in visited if distance <= radius], np.int32
                )
            distance, node = heapq.heappop(frontier)
            visited.append((distance, node))
            heapq.heappushpop(beam, -distance)
            min_distance = min(min_distance, distance)
            unseen = np.unique(self.links[node][~seen[self.links[node]]])
