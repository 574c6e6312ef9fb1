"""Approximate nearest-neighbour search by LSH collision counting over the sorted projections of one shard."""

import math

import numpy as np
import pyarrow as pa

from rooftally.llm.kernels.vectors import (
    cosine_to_distance,
    to_deduplicated_matrix,
    norms_or_one,
)

# Half-width of the window around the query, in radii. Collision counts best reflect distance near this value.
_HALF_WIDTH = 1.5
_INITIAL_RADIUS = 0.3
# Thresholds are precomputed for window half-widths of 0, 1/32, ... 8 times a vector's distance from the query.
_STEPS_PER_DISTANCE = 32
_MAX_WINDOW_WIDTH = 8
_TRIALS = 2000
_NORM_CLASSES = 16
# Windows grow by whole pages of a sorted array.
_PAGES = 128
# Verify the _NUM_PROBES * k rows with the most collisions first, since they raise the threshold for the rest.
_NUM_PROBES = 8


def _sample_directions(
    projections: int, dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample random directions, orthogonalized in groups to reduce the variance of collision counts."""
    groups = np.array_split(
        rng.standard_normal((projections, dim)), math.ceil(projections / dim)
    )
    return math.sqrt(dim) * np.vstack([np.linalg.qr(group.T)[0].T for group in groups])


def _estimate_collision_thresholds(
    directions: np.ndarray, success: float, rng: np.random.Generator
) -> np.ndarray:
    """For each window width, estimate the highest collision count a vector reaches with probability ``success``."""
    offsets = rng.standard_normal((_TRIALS, directions.shape[1]))
    gaps = np.sort(np.abs(offsets @ directions.T) / norms_or_one(offsets)[:, None])
    widths = (
        np.arange(_MAX_WINDOW_WIDTH * _STEPS_PER_DISTANCE + 1) / _STEPS_PER_DISTANCE
    )
    return np.searchsorted(np.quantile(gaps, success, axis=0), widths).astype(
        np.min_scalar_type(len(directions))
    )


class SortedProjections:
    """Paged index of a shard's rows, sorted by the projection of their unit vectors onto each direction.

    Each page stores its first value and a bitset of all preceding rows, so the rows in a window are the difference of
    two bitsets. The values for all directions are shifted into disjoint ranges and concatenated, so a single binary
    search locates every window.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        success: float,
        seed: int,
    ):
        norm_order = norms_or_one(vectors).argsort(kind="stable")
        rng = np.random.default_rng([seed, projections])
        self.ids = ids[norm_order]
        self.vectors = vectors[norm_order]
        norms = norms_or_one(self.vectors)
        classes = np.array_split(norms, min(_NORM_CLASSES, len(ids)))
        self.class_sizes = list(map(len, classes))
        self.class_norms = np.array([group[[0, -1]] for group in classes])

        self.directions = _sample_directions(projections, vectors.shape[1], rng)
        self.thresholds = _estimate_collision_thresholds(self.directions, success, rng)
        self.extent = math.sqrt(vectors.shape[1]) + 1
        self.shifts = 3 * self.extent * np.arange(projections)
        starts = np.arange(0, len(ids), math.ceil(len(ids) / _PAGES))
        first_values, rows_before = [], []
        for values in self.directions @ self.vectors.T / norms + self.shifts[:, None]:
            order = values.argsort()
            pages = np.empty(len(ids), np.uint8)
            pages[order] = np.arange(len(starts)).repeat(
                np.diff(starts, append=len(ids))
            )
            first_values.append(values[order[starts]])
            rows_before.append(
                np.packbits(
                    pages < np.arange(len(starts) + 1, dtype=np.uint8)[:, None], axis=1
                )
            )
        self.first_values = np.concatenate(first_values)
        self.rows_before = np.stack(rows_before)
        self.verified = 0

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the windows around ``centres`` that contain each row. The same index is reused for every radius."""
        edges = (centres + [[-_HALF_WIDTH * radius], [_HALF_WIDTH * radius]]).clip(
            -self.extent, self.extent
        )
        dir_idx = np.arange(len(centres))
        low, high = np.searchsorted(
            self.first_values, edges + self.shifts
        ) - dir_idx * (self.rows_before.shape[1] - 1)
        in_window = (
            self.rows_before[dir_idx, high]
            ^ self.rows_before[dir_idx, np.maximum(low - 1, 0)]
        )
        return np.unpackbits(in_window, axis=1, count=len(self.ids)).sum(
            axis=0, dtype=self.thresholds.dtype
        )

    def _needed(self, radius: float, max_distances: np.ndarray) -> np.ndarray:
        """Return each row's collision threshold for ``radius``, raised where only closer rows can enter the top k."""
        relative_widths = np.clip(
            _HALF_WIDTH * radius / np.maximum(max_distances, 1e-9),
            _HALF_WIDTH,
            _MAX_WINDOW_WIDTH,
        )
        return self.thresholds[
            (relative_widths * _STEPS_PER_DISTANCE).astype(int)
        ].repeat(self.class_sizes)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, growth: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k verified ids and scores, growing the radius until it covers any better row or none remain."""
        norm = norms_or_one(query[None])[0]
        centres = self.directions @ query / norm
        unverified = self.ids != query_id
        ids, scores = self.ids[:0], np.zeros(0)
        # Per norm class, the maximum distance from the query direction at which a vector can still enter the top k.
        radius = _INITIAL_RADIUS / growth
        max_distances = np.full(len(self.class_sizes), np.inf)
        while radius < max_distances.max() and unverified.any():
            radius = min(radius * growth, max_distances.max())
            counts = self._collisions(centres, radius)
            for limit in (_NUM_PROBES * k, len(counts)):
                candidates = np.flatnonzero(
                    (counts >= self._needed(radius, max_distances)) & unverified
                )
                if not len(candidates):
                    break
                candidates = candidates[
                    counts[candidates].argsort(kind="stable")[-limit:]
                ]
                unverified[candidates] = False
                self.verified += len(candidates)
                ids = np.append(ids, self.ids[candidates])
                scores = np.append(
                    scores,
                    np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query),
                )
                if len(scores) >= k:
                    kth_score = np.partition(scores, -k)[-k]
                    ids = ids[scores >= kth_score]
                    scores = scores[scores >= kth_score]
                    max_distances = cosine_to_distance(
                        (kth_score / (norm * self.class_norms)).min(axis=1).clip(-1)
                    )
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def search_shard(
    rows: pa.Table,
    query_rows: pa.Table,
    k: int,
    projections: int,
    success: float,
    growth: float,
    seed: int,
) -> pa.Table:
    """Return the approximate top ``k`` matches in one shard for each query in a block."""
    index = SortedProjections(*to_deduplicated_matrix(rows), projections, success, seed)
    query_ids, queries = to_deduplicated_matrix(query_rows, index.vectors.shape[1])
    ids, scores = zip(
        *(index.nearest(*query, k, growth) for query in zip(query_ids, queries))
    )
    columns = [
        query_ids.repeat(list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])
