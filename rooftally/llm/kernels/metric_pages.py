"""M-tree kernels: root-page routing, per-shard tree construction, and batched top-k search."""

import heapq
import itertools
import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rooftally.llm.kernels.vectors import (
    cosine_to_distance,
    to_deduplicated_matrix,
    lift_to_unit_sphere,
    norms_or_one,
    pad_to_same_width,
    to_matrix,
)

# Distances are at most 2, with rounding error near 1e-8. A bound must exceed the search radius by this much to prune.
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_ROUTING_BATCH_SIZE = 1024


class Page(NamedTuple):
    """An M-tree node of vectors. In an inner node, each entry routes to a subtree within its covering radius."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def find_nearest_routers(vectors: pa.Array, routers: np.ndarray) -> pa.Array:
    """Return the index of each vector's nearest router."""
    points, routers = pad_to_same_width(to_matrix(vectors), routers)
    half_sq_norms = (routers**2).sum(axis=1) / 2
    batches = np.array_split(points, math.ceil(len(points) / _ROUTING_BATCH_SIZE))
    return pa.array(
        np.concatenate(
            [(batch @ routers.T - half_sq_norms).argmax(axis=1) for batch in batches]
        ),
        pa.int32(),
    )


def find_candidate_routers(
    queries: pa.Array, min_scores: pa.Array, routers: np.ndarray, radii: np.ndarray
) -> pa.Array:
    """For each query, return the indices of routers whose radius could cover a vector reaching its minimum score."""
    points, routers = pad_to_same_width(to_matrix(queries), routers)
    radii = radii + _TOLERANCE * (radii + np.linalg.norm(routers, axis=1))
    thresholds = min_scores.fill_null(_NO_SCORE).to_numpy()
    bounds = (routers @ point + np.linalg.norm(point) * radii for point in points)
    return pa.array(
        [
            np.flatnonzero(bound >= threshold)
            for bound, threshold in zip(bounds, thresholds)
        ],
        pa.list_(pa.int32()),
    )


def _partition_by_router(
    points: np.ndarray, routers: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Partition points by nearest router, yielding the router, point indices and distances for each partition.

    A group with more than half the points is split in two, so even duplicate points get partitioned.
    """
    distances = cosine_to_distance(points @ points[routers].T)
    nearest = distances.argmin(axis=1)
    for router_idx in np.unique(nearest):
        group = np.flatnonzero(nearest == router_idx)
        group = group[np.argsort(distances[group, router_idx], kind="stable")]
        for part in np.array_split(group, 2 if 2 * len(group) > len(points) else 1):
            yield routers[router_idx], part, distances[part, router_idx]


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> tuple[list[Page], float]:
    """Bulk-load an M-tree using sampled routers. Return its pages (root first) and the scale of its metric."""
    points, scale = lift_to_unit_sphere(vectors)
    rng, pages = np.random.default_rng(0), []
    queue = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while queue:
        rows, parent_distances = queue.popleft()
        entries = np.arange(len(rows))
        radii = np.zeros(len(rows))
        children = np.arange(0)
        if len(rows) > page_size:
            fan_out = min(page_size - 1, math.ceil(2 * len(rows) / page_size))
            routers, parts, distances = zip(
                *_partition_by_router(
                    points[rows], rng.choice(len(rows), fan_out, replace=False)
                )
            )
            entries = np.array(routers)
            radii = np.array([part_distances.max() for part_distances in distances])
            children = len(pages) + len(queue) + 1 + np.arange(len(parts))
            queue.extend(
                (rows[part], part_distances)
                for part, part_distances in zip(parts, distances)
            )
        pages.append(
            Page(
                ids[rows[entries]],
                vectors[rows[entries]],
                parent_distances[entries],
                radii,
                children,
            )
        )
    return pages, scale


def _compute_inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact integer inner products, using much faster floating-point arithmetic when it is lossless."""
    if max_magnitude < 2**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


class Search:
    """Batched best-first search. Queries share a priority queue, so one page read serves all queries that need it."""

    def __init__(
        self,
        pages: list[Page],
        scale: float,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
    ):
        self.pages = pages
        self.query_ids = query_ids
        self.queries = queries
        self.units = scale * norms_or_one(queries)
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        # Search radius per query: the maximum distance at which a vector can still enter its top k.
        self.reach = np.full(len(queries), np.inf)
        self.computed = 0
        self._order = itertools.count()
        zeros = np.zeros(len(queries))
        self._queue = [
            ((0.0, 0.0), next(self._order), 0, np.arange(len(queries)), zeros, zeros)
        ]

    def expect(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Tighten the search radii using known lower bounds on the k-th best score, from this or another shard."""
        search_radii = np.where(
            scores == _NO_SCORE,
            np.inf,
            cosine_to_distance(scores / self.units[query_idx]) + _TOLERANCE,
        )
        self.reach[query_idx] = np.minimum(self.reach[query_idx], search_radii)

    def run(self) -> "Search":
        """Visit pages in order of their distance lower bounds until none can improve the results."""
        while self._queue:
            _, _, page_no, query_idx, bounds, parent_distances = heapq.heappop(
                self._queue
            )
            if (in_range := bounds <= self.reach[query_idx]).any():
                self._visit(
                    self.pages[page_no], query_idx[in_range], parent_distances[in_range]
                )
        return self

    def _visit(
        self, page: Page, query_idx: np.ndarray, parent_distances: np.ndarray
    ) -> None:
        # Prune query-entry pairs with the triangle inequality, using only the stored distances.
        is_candidate = (
            np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
            <= self.reach[query_idx, None]
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        if not len(query_idx):
            return
        scores = _compute_inner_products(
            self.queries[query_idx], page.vectors[entries], self.units[query_idx].max()
        )
        self.computed += scores.size
        if len(page.children):
            self._enqueue(
                page.children[entries],
                page.radii[entries],
                query_idx,
                cosine_to_distance(scores / self.units[query_idx, None]),
            )
        else:
            self._offer(page.ids[entries], query_idx, scores)

    def _enqueue(
        self,
        children: np.ndarray,
        radii: np.ndarray,
        query_idx: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Enqueue each child separately for the queries it is nearest to and for the remaining queries.

        The first group is visited early, which shrinks its search radii.
        """
        bounds = np.maximum(distances - radii, 0)
        nearest = distances.argmin(axis=1)
        in_range = bounds <= self.reach[query_idx, None]
        for entry in np.flatnonzero(in_range.any(axis=0)):
            for group in (
                in_range[:, entry] & (nearest == entry),
                in_range[:, entry] & (nearest != entry),
            ):
                if group.any():
                    bound = bounds[group, entry]
                    router_distances = distances[group, entry]
                    priority = (bound.mean(), router_distances.mean())
                    item = (
                        priority,
                        next(self._order),
                        children[entry],
                        query_idx[group],
                        bound,
                        router_distances,
                    )
                    heapq.heappush(self._queue, item)

    def _offer(
        self, ids: np.ndarray, query_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[self.query_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)
        self.expect(query_idx, self.scores[query_idx, -1])

    def found(self) -> pa.Table:
        """Return the top-k matches for each query."""
        rows, ranks = np.nonzero(self.scores != _NO_SCORE)
        columns = [
            self.query_ids[rows],
            self.ids[rows, ranks],
            self.scores[rows, ranks],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])


def build_shard(
    rows: pa.Table, routers: np.ndarray, page_size: int, schema: pa.Schema
) -> pa.Table:
    """Build the M-tree for one shard and return one row per page."""
    distinct = np.unique(
        np.column_stack([rows["id"].to_numpy(), to_matrix(rows["vector"])]), axis=0
    )
    pages, scale = build_pages(distinct[:, 0], distinct[:, 1:], page_size)
    metadata = {
        "region": rows["region"][0].as_py(),
        "shard": rows["shard"][0].as_py(),
        "scale": scale,
    }
    records = [
        metadata | page._asdict() | {"page_no": page_no, "vectors": list(page.vectors)}
        for page_no, page in enumerate(pages)
    ]
    points, router = pad_to_same_width(distinct[:, 1:], routers[[metadata["region"]]])
    radius = np.linalg.norm(points - router, axis=1).max()
    records[0] |= {"router": routers[metadata["region"]], "router_radius": radius}
    return pa.Table.from_pylist(records, schema)


def search_shard(page_rows: pa.Table, query_rows: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` per query in a block. Matches below the ``promised`` score may be pruned."""
    page_rows, query_rows = page_rows.sort_by("page_no"), query_rows.sort_by("id")
    fields = (
        [
            to_matrix(cell.values) if name == "vectors" else cell.values.to_numpy()
            for cell in page_rows[name]
        ]
        for name in Page._fields
    )
    pages = list(map(Page, *fields))
    query_ids, queries = to_deduplicated_matrix(query_rows, pages[0].vectors.shape[1])
    search = Search(pages, page_rows["scale"][0].as_py(), query_ids, queries, k)
    search.expect(
        np.arange(len(queries)), query_rows["promised"].fill_null(_NO_SCORE).to_numpy()
    )
    return search.run().found()
