"""Exact maximum inner product search between two blocks of vectors, by dual-tree traversal (Curtin and Ram, 2014).

Each cover tree node is centred on one of the points, and all its descendants lie within its covering radius. This
bounds the inner product between any query under one node and any point under another. A pair of nodes is pruned if
the bound is below the lowest current k-th best score among the query node's descendants.
"""

import numpy as np

from vitalspark.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts
from vitalspark.llm.vectors import MAX_LONG, select_exact_dtype, max_abs_entry

# Radii shrink by this factor from one level to the next (Beygelzimer, Kakade and Langford, 2006).
EXPANSION_BASE = 1.3
LEAF_SIZE = 16
# Candidate children, queries and points are processed in batches to take advantage of matrix products.
CANDIDATE_BATCH_SIZE = 64
QUERY_BATCH_SIZE = 128
POINT_BATCH_SIZE = 512
ROUNDING_MARGIN = 1e-9


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. These are accurate enough for grouping points, but not for computing radii."""
    return (
        (points * points).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others * others).sum(axis=1)
    )


def balls(centres: np.ndarray, radii: np.ndarray | float) -> np.ndarray:
    """Return bounding balls as rows of centre, norm and radius. Radii are padded to allow for rounding error."""
    norms = np.linalg.norm(centres, axis=1)
    return np.column_stack([centres, norms, radii + ROUNDING_MARGIN * (radii + norms)])


def score_upper_bounds(query_balls: np.ndarray, point_balls: np.ndarray) -> np.ndarray:
    """Return an upper bound on the inner product for each pair of query and point ``balls``."""
    centres, norms, radii = np.split(query_balls, [-2, -1], axis=1)
    return np.maximum(
        np.hstack([centres, radii, norms + radii]) @ point_balls.T, -float(MAX_LONG)
    )


def _build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the row of each point's covering centre. Centres are more than ``radius`` apart and include row 0."""
    assignments = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:CANDIDATE_BATCH_SIZE]
        covers = squared_distances(points[candidates], points[uncovered]) <= radius**2
        for index in np.flatnonzero(
            np.triu(covers[:, : len(candidates)], 1).any(axis=0)
        ):
            if covers[:index, index].any():
                covers[index] = False
        is_covered = covers.any(axis=0)
        assignments[uncovered[is_covered]] = candidates[
            covers.argmax(axis=0)[is_covered]
        ]
        uncovered = uncovered[~is_covered]
    return assignments


class CoverTree:
    """An array-backed cover tree with the root at index 0. A leaf holds a few points, or any number of identical ones.

    A node's points are the slice of ``order`` given by ``starts`` and ``sizes``, beginning with the node's centre.
    Its children are also stored contiguously, and a leaf is its own only child.
    """

    def __init__(self, points: np.ndarray) -> None:
        points, capacity = points.astype(float), 2 * len(points)
        self.order = np.arange(len(points))
        self.first_child = np.arange(capacity)
        self.n_children = np.ones(capacity, int)
        self.starts = np.zeros(capacity, int)
        self.sizes = np.full(capacity, len(points))
        radii = np.zeros(capacity)
        radii[0], n_nodes, stack = (
            np.linalg.norm(points - points[0], axis=1).max(),
            1,
            [0],
        )
        while stack:
            node = stack.pop()
            if self.sizes[node] <= LEAF_SIZE or not radii[node]:
                continue
            members = self.order[self.starts[node] :][: self.sizes[node]]
            centred = points[members] - points[members[0]]
            assignments = _build_epsilon_net(centred, radii[node] / EXPANSION_BASE)
            by_child = np.argsort(assignments, kind="stable")
            members[:], offsets = members[by_child], find_run_starts(
                assignments[by_child]
            )

            children = np.arange(n_nodes, n_nodes := n_nodes + len(offsets))
            self.first_child[node], self.n_children[node] = children[0], len(children)
            self.starts[children], self.sizes[children] = self.starts[
                node
            ] + offsets, np.diff(offsets, append=len(members))
            radii[children] = np.maximum.reduceat(
                np.linalg.norm(centred - centred[assignments], axis=1)[by_child],
                offsets,
            )
            stack += children[self.sizes[children] > LEAF_SIZE].tolist()
        self.balls = balls(points[self.order[self.starts[:n_nodes]]], radii[:n_nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of the points under ``nodes``, grouped by node."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def bundles(self, nodes: np.ndarray, n_points: int) -> list[np.ndarray]:
        """Split the indices into ``nodes`` into contiguous batches that each cover about ``n_points`` points."""
        return np.split(
            np.arange(len(nodes)),
            find_run_starts(lengths_to_offsets(self.sizes[nodes])[:-1] // n_points)[1:],
        )


class DualTreeSearch:
    """Find the top ``k`` points for each query, excluding the point with the query's id. Ties go to the smaller id.

    ``min_scores`` holds a known lower bound on each query's k-th best score, or negative infinity. Matches below it
    are not returned. ``n_scored`` counts the query-point pairs that were not pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
    ) -> None:
        dtype = select_exact_dtype(
            points.shape[1] * max_abs_entry(queries) * max_abs_entry(points)
        )
        self.queries = queries.astype(dtype)
        self.query_ids = query_ids
        self.points = points.astype(dtype)
        self.ids = ids
        self.query_tree = CoverTree(queries)
        self.point_tree = CoverTree(points)
        self.best_scores = np.full((len(queries), k), -np.inf, dtype)
        self.best_ids = np.zeros((len(queries), k), int)
        self.floors = min_scores.astype(float)
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, point id and score of every match."""
        self._visit(np.zeros(1, int), np.zeros(1, int))
        scores = self.best_scores.astype(float)
        rows, ranks = np.nonzero((scores >= self.floors[:, None]) & (scores > -np.inf))
        return (
            self.query_ids[rows],
            self.best_ids[rows, ranks],
            self.best_scores[rows, ranks].astype(np.int64),
        )

    def _visit(self, query_nodes: np.ndarray, point_nodes: np.ndarray) -> None:
        """Traverse both trees from all pairs of these nodes, highest bound first to raise the pruning thresholds."""
        bounds = score_upper_bounds(
            self.query_tree.balls[query_nodes], self.point_tree.balls[point_nodes]
        )
        query_rows = self.query_tree.rows(query_nodes)
        offsets = lengths_to_offsets(self.query_tree.sizes[query_nodes])[:-1]
        order = np.argsort(-bounds.max(axis=0))
        for point_batch in self.point_tree.bundles(
            point_nodes[order], POINT_BATCH_SIZE
        ):
            thresholds = np.minimum.reduceat(self.floors[query_rows], offsets)
            is_active = bounds[:, order[point_batch]] >= thresholds[:, None]
            active_query_nodes = query_nodes[is_active.any(axis=1)]
            active_point_nodes = point_nodes[order[point_batch]][is_active.any(axis=0)]
            query_children = self.query_tree.children(active_query_nodes)
            point_children = self.point_tree.children(active_point_nodes)
            if len(query_children) + len(point_children) > len(
                active_query_nodes
            ) + len(active_point_nodes):
                for query_batch in self.query_tree.bundles(
                    query_children, QUERY_BATCH_SIZE
                ):
                    self._visit(query_children[query_batch], point_children)
            elif len(active_point_nodes):
                self._score(
                    self.query_tree.rows(active_query_nodes),
                    self.point_tree.rows(active_point_nodes),
                )

    def _score(self, query_rows: np.ndarray, point_rows: np.ndarray) -> None:
        """Compute exact scores for the given queries and points, and update each query's top k."""
        point_rows = point_rows[np.argsort(self.ids[point_rows])]
        scores = self.queries[query_rows] @ self.points[point_rows].T
        ids = self.ids[point_rows]
        self.n_scored += scores.size
        if scores.dtype == object:
            scores = scores.clip(-MAX_LONG, MAX_LONG)
        scores[self.query_ids[query_rows, None] == ids] = -np.inf
        can_improve = scores.max(axis=1).astype(float) >= self.floors[query_rows]
        query_rows = query_rows[can_improve]
        scores = scores[can_improve]
        k = self.best_ids.shape[1]

        batch_rows = np.arange(len(query_rows))
        candidate_scores = [self.best_scores[query_rows]]
        candidate_ids = [self.best_ids[query_rows]]
        for _ in range(k):
            best_columns = scores.argmax(axis=1)
            candidate_scores.append(scores[batch_rows, best_columns])
            candidate_ids.append(ids[best_columns])
            scores[batch_rows, best_columns] = -np.inf
        scores = np.column_stack(candidate_scores)
        ids = np.column_stack(candidate_ids)
        top_k = batch_rows[:, None], np.lexsort((ids, -scores))[:, :k]
        self.best_scores[query_rows], self.best_ids[query_rows] = (
            scores[top_k],
            ids[top_k],
        )
        self.floors[query_rows] = np.maximum(
            self.floors[query_rows], self.best_scores[query_rows, -1].astype(float)
        )
