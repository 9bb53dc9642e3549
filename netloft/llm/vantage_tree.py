"""A vantage-point tree over one shard of vectors, with batched maximum inner product search.

Vectors are scaled by the largest norm and lifted onto the unit sphere with one extra coordinate. The distance from
a normalized query then decreases as the inner product increases, and the triangle inequality applies.

The tree is stored implicitly as a row permutation. A node is a range whose first row is the vantage point; the
first half of the remaining rows lie within its radius and the second half outside it.
"""

from __future__ import annotations

import numpy as np

# Conservative rounding error bounds for a cosine (relative to the vector's norm) and for a distance.
_COSINE_TOLERANCE = 1e-11
_DISTANCE_TOLERANCE = 1e-6
_MAX_PENDING_PAIRS = 1 << 20
_MAX_PRODUCT_CELLS = 1 << 20
# Probe recall must be well above 0.9, because recall may be lower for the remaining queries.
_NUM_PROBES = 64
_MIN_PROBE_RECALL = 0.98


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def build_tree(vectors: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row permutation and the radius at each position (-1 for leaf rows)."""
    points = _lift_to_unit_sphere(vectors)
    order = np.arange(len(vectors))
    radii = np.full(len(vectors), -1.0)
    stack = [(0, len(order))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 2):
            members = order[start:end]
            # The point farthest from an arbitrary one is near the boundary, where distances to the others vary most.
            vantage = members[np.argmin(points[members] @ points[members[0]])]
            others = members[members != vantage]
            distances = _cosine_to_distance(points[others] @ points[vantage])
            ranking = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start], order[start + 1 : end] = vantage, others[ranking]
            radii[start] = distances[ranking[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class TreeSearch:
    """Find each query's top ``count`` rows by inner product in a tree-ordered shard, excluding self-matches."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        self._points = _lift_to_unit_sphere(vectors)[:, :-1]
        self._errors = _COSINE_TOLERANCE * np.linalg.norm(self._points, axis=1)
        self._directions = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions /= np.linalg.norm(self._directions, axis=1, keepdims=True)
        # Running top-k cosines per query, with the smallest in the first column.
        self._best = np.full((len(queries), count), -np.inf)
        self._pairs = [np.zeros((2, 0), np.int64)]
        self._cosines = [np.zeros(0)]
        self._pending = 0
        self.compared = 0

    def run(self, relaxation: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return query ids, row ids and exact inner products.

        A subtree is pruned when ``relaxation`` times its distance lower bound exceeds the current k-th best distance.
        """

        def visit(
            start: int, end: int, active: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            viable = (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * relaxation <= _cosine_to_distance(self._best[active, 0])
            active = active[viable]
            lower_bounds = lower_bounds[viable]
            if not len(active):
                return
            if self._radii[start] < 0:
                self._compare(active, start, end)
                return
            margins = (
                _cosine_to_distance(self._compare(active, start, start + 1)[:, 0])
                - self._radii[start]
            )
            middle = _split_index(start, end)
            inside = margins <= 0
            visit(start + 1, middle, active[inside], lower_bounds[inside])
            visit(middle, end, active, np.maximum(lower_bounds, -margins))
            visit(
                start + 1,
                middle,
                active[~inside],
                np.maximum(lower_bounds, margins)[~inside],
            )

        visit(
            0,
            len(self._ids),
            np.arange(len(self._queries)),
            np.zeros(len(self._queries)),
        )
        scores = self._keep_exact_best()
        query_idx, row_idx = self._pairs[0]
        return self._query_ids[query_idx], self._ids[row_idx], scores

    def _compare(self, active: np.ndarray, start: int, end: int) -> np.ndarray:
        """Buffer the pairs that may be in the top k, allowing for rounding error, and return all cosines."""
        cosines = self._directions[active] @ self._points[start:end].T
        not_self = self._query_ids[active, None] != self._ids[start:end]
        errors = self._errors[start:end]
        candidates = np.hstack(
            [self._best[active], np.where(not_self, cosines - errors, -np.inf)]
        )
        self._best[active] = np.partition(candidates, -self._count, axis=1)[
            :, -self._count :
        ]
        query_idx, row_idx = np.nonzero(
            not_self & (cosines + errors >= self._best[active, :1])
        )
        self._pairs.append(np.stack([active[query_idx], start + row_idx]))
        self._cosines.append(cosines[query_idx, row_idx] + errors[row_idx])
        self.compared += cosines.size
        self._pending += len(row_idx)
        if self._pending > _MAX_PENDING_PAIRS:
            self._keep_exact_best()
        return cosines

    def _keep_exact_best(self) -> np.ndarray:
        """Reduce buffered pairs to each query's top k by inner product (summed left to right), breaking ties by id."""
        pairs = np.hstack(self._pairs)
        cosines = np.concatenate(self._cosines)
        viable = cosines >= self._best[pairs[0], 0]
        pairs, cosines = pairs[:, viable], cosines[viable]
        chunks = np.array_split(
            pairs,
            pairs.shape[1] * self._vectors.shape[1] // _MAX_PRODUCT_CELLS + 1,
            axis=1,
        )
        scores = np.concatenate(
            [
                np.cumsum(self._queries[q] * self._vectors[r], axis=1)[:, -1] + 0
                for q, r in chunks
            ]
        )
        order = np.lexsort((self._ids[pairs[1]], -scores, pairs[0]))
        query_idx = pairs[0, order]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._count
        ]
        self._pairs, self._cosines, self._pending = (
            [pairs[:, top_k]],
            [cosines[top_k]],
            0,
        )
        return scores[top_k]


def calibrated_search(
    ids: np.ndarray,
    vectors: np.ndarray,
    radii: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    relaxation: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``TreeSearch``, lowering ``relaxation`` until probe queries meet the recall target, or falling back to 1.

    The recall lost to a given factor depends on the shard. One vector with a large norm clusters all others around
    the pole, far from every query, and then even a small factor prunes nearly everything.
    """

    def search(
        subset: np.ndarray | slice, factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return TreeSearch(
            ids, vectors, radii, query_ids[subset], queries[subset], count
        ).run(factor)

    def search_probes(factor: float) -> set[tuple[int, int]]:
        return set(
            zip(
                *search(np.arange(_NUM_PROBES) * len(queries) // _NUM_PROBES, factor)[
                    :2
                ]
            )
        )

    if relaxation > 1 and len(queries) > _NUM_PROBES:
        exact_pairs = search_probes(1)
        for factor in (1 + (relaxation - 1) / divisor for divisor in (1, 2, 4)):
            if len(exact_pairs & search_probes(factor)) >= _MIN_PROBE_RECALL * len(
                exact_pairs
            ):
                return search(slice(None), factor)
    return search(slice(None), 1)
