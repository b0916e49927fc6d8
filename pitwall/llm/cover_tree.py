"""A task-local cover tree for assigning points to their nearest centre in bulk (Lang and Schubert, 2023)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pitwall.llm.batches import counts_to_offsets, counts_to_segment_ids, concat_ranges

# Factor by which the covering radius shrinks from parent to child.
BASE = 1.3
LEAF_POINTS = 32

# Points still uncovered after this many children are too scattered to share a centre, and go into one overflow leaf.
MAX_CHILDREN = 256

_NODE_BATCH_SIZE = 256

# Widens the pruning bounds by far more than the rounding error of a square root.
_TOLERANCE_FACTOR = 1 + 1e-9


class AssignedRanges(NamedTuple):
    """Contiguous ranges of tree points, each sharing a nearest centre."""

    starts: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray


class CoverTree(NamedTuple):
    """A cover tree over integer ``points``, ordered so that every subtree is contiguous. Nodes are stored in level order.

    A node's first point is its routing point, and its radius is the distance from there to its farthest point.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree from a non-empty array, and return it with the original row index of each of its points."""
        order, levels = np.arange(len(points)), []
        starts = np.array([0])
        sizes = np.array([len(points)])
        is_overflow = np.array([False])
        while len(starts):
            rows = concat_ranges(starts, sizes)
            node_ids = counts_to_segment_ids(sizes)
            sq_distances = squared_norms(
                points[order[rows]] - points[order[starts]][node_ids]
            )
            radii = np.sqrt(
                np.maximum.reduceat(sq_distances, counts_to_offsets(sizes)[:-1])
            )
            should_split = (sizes > LEAF_POINTS) & (radii > 0) & ~is_overflow
            rows = rows[should_split[node_ids]]
            node_ids = node_ids[should_split[node_ids]]
            routing_indices, uncovered = _greedy_cover(
                points[order[rows]], node_ids, radii / BASE
            )
            order[rows] = order[rows[routing_indices.argsort(kind="stable")]]
            children, child_sizes = np.unique(routing_indices, return_counts=True)
            levels.append(
                (
                    starts,
                    sizes,
                    radii,
                    np.bincount(node_ids[children], minlength=len(starts)),
                )
            )
            starts = rows[counts_to_offsets(child_sizes)[:-1]]
            sizes = child_sizes
            is_overflow = np.isin(children, uncovered)
        return cls(points[order], *map(np.concatenate, zip(*levels))), order

    def assign(self, centres: np.ndarray) -> AssignedRanges:
        """Assign each point to its nearest centre, breaking ties by lowest index. Ranges are returned in point order."""
        unique_indices = np.sort(np.unique(centres, axis=0, return_index=True)[1])
        assignments = self._descend(
            np.array([0]),
            np.ones((1, len(unique_indices)), bool),
            unique_indices,
            centres,
        )
        starts, sizes, nearest = map(np.concatenate, zip(*assignments))
        order = starts.argsort()
        return AssignedRanges(starts[order], sizes[order], nearest[order])

    def totals(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centre. Subtree sums are computed from prefix sums."""
        starts, sizes, nearest = self.assign(centres)
        prefix_sums = np.vstack([np.zeros_like(centres[0]), self.points.cumsum(axis=0)])
        counts = np.zeros(len(centres), np.int64)
        sums = np.zeros_like(centres)
        np.add.at(counts, nearest, sizes)
        np.add.at(sums, nearest, prefix_sums[starts + sizes] - prefix_sums[starts])
        return counts, sums

    def _descend(
        self,
        nodes: np.ndarray,
        is_candidate: np.ndarray,
        candidates: np.ndarray,
        centres: np.ndarray,
    ) -> Iterator[AssignedRanges]:
        """Recursively assign the points under ``nodes``, given a mask of the ``candidates`` their parents did not prune.

        By the triangle inequality, a centre can be pruned for a node if it is more than two radii
        farther from the routing point than the nearest centre is.
        """
        child_offsets = counts_to_offsets(self.child_counts) + 1
        for offset in range(0, len(nodes), _NODE_BATCH_SIZE):
            batch = nodes[offset : offset + _NODE_BATCH_SIZE]
            mask = is_candidate[offset : offset + _NODE_BATCH_SIZE]
            is_active = mask.any(axis=0)
            centre_ids = candidates[is_active]
            starts = self.starts[batch]
            sizes = self.sizes[batch]
            radii = self.radii[batch]
            sq_distances = squared_distances(self.points[starts], centres[centre_ids])
            pruning_bounds = (
                np.sqrt(sq_distances.min(axis=1)) + 2 * radii
            ) * _TOLERANCE_FACTOR
            mask = mask[:, is_active] & (sq_distances <= pruning_bounds[:, None] ** 2)

            is_resolved = (mask.sum(axis=1) == 1) | (radii == 0)
            yield AssignedRanges(
                starts[is_resolved],
                sizes[is_resolved],
                centre_ids[sq_distances[is_resolved].argmin(axis=1)],
            )
            is_unresolved_leaf = ~is_resolved & (self.child_counts[batch] == 0)
            if is_unresolved_leaf.any():
                rows = concat_ranges(
                    starts[is_unresolved_leaf], sizes[is_unresolved_leaf]
                )
                leaf_centre_ids = centre_ids[mask[is_unresolved_leaf].any(axis=0)]
                nearest = leaf_centre_ids[
                    squared_distances(
                        self.points[rows], centres[leaf_centre_ids]
                    ).argmin(axis=1)
                ]
                yield AssignedRanges(rows, np.ones_like(rows), nearest)
            child_counts = np.where(is_resolved, 0, self.child_counts[batch])
            children = concat_ranges(child_offsets[batch], child_counts)
            yield from self._descend(
                children, mask.repeat(child_counts, axis=0), centre_ids, centres
            )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return exact pairwise squared distances, one row per point.

    Uses floats for speed when every sum stays below 2 ** 53, where they are still exact.
    """
    max_abs = int(max(np.abs(points).max(), np.abs(centres).max()))
    if points.shape[1] * (2 * max_abs) ** 2 < 2**53:
        points = points.astype(np.float64)
        centres = centres.astype(np.float64)
    distances = points @ (-2 * centres.T)
    distances += squared_norms(centres)
    distances += squared_norms(points)[:, None]
    return distances


def _greedy_cover(
    points: np.ndarray, node_ids: np.ndarray, cover_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily split all nodes at once: the first uncovered point in each starts a child of all those within the radius.

    Returns the index of each point's routing point, and the indices of the points left for the overflow leaves.
    """
    routing_indices = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    for child_index in range(MAX_CHILDREN + 1):
        nodes = node_ids[uncovered]
        is_first = np.diff(nodes, prepend=-1) > 0
        routing_indices[uncovered] = current_routing = uncovered[is_first][
            is_first.cumsum() - 1
        ]
        if child_index == MAX_CHILDREN or not len(uncovered):
            break
        uncovered = uncovered[
            squared_norms(points[uncovered] - points[current_routing])
            > cover_radii[nodes] ** 2
        ]
    return routing_indices, uncovered
