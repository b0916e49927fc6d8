"""Regression trees grown level by level from histograms that tasks aggregate over their blocks of rows.

Each histogram sum is a complex number: the real part is the weighted target sum and the imaginary part is the total
weight. This lets a single pass over the rows accumulate both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

_BIN_BITS = 5
_INPUT_SHIFT = 32
BINS = 1 << _BIN_BITS

# Sentinels for the left child: the node is a leaf, or the tree continues in a separately stored branch.
LEAF, BRANCH = -1, -2

_ROW_DRAWS, _INPUT_DRAWS = 1, 2

# Minimum rows per node and bin pair at which it is faster to aggregate two numeric features at a time.
_ROWS_PER_PAIR_CELL = 4

_STEPS_PER_BATCH = 4


class BinnedFeatures(NamedTuple):
    """Feature arrays with one column per row: numeric feature bins, and active indicator indices padded with -1."""

    numbers: np.ndarray
    levels: np.ndarray

    @property
    def size(self) -> int:
        return self.numbers.shape[1]

    def take(self, row_indices: np.ndarray) -> BinnedFeatures:
        return BinnedFeatures(
            self.numbers.take(row_indices, axis=1),
            self.levels.take(row_indices, axis=1),
        )


class TrainingBlock(NamedTuple):
    """A size-bounded block of training rows. In boosting, ``predicted`` holds the predictions of the earlier trees."""

    number: int
    rows: BinnedFeatures
    labels: np.ndarray
    predicted: np.ndarray | None = None


class Tree(NamedTuple):
    """Parallel node arrays, parents first. A row goes to ``left`` if its bin is at most ``cut``, else to ``left + 1``."""

    input: np.ndarray = np.full(1, -1, "<i4")
    cut: np.ndarray = np.zeros(1, "u1")
    left: np.ndarray = np.full(1, LEAF, "<i4")
    value: np.ndarray = np.zeros(1, "<f8")
    weight: np.ndarray = np.zeros(1, "<i8")
    gain: np.ndarray = np.zeros(1, "<f4")

    @property
    def size(self) -> int:
        return len(self.left)

    def predict(self, rows: BinnedFeatures) -> np.ndarray:
        return self.value.take(self.reach(rows))

    def reach(self, rows: BinnedFeatures) -> np.ndarray:
        """Return the index of the terminal node for each row."""
        if self.size <= np.iinfo(np.uint8).max:
            return self._reach_by_masks(rows)
        # Terminal nodes point to themselves, so finished rows only need to be filtered out every few steps.
        is_split = self.left >= 0
        features = self.input.astype(np.intp)
        left = np.where(is_split, self.left, np.arange(self.size))
        is_numeric = is_split & (features < len(rows.numbers))
        indicators = np.where(is_split, features, -2)
        cuts = np.where(is_numeric, self.cut, BINS)
        offsets = is_numeric * features * rows.size
        flat_bins = (
            rows.numbers.ravel() if len(rows.numbers) else np.zeros(rows.size, np.uint8)
        )
        row_nodes = np.zeros(rows.size, np.intp)
        active_rows = np.arange(rows.size)
        while len(active_rows):
            nodes = row_nodes.take(active_rows)
            levels = rows.levels.take(active_rows, axis=1)
            for _ in range(_STEPS_PER_BATCH):
                goes_right = flat_bins.take(
                    offsets.take(nodes) + active_rows
                ) > cuts.take(nodes)
                for row_levels in levels:
                    goes_right |= row_levels == indicators.take(nodes)
                nodes = left.take(nodes)
                nodes += goes_right
            row_nodes[active_rows] = nodes
            active_rows = active_rows.compress(is_split.take(nodes))
        return row_nodes

    def step(
        self, rows: BinnedFeatures, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child that each selected row moves to from its current split node in ``nodes``."""
        features = self.input[nodes].astype(np.intp)
        goes_right = features < len(rows.numbers)
        if len(rows.numbers):
            goes_right &= (
                rows.numbers.take(features * rows.size + row_indices, mode="clip")
                > self.cut[nodes]
            )
        for levels in rows.levels:
            goes_right |= levels[row_indices] == features
        return self.left[nodes].astype(np.intp) + goes_right

    def _reach_by_masks(self, rows: BinnedFeatures) -> np.ndarray:
        """Find terminal nodes by evaluating every split on all rows, which beats per-row lookups for small trees."""
        return (
            self._ends_below(0, rows)
            if self.left[0] >= 0
            else np.zeros(rows.size, np.uint8)
        )

    def _ends_below(self, node: int, rows: BinnedFeatures) -> np.ndarray | int:
        """Return the terminal node that each row would reach starting from ``node``."""
        feature = int(self.input[node])
        left = int(self.left[node])
        if left < 0:
            return node
        is_numeric = feature < len(rows.numbers)
        leaves = (
            rows.numbers[feature] > self.cut[node]
            if is_numeric
            else (rows.levels == feature).any(0)
        ).view(np.uint8)
        left_leaves = self._ends_below(left, rows)
        if self.left[left] >= 0 or self.left[left + 1] >= 0:
            leaves *= self._ends_below(left + 1, rows) - left_leaves
        leaves += left_leaves
        return leaves


class SplitHistogram(NamedTuple):
    """A sparse histogram: the ``sums`` of all non-empty ``cells``, sorted by feature, frontier node and bin.

    Feature -1 holds each node's total, and an indicator counts only the rows where it is 1. Histogram size therefore
    scales with the row count, regardless of the number of indicators.
    """

    cells: np.ndarray = np.zeros(0, np.int64)
    sums: np.ndarray = np.zeros(0, complex)

    @classmethod
    def of(cls, cells: np.ndarray, sums: np.ndarray) -> SplitHistogram:
        """Build a histogram by aggregating ``sums`` by cell."""
        size = cells.max(initial=0) + 1
        unique_cells = None
        if size > BINS * len(cells) or cells.min() < 0:
            unique_cells, cells = np.unique(cells, return_inverse=True)
        totals = np.zeros(size if unique_cells is None else len(unique_cells), complex)
        np.add.at(totals, cells, sums)
        non_empty = np.flatnonzero(totals.imag != 0)
        return cls(
            non_empty if unique_cells is None else unique_cells[non_empty],
            totals[non_empty],
        )

    @classmethod
    def merged(cls, histograms: Iterable[SplitHistogram]) -> SplitHistogram:
        histograms = [
            histogram for histogram in histograms if len(histogram.cells)
        ] or [cls()]
        return (
            histograms[0]
            if len(histograms) == 1
            else cls.of(*map(np.concatenate, zip(*histograms)))
        )

    @property
    def slots(self) -> np.ndarray:
        """The slot of each cell, i.e. the index of its node within the frontier."""
        return (self.cells & ((1 << _INPUT_SHIFT) - 1)) >> _BIN_BITS

    def moved(self, slot_map: np.ndarray, sign: int = 1) -> SplitHistogram:
        """Remap slots through ``slot_map`` and multiply sums by ``sign``, dropping slots that map to a negative value."""
        slots = self.slots
        is_mapped = slot_map[slots] >= 0
        return SplitHistogram(
            (self.cells + (slot_map[slots] - slots) * BINS)[is_mapped],
            sign * self.sums[is_mapped],
        )


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. The first ``numbers`` of the ``inputs`` features are numeric; each node samples ``tried``."""

    inputs: int
    numbers: int
    tried: int
    depth: int
    leaf_rows: float
    min_gain: float
    seed: int

    def row_dice(self, tree_id: int, block: TrainingBlock) -> np.random.Generator:
        """Return an RNG seeded by tree and block, so every pass over a block draws the same values."""
        return np.random.default_rng(
            (self.seed % 2**64, _ROW_DRAWS, tree_id, block.number)
        )


@dataclass(frozen=True)
class Frontier:
    """A tree and its ``nodes`` awaiting a split, all at the same ``depth``. ``name`` gives it a distinct random seed."""

    rules: TreeParams
    name: tuple[int, ...]
    depth: int
    tree: Tree
    nodes: np.ndarray

    @classmethod
    def root(cls, params: TreeParams, *name: int, depth: int = 0) -> Frontier:
        return cls(params, name, depth, Tree(), np.zeros(1, np.intp))

    def slots_of(self, rows: BinnedFeatures) -> np.ndarray:
        """Return the index of each row's node within the frontier, or -1 if the node is not in it."""
        slots = np.full(self.tree.size, -1)
        slots[self.nodes] = np.arange(len(self.nodes))
        return (
            slots.take(self.tree.reach(rows))
            if self.tree.size > 1
            else slots.repeat(rows.size)
        )

    def tally(
        self,
        rows: BinnedFeatures,
        row_indices: np.ndarray | slice,
        slots: np.ndarray,
        sums: np.ndarray,
        all_inputs: bool = False,
    ) -> SplitHistogram:
        """Build the histogram of the rows at ``row_indices``, by default only for these nodes' candidate features."""
        num_nodes, offsets, numeric_features = (
            len(self.nodes),
            slots * BINS,
            np.arange(self.rules.numbers),
        )
        levels = rows.levels[:, row_indices]
        is_set = levels >= 0
        if not all_inputs and self.rules.tried < self.rules.inputs:
            numeric_features = numeric_features[
                self._tries(numeric_features[:, None], np.arange(num_nodes)).any(axis=1)
            ]
            is_set &= self._tries(levels, slots)
        if (
            len(numeric_features)
            and len(slots) >= num_nodes * BINS * BINS * _ROWS_PER_PAIR_CELL
        ):
            parts = [
                _compute_pairwise_histogram(
                    numeric_features,
                    [rows.numbers[i][row_indices] for i in numeric_features],
                    num_nodes,
                    slots,
                    sums,
                )
            ]
        else:
            histograms = {-1: SplitHistogram.of(offsets, sums)}
            histograms |= {
                i: SplitHistogram.of(offsets + rows.numbers[i][row_indices], sums)
                for i in numeric_features.tolist()
            }
            parts = [
                (cells + (i << _INPUT_SHIFT), totals)
                for i, (cells, totals) in histograms.items()
            ]
        indicator_rows = np.nonzero(is_set)[1]
        pairs, totals = SplitHistogram.of(
            levels[is_set].astype(np.int64) * num_nodes + slots[indicator_rows],
            sums[indicator_rows],
        )
        parts.append(
            (((pairs // num_nodes) << _INPUT_SHIFT) + pairs % num_nodes * BINS, totals)
        )
        return SplitHistogram(*map(np.concatenate, zip(*parts)))

    def split(self, histogram: SplitHistogram) -> Tree:
        """Return the tree with each frontier node split to minimize squared error. Ties go to the first feature."""
        (cells, sums), slots, features = (
            histogram,
            histogram.slots,
            histogram.cells >> _INPUT_SHIFT,
        )
        totals = np.zeros(len(self.nodes), complex)
        totals_end = cells.searchsorted(0)
        totals[slots[:totals_end]] = sums[:totals_end]
        cumulative = np.cumsum(sums)
        starts = np.flatnonzero(np.diff(cells >> _BIN_BITS, prepend=0))
        prefix = cumulative - np.repeat(
            cumulative[starts] - sums[starts], np.diff(starts, append=len(cells))
        )
        remainder = totals[slots] - prefix
        gains = np.square(prefix.real * remainder.imag - remainder.real * prefix.imag)
        gains /= np.maximum(
            prefix.imag * remainder.imag * (prefix.imag + remainder.imag), 1
        )
        gains *= np.minimum(prefix.imag, remainder.imag) >= self.rules.leaf_rows
        if self.rules.tried < self.rules.inputs:
            gains *= self._tries(features, slots)
        best_gains = np.zeros(len(self.nodes))
        np.maximum.at(best_gains, slots, gains)
        best_gains[
            (best_gains <= self.rules.min_gain * totals.imag)
            | (self.depth >= self.rules.depth)
        ] = np.inf
        best_splits = np.flatnonzero(gains == best_gains[slots])
        best_splits = best_splits[np.unique(slots[best_splits], return_index=True)[1]]

        split_sums = np.column_stack([prefix[best_splits], remainder[best_splits]])
        child_sums = np.where(
            features[best_splits, None] < self.rules.numbers,
            split_sums,
            split_sums[:, ::-1],
        ).ravel()
        tree = Tree(
            *(
                np.concatenate([field, default.repeat(len(child_sums))])
                for field, default in zip(self.tree, Tree())
            )
        )
        parents = self.nodes[slots[best_splits]]
        tree.input[parents], tree.cut[parents] = (
            features[best_splits],
            cells[best_splits] % BINS,
        )
        tree.left[parents], tree.gain[parents] = (
            np.arange(self.tree.size, tree.size, 2),
            gains[best_splits],
        )
        for nodes, node_sums in (
            (self.nodes, totals),
            (slice(self.tree.size, None), child_sums),
        ):
            tree.value[nodes], tree.weight[nodes] = (
                node_sums.real / np.maximum(node_sums.imag, 1),
                node_sums.imag,
            )
        return tree

    def children(self, tree: Tree) -> np.ndarray:
        """Return the nodes that :meth:`split` added to ``tree`` and that are eligible for further splitting."""
        is_splittable = (tree.weight[self.tree.size :] >= 2 * self.rules.leaf_rows) & (
            self.depth + 1 < self.rules.depth
        )
        return self.tree.size + np.flatnonzero(is_splittable)

    def next(self, tree: Tree, nodes: np.ndarray) -> Frontier:
        return Frontier(self.rules, self.name, self.depth + 1, tree, nodes)

    def _tries(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        ranks, offsets = self._circle
        return (ranks[features] + offsets[slots]) % self.rules.inputs < self.rules.tried

    @cached_property
    def _circle(self) -> tuple[np.ndarray, np.ndarray]:
        """A random feature permutation and per-node offsets. Each node samples a circular window of the permutation."""
        rng = np.random.default_rng(
            (self.rules.seed % 2**64, _INPUT_DRAWS, self.depth, *self.name)
        )
        return rng.permutation(self.rules.inputs), rng.integers(
            self.rules.inputs, size=len(self.nodes)
        )


def _compute_pairwise_histogram(
    numeric_features: np.ndarray,
    bins: Sequence[np.ndarray],
    num_nodes: int,
    slots: np.ndarray,
    sums: np.ndarray,
) -> SplitHistogram:
    """Compute node totals and numeric feature histograms as the marginals of one joint histogram per feature pair."""
    marginals = np.zeros((1 + len(numeric_features), num_nodes, BINS), complex)
    offsets = slots.astype(np.min_scalar_type(num_nodes * BINS * BINS)) * (BINS * BINS)
    cells = np.empty(len(slots), np.intp)
    for first in range(0, len(numeric_features), 2):
        second = min(first + 1, len(numeric_features) - 1)
        joint = np.zeros((num_nodes, BINS, BINS), complex)
        cells[:] = offsets + bins[first] * np.uint16(BINS) + bins[second]
        np.add.at(joint.reshape(-1), cells, sums)
        marginals[1 + first], marginals[1 + second] = joint.sum(axis=2), joint.sum(
            axis=1
        )
    marginals[0, :, 0] = marginals[1].sum(axis=1)
    feature_indices, cell_indices = np.nonzero(
        marginals.imag.reshape(len(marginals), -1)
    )
    return SplitHistogram(
        (np.append(-1, numeric_features)[feature_indices] << _INPUT_SHIFT)
        + cell_indices,
        marginals[marginals.imag != 0],
    )


def split_frontiers(
    blocks: RDD[TrainingBlock],
    frontiers: Mapping[int, Frontier],
    build_histogram: Callable[[Frontier, TrainingBlock], SplitHistogram],
) -> dict[int, Tree]:
    """Grow each tree by one level in a single pass. Histograms are shuffled by tree ID; only the trees are collected."""

    def aggregate_partition(
        partition_id: int, partition: Iterable[TrainingBlock]
    ) -> Iterator[tuple[int, tuple[int, SplitHistogram]]]:
        histograms = dict.fromkeys(frontiers, SplitHistogram())
        for block in partition:
            for tree_id, frontier in frontiers.items():
                histograms[tree_id] = SplitHistogram.merged(
                    [histograms[tree_id], build_histogram(frontier, block)]
                )
        return (
            (tree_id, (partition_id, histogram))
            for tree_id, histogram in histograms.items()
        )

    def merge_and_split(
        group: tuple[int, Iterable[tuple[int, SplitHistogram]]],
    ) -> tuple[int, Tree]:
        tree_id, parts = group
        return tree_id, frontiers[tree_id].split(
            SplitHistogram.merged(part for _, part in sorted(parts, key=itemgetter(0)))
        )

    num_partitions = min(len(frontiers), blocks.getNumPartitions())
    return (
        blocks.mapPartitionsWithIndex(aggregate_partition)
        .groupByKey(num_partitions)
        .map(merge_and_split)
        .collectAsMap()
    )
