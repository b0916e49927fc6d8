"""Gradient boosting over cached blocks of binned rows, using the same losses and step sizes as MLlib.

Each tree level takes one pass, in which every task returns a histogram whose size is independent of its row count.
Only the smaller child of each split is aggregated; its sibling's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import gc
import zlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel

from pitwall.models.trees import (
    BINS,
    BinnedFeatures,
    TrainingBlock,
    Frontier,
    TreeParams,
    SplitHistogram,
    Tree,
    split_frontiers,
)

# Cached predictions are updated once per this many trees. Between updates, the new trees are shipped with each task.
_TREES_PER_UPDATE = 5
_TREES_PER_CHECKPOINT = 50

# Relative tolerance for floating-point error in sums over a block.
_ROUNDING_TOLERANCE = 1e-11

# If a pass selects more than this fraction of a block, zero-weighting the other rows is cheaper than copying the selection.
_MOST_COPIED_SHARE = 0.65

# If one node's histograms can exceed this many cells across all tasks, merge them on an executor instead of the driver.
MAX_DRIVER_CELLS = 2**16

# The result of one pass: a histogram and, at the root, the sum of squared targets.
_HistogramResult = tuple[SplitHistogram, float]
_HistogramFn = Callable[[Frontier, TrainingBlock], _HistogramResult]


def fit_boosted_trees(
    blocks: RDD[TrainingBlock],
    trees: int,
    params: TreeParams,
    step: float,
    row_share: float,
    binary: bool,
) -> list[Tree]:
    """Fit trees whose summed predictions estimate the label or, with ``binary``, the log-odds of label 1.

    The first tree fits the labels without shrinkage. Each later tree fits the negative loss gradient, scaled by ``step``.
    """
    ensemble = []
    current_blocks = blocks
    num_applied = 0
    max_cells = blocks.getNumPartitions() * (
        params.inputs + (BINS - 1) * params.numbers
    )
    grow_tree = (
        _grow_by_histogram_subtraction
        if max_cells <= MAX_DRIVER_CELLS
        else _grow_on_executors
    )
    try:
        for tree_id in range(trees):
            previous_blocks = current_blocks
            if tree_id - num_applied == _TREES_PER_UPDATE:
                current_blocks = current_blocks.map(
                    partial(_update_predictions, ensemble[num_applied:])
                ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
                num_applied = tree_id
                if tree_id % _TREES_PER_CHECKPOINT == 0:
                    current_blocks.checkpoint()
            tree = grow_tree(
                current_blocks,
                Frontier.root(params, tree_id),
                partial(
                    _compute_residual_histogram,
                    ensemble[num_applied:],
                    row_share,
                    binary,
                ),
            )
            # The log loss is defined on half the log-odds, so binary outputs are doubled.
            weight = (step if tree_id else 1) * (2 if binary else 1)
            ensemble.append(
                tree._replace(value=tree.value * weight, gain=tree.gain * weight)
            )
            if previous_blocks is not current_blocks and previous_blocks is not blocks:
                previous_blocks.unpersist()
    finally:
        if current_blocks is not blocks:
            current_blocks.unpersist()
    return ensemble


def _predict_block(
    block: TrainingBlock,
    row_indices: np.ndarray | slice,
    rows: BinnedFeatures,
    recent: Sequence[Tree],
) -> np.ndarray:
    cached_predictions = (
        np.zeros(rows.size) if block.predicted is None else block.predicted[row_indices]
    )
    return sum((tree.predict(rows) for tree in recent), cached_predictions)


def _update_predictions(recent: Sequence[Tree], block: TrainingBlock) -> TrainingBlock:
    return block._replace(
        predicted=_predict_block(block, slice(None), block.rows, recent)
    )


def _compute_residual_histogram(
    recent: Sequence[Tree],
    row_share: float,
    binary: bool,
    frontier: Frontier,
    block: TrainingBlock,
) -> _HistogramResult:
    (tree_id,), slots = frontier.name, frontier.slots_of(block.rows)
    is_selected = slots >= 0
    if row_share < 1:
        is_selected &= (
            frontier.rules.row_dice(tree_id, block).random(len(slots), np.float32)
            < row_share
        )
    should_copy = np.count_nonzero(is_selected) < _MOST_COPIED_SHARE * len(is_selected)
    row_indices = np.flatnonzero(is_selected) if should_copy else slice(None)
    rows = block.rows.take(row_indices) if should_copy else block.rows
    targets = (
        2.0 * block.labels[row_indices] - 1 if binary else block.labels[row_indices]
    )
    if tree_id:
        predictions = _predict_block(block, row_indices, rows, recent)
        targets = 2 * (targets - (np.tanh(predictions / 2) if binary else predictions))
    row_stats = np.empty(rows.size, complex)
    row_stats.imag = is_selected[row_indices]
    np.multiply(targets, row_stats.imag, out=row_stats.real)
    histogram = frontier.tally(
        rows, slice(None), np.maximum(slots[row_indices], 0), row_stats, all_inputs=True
    )
    return histogram, 0.0 if frontier.depth else np.square(row_stats.real).sum()


def _grow_on_executors(
    blocks: RDD[TrainingBlock], frontier: Frontier, tally_of: _HistogramFn
) -> Tree:
    while len(frontier.nodes):
        tree = split_frontiers(
            blocks,
            {0: frontier},
            lambda target_frontier, block: tally_of(target_frontier, block)[0],
        )[0]
        frontier = frontier.next(tree, frontier.children(tree))
    return frontier.tree


def _grow_by_histogram_subtraction(
    blocks: RDD[TrainingBlock], frontier: Frontier, tally_of: _HistogramFn
) -> Tree:
    def collect_histogram(target_frontier: Frontier) -> _HistogramResult:
        packed = blocks.mapPartitions(
            partial(_compute_compressed_histogram, partial(tally_of, target_frontier))
        ).collect()
        return _merge_histogram_results(map(_decompress_histogram, packed))

    histogram, sum_squares = collect_histogram(frontier)
    while len(children := frontier.children(tree := frontier.split(histogram))):
        # A split's gain cannot exceed the residual error, so skip the next pass if the leaves already fit their rows.
        residual_error = (
            sum_squares - (tree.weight * np.square(tree.value))[tree.left < 0].sum()
        )
        if (
            residual_error + _ROUNDING_TOLERANCE * sum_squares
            <= frontier.rules.min_gain * tree.weight[children].min()
        ):
            break
        left_children = tree.left[frontier.nodes]
        has_active_child = (left_children >= 0) & (
            np.isin(left_children, children) | np.isin(left_children + 1, children)
        )
        left_children = left_children[has_active_child]
        smaller_slots = 2 * np.arange(len(left_children)) + (
            tree.weight[left_children + 1] < tree.weight[left_children]
        )
        larger_slots = smaller_slots ^ 1
        parent_to_larger_slot = np.full(len(has_active_child), -1)
        parent_to_larger_slot[has_active_child] = larger_slots
        frontier = frontier.next(
            tree, np.column_stack([left_children, left_children + 1]).ravel()
        )
        smaller_histogram, _ = collect_histogram(
            replace(frontier, nodes=frontier.nodes[smaller_slots])
        )
        histogram = SplitHistogram.merged(
            [
                histogram.moved(parent_to_larger_slot),
                smaller_histogram.moved(smaller_slots),
                smaller_histogram.moved(larger_slots, sign=-1),
            ]
        )
    return tree


def _merge_histogram_results(results: Iterable[_HistogramResult]) -> _HistogramResult:
    parts = list(results)
    return SplitHistogram.merged(histogram for histogram, _ in parts), sum(
        sum_squares for _, sum_squares in parts
    )


def _compute_compressed_histogram(
    tally_of: Callable[[TrainingBlock], _HistogramResult],
    blocks: Iterable[TrainingBlock],
) -> list[tuple[bytes, float]]:
    _freeze_gc()
    (cells, sums), sum_squares = _merge_histogram_results(map(tally_of, blocks))
    words = np.column_stack(
        [
            np.diff(cells, prepend=0),
            sums.imag.astype(np.int64),
            sums.real.view(np.int64),
        ]
    )
    # Group bytes by position for better compression: most bytes of the cell deltas and weights are 0.
    return [(zlib.compress(words.view(np.uint8).T.tobytes(), 1), float(sum_squares))]


def _decompress_histogram(packed: tuple[bytes, float]) -> _HistogramResult:
    byte_planes = np.frombuffer(zlib.decompress(packed[0]), np.uint8).reshape(3 * 8, -1)
    cell_deltas, weights, sums = np.ascontiguousarray(byte_planes.T).view(np.int64).T
    return (
        SplitHistogram(np.cumsum(cell_deltas), sums.view(float) + 1j * weights),
        packed[1],
    )


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from GC: workers collect after every task, and scanning modules takes as long as a pass."""
    gc.collect()
    gc.freeze()
