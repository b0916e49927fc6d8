"""Distributed training of arbitrarily large random-forest trees on the executors (Panda et al., 2009).

A tree's *trunk* consists of its nodes with many rows. All trunks of a subforest are grown together, in one pass over
the blocks per level. Each smaller node is the root of a *branch*: its rows are shuffled to a single task, which grows
the whole subtree. This bounds the number of rows per task, and the driver holds only trunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD

from pitwall.models.bins import concat_binned
from pitwall.models.trees import (
    BRANCH,
    BinnedFeatures,
    TrainingBlock,
    Frontier,
    TreeParams,
    SplitHistogram,
    Tree,
    split_frontiers,
)

# Identifies a trunk or branch by its tree ID and the trunk node at which it is rooted.
BranchKey = tuple[int, int]

# Target rows per task, counting each row once per tree.
_TRAINING_TASK_ROWS = 1_000_000
_SCORING_TASK_ROWS = 2_000_000


def grow(
    blocks: RDD[TrainingBlock],
    trees: range,
    params: TreeParams,
    row_share: float,
    branch_rows: int,
) -> RDD[tuple[BranchKey, Tree]]:
    """Grow all trunks and branches of ``trees``. Each tree samples ``row_share`` of the rows with replacement."""
    trunks, branch_depths = _grow_trunks(blocks, trees, params, row_share, branch_rows)

    def route_to_branches(block: TrainingBlock) -> Iterator[tuple[BranchKey, tuple]]:
        for tree_id, trunk in trunks.items():
            rows, labels, weights = _bootstrap_sample(block, tree_id, params, row_share)
            for node, row_indices in _group_by_branch(trunk, rows):
                yield (tree_id, node), (
                    block.number,
                    rows.take(row_indices),
                    labels[row_indices],
                    weights[row_indices],
                )

    def fit_branch(group: tuple[BranchKey, Iterable[tuple]]) -> tuple[BranchKey, Tree]:
        branch_key, parts = group
        _, rows, labels, weights = zip(*sorted(parts, key=itemgetter(0)))
        root_frontier = Frontier.root(
            params, *branch_key, depth=branch_depths[branch_key]
        )
        return branch_key, _grow_branch(
            root_frontier,
            concat_binned(rows),
            np.concatenate(labels),
            np.concatenate(weights),
        )

    trunks_rdd = blocks.context.parallelize(
        [((tree_id, 0), trunk) for tree_id, trunk in trunks.items()], 1
    )
    if not branch_depths:
        return trunks_rdd
    num_partitions = math.ceil(
        sum(trunks[tree_id].weight[node] for tree_id, node in branch_depths)
        / _TRAINING_TASK_ROWS
    )
    return trunks_rdd.union(
        blocks.flatMap(route_to_branches)
        .groupByKey(max(num_partitions, blocks.getNumPartitions()))
        .map(fit_branch)
    )


def sum_tree_predictions(
    blocks: RDD[tuple[np.ndarray, BinnedFeatures]],
    trunks: Mapping[int, Tree],
    branches: RDD[tuple[BranchKey, Tree]],
    estimated_work: int,
) -> RDD[tuple[np.ndarray, np.ndarray]]:
    """For each block of row IDs and features, return the IDs and their predictions summed over all trees.

    Rows traverse the trunks locally and are then shuffled to their branches. Each row's predictions are summed in a
    fixed order. ``estimated_work`` is roughly the number of nodes plus the number of (row, tree) pairs.
    """
    num_partitions = math.ceil(estimated_work / _SCORING_TASK_ROWS)

    def route_to_branches(
        block: tuple[np.ndarray, BinnedFeatures],
    ) -> Iterator[tuple[tuple[BranchKey, bool], tuple]]:
        row_ids, rows = block
        for tree_id, trunk in trunks.items():
            for node, row_indices in _group_by_branch(trunk, rows):
                yield ((tree_id, node), True), (
                    int(row_ids[0]),
                    row_indices.astype(np.int32),
                    rows.take(row_indices),
                )

    def score_branches(
        records: Iterable[tuple[tuple[BranchKey, bool], tuple]],
    ) -> Iterator[tuple[int, tuple]]:
        branch = None
        for ((tree_id, _), is_row_batch), payload in records:
            if is_row_batch:
                block_id, row_indices, rows = payload
                yield block_id, (tree_id, row_indices, branch.predict(rows))
            else:
                branch = payload

    def score_trunks(block: tuple[np.ndarray, BinnedFeatures]) -> tuple[int, tuple]:
        row_ids, rows = block
        masked_trunks = (
            trunk._replace(value=np.where(trunk.left == BRANCH, 0, trunk.value))
            for trunk in trunks.values()
        )
        return int(row_ids[0]), (
            -1,
            row_ids,
            sum(trunk.predict(rows) for trunk in masked_trunks),
        )

    def sum_predictions(parts: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        (_, row_ids, totals), *branch_parts = sorted(parts, key=itemgetter(0))
        for _, row_indices, predictions in branch_parts:
            totals[row_indices] += predictions
        return row_ids, totals

    # Secondary sort: each branch comes just before its rows, so they can be scored without buffering.
    branches_and_rows = branches.map(
        lambda branch: ((branch[0], False), branch[1])
    ).union(blocks.flatMap(route_to_branches))
    sorted_records = branches_and_rows.repartitionAndSortWithinPartitions(
        num_partitions, lambda key: hash(key[0])
    )
    partial_predictions = sorted_records.mapPartitions(score_branches).union(
        blocks.map(score_trunks)
    )
    return (
        partial_predictions.groupByKey(num_partitions, lambda block: hash((block,)))
        .values()
        .map(sum_predictions)
    )


def _bootstrap_sample(
    block: TrainingBlock, tree: int, params: TreeParams, row_share: float
) -> tuple[BinnedFeatures, np.ndarray, np.ndarray]:
    """Return a tree's bootstrap sample of a block: the distinct rows, their labels and their sample counts."""
    rng = params.row_dice(tree, block)
    num_rows = block.rows.size
    sampled_indices = rng.integers(
        num_rows, size=rng.poisson(row_share * num_rows), dtype=np.int32
    )
    row_indices, weights = np.unique(sampled_indices, return_counts=True)
    return (
        block.rows.take(row_indices),
        block.labels[row_indices],
        weights.astype(np.uint8),
    )


def _group_by_branch(
    trunk: Tree, rows: BinnedFeatures
) -> Iterator[tuple[int, np.ndarray]]:
    node_ids = trunk.reach(rows)
    groups = np.split(
        node_ids.argsort(kind="stable"), np.cumsum(np.bincount(node_ids))[:-1]
    )
    return (
        (node, row_indices)
        for node, row_indices in enumerate(groups)
        if len(row_indices) and trunk.left[node] == BRANCH
    )


def _compute_bootstrap_histogram(
    row_share: float, frontier: Frontier, block: TrainingBlock
) -> SplitHistogram:
    rows, labels, weights = _bootstrap_sample(
        block, frontier.name[0], frontier.rules, row_share
    )
    slots = frontier.slots_of(rows)
    row_indices = np.flatnonzero(slots >= 0)
    return frontier.tally(
        rows,
        row_indices,
        slots[row_indices],
        weights[row_indices] * (labels[row_indices] + 1j),
    )


def _grow_trunks(
    blocks: RDD[TrainingBlock],
    trees: range,
    params: TreeParams,
    row_share: float,
    branch_rows: int,
) -> tuple[dict[int, Tree], dict[BranchKey, int]]:
    """Grow the trunks and return them with the depth of each branch's root."""
    trunks = {}
    branch_depths = {}
    frontiers = {tree_id: Frontier.root(params, tree_id) for tree_id in trees}
    while frontiers:
        for tree_id, tree in sorted(
            split_frontiers(
                blocks, frontiers, partial(_compute_bootstrap_histogram, row_share)
            ).items()
        ):
            trunks[tree_id], frontier = tree, frontiers.pop(tree_id)
            children = frontier.children(tree)
            is_small = tree.weight[children] <= branch_rows
            tree.left[children[is_small]] = BRANCH
            branch_depths |= {
                (tree_id, node): frontier.depth + 1
                for node in children[is_small].tolist()
            }
            if not is_small.all():
                frontiers[tree_id] = frontier.next(tree, children[~is_small])
    return trunks, branch_depths


def _grow_branch(
    frontier: Frontier, rows: BinnedFeatures, labels: np.ndarray, weights: np.ndarray
) -> Tree:
    row_indices = np.arange(rows.size)
    slots = np.zeros(rows.size, np.intp)
    row_stats = weights * (labels + 1j)
    while len(frontier.nodes):
        tree = frontier.split(
            frontier.tally(rows, row_indices, slots, row_stats[row_indices])
        )
        node_ids = frontier.nodes[slots]
        in_split_node = tree.left[node_ids] >= 0
        row_indices = row_indices[in_split_node]
        node_ids = tree.step(rows, row_indices, node_ids[in_split_node])
        row_labels = labels[row_indices]
        reference_labels = np.zeros(tree.size, labels.dtype)
        is_impure = np.zeros(tree.size, bool)
        reference_labels[node_ids] = row_labels
        is_impure[node_ids[row_labels != reference_labels[node_ids]]] = True
        children = frontier.children(tree)
        node_to_slot = np.full(tree.size, -1)
        frontier = frontier.next(tree, children[is_impure[children]])
        node_to_slot[frontier.nodes] = np.arange(len(frontier.nodes))
        active_indices = np.flatnonzero(node_to_slot[node_ids] >= 0)
        row_indices = row_indices[active_indices]
        slots = node_to_slot[node_ids[active_indices]]
    return frontier.tree
