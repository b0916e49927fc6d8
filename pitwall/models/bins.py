"""Feature binning for tree models: one byte per numeric feature, plus the indices of active one-hot indicators."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pitwall.models.trees import BINS, BinnedFeatures

# Approximate number of rows a task processes at a time.
BLOCK_ROWS = 250_000


class FeatureBins(NamedTuple):
    """Bin edges (``cuts``) for each numeric feature. The remaining ``inputs`` are one-hot indicators."""

    cuts: list[list[float]]
    inputs: int

    @classmethod
    def learn(cls, vectors: pa.StructArray, num_indicators: int) -> FeatureBins:
        """Fit approximately equal-frequency bins to unwrapped MLlib vectors."""
        first_vector = vectors[0].as_py()
        num_features = first_vector["size"] or len(first_vector["values"])
        return cls(
            [
                _compute_bin_edges(values)
                for values in _unpack_vectors(vectors, num_features - num_indicators)[0]
            ],
            num_features,
        )

    def of(self, vectors: pa.StructArray) -> BinnedFeatures:
        numeric_values, active_indicators = _unpack_vectors(vectors, len(self.cuts))
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.cuts, numeric_values)
        ]
        return BinnedFeatures(
            np.array(bins, np.uint8).reshape(numeric_values.shape), active_indicators
        )

    def thresholds(
        self, feature_indices: np.ndarray, bin_indices: np.ndarray
    ) -> np.ndarray:
        """Return the threshold of each split: the largest value routed to the left child."""
        table = np.full((len(self.cuts) + 1, BINS), 0.5)
        for row, edges in zip(table, self.cuts):
            row[: len(edges)] = edges
        return table[np.minimum(feature_indices, len(self.cuts)), bin_indices]


def concat_binned(blocks: Sequence[BinnedFeatures]) -> BinnedFeatures:
    """Concatenate the rows of all blocks, preserving order."""
    max_active = max(len(block.levels) for block in blocks)
    padded_levels = (
        np.pad(
            block.levels,
            ((0, max_active - len(block.levels)), (0, 0)),
            constant_values=-1,
        )
        for block in blocks
    )
    return BinnedFeatures(
        np.hstack([block.numbers for block in blocks]), np.hstack(list(padded_levels))
    )


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2).tolist()
    if len(midpoints) < BINS:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * len(values) / BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return edges


def _unpack_vectors(
    vectors: pa.StructArray, num_numeric: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split dense or sparse vectors into their first ``num_numeric`` values and the remaining non-zero indices."""
    sizes = vectors.field("values").value_lengths().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), sizes)
    indices = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    indices[np.repeat(vectors.field("type").to_numpy() == 0, sizes)] = (
        vectors.field("indices").flatten().to_numpy()
    )
    numeric_values = np.zeros((num_numeric, len(vectors)))
    is_numeric = indices < num_numeric
    numeric_values[indices[is_numeric], rows[is_numeric]] = values[is_numeric]
    is_active = ~is_numeric & (values != 0)
    rows = rows[is_active]
    positions_in_row = np.arange(len(rows)) - rows.searchsorted(rows)
    active_indicators = np.full(
        (positions_in_row.max(initial=-1) + 1, len(vectors)), -1, np.int32
    )
    active_indicators[positions_in_row, rows] = indices[is_active]
    return numeric_values, active_indicators
