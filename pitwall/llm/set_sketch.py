"""SetSketch (Ertl, 2021): compact registers that support merging, LSH banding and likelihood-based comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pitwall.llm.batches import GOLDEN_RATIO, counts_to_segment_ids, splitmix64

REGISTER_TYPE = np.dtype("<u2")

_GAP_BITS = 40
_REGISTER_BITS = 64 - _GAP_BITS
_JACCARD_GRID = np.linspace(0.0, 1.0, 101)


@dataclass(frozen=True)
class SetSketch:
    """A sketch of ``size`` registers, each the minimum of one exponentially distributed hash per element.

    A minimum ``x`` is quantised to ``floor(1 - log(x, base))``. A base near 1 makes register collisions
    between unrelated sets rare (1 in 4,000 by default), so the probability that two sets match in a
    register approximates their Jaccard similarity. ``rate`` keeps the registers of small sets above 0.
    """

    size: int
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one row of registers per segment of 64-bit ``elements``. An empty set yields all zeros.

        Each element generates ascending, exponentially spaced points and assigns each to a random register.
        It stops once its points exceed all minima of its set, so large sets cost one point per element.
        """
        minima = np.full((len(counts), self.size), np.inf)
        set_ids = counts_to_segment_ids(counts)
        last_points = np.zeros(len(elements))
        n_drawn = 0
        while len(elements):
            draw_indices = np.arange(
                n_drawn, n_drawn + n_drawn // 4 + 1, dtype=np.uint64
            )
            random_bits = splitmix64(elements[:, None] + GOLDEN_RATIO * draw_indices)
            gaps = -np.log(((random_bits >> _REGISTER_BITS) + 0.5) / 2**_GAP_BITS) / (
                self.rate * self.size
            )
            points = last_points[:, None] + gaps.cumsum(axis=1)
            register_indices = (
                (random_bits & (2**_REGISTER_BITS - 1)).astype(np.int64) * self.size
            ) >> _REGISTER_BITS
            np.minimum.at(
                minima.ravel(),
                (set_ids[:, None] * self.size + register_indices).ravel(),
                points.ravel(),
            )
            active = points[:, -1] < minima.max(axis=1)[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[active, -1]
            n_drawn = n_drawn + len(draw_indices)
        quantised = np.floor(1 - np.log(minima) / math.log(self.base))
        return quantised.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def compare(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        candidate_sizes: np.ndarray,
    ) -> SketchComparison:
        """Compare the ``query`` registers with each row of ``candidates``, given the set cardinalities."""
        n_above = (query > candidates).sum(axis=1)
        n_below = (query < candidates).sum(axis=1)
        return SketchComparison(
            self,
            n_above[:, None],
            n_below[:, None],
            (query_size / (query_size + candidate_sizes))[:, None],
        )


@dataclass(frozen=True)
class SketchComparison:
    """Statistics for estimating Jaccard similarity from pairs of sketches, with one row per pair.

    ``above`` and ``below`` count the registers in which the first sketch is greater and smaller.
    ``share`` is the cardinality of the first set divided by the sum of both cardinalities.
    """

    sketch: SetSketch
    above: np.ndarray
    below: np.ndarray
    share: np.ndarray

    def estimate(self) -> np.ndarray:
        """Return the joint maximum-likelihood estimate of the Jaccard similarity."""
        grid = self._ceiling() * _JACCARD_GRID
        return np.take_along_axis(
            grid, self._log_likelihood(grid).argmax(axis=1, keepdims=True), axis=1
        ).ravel()

    def may_reach(self, threshold: float, num_stddevs: float) -> np.ndarray:
        """Return False where the set sizes, or a likelihood-ratio test at ``num_stddevs``, rule out ``threshold``."""
        estimate = self.estimate()[:, None]
        upper_bound = self._ceiling()
        constrained_estimate = np.minimum(np.maximum(estimate, threshold), upper_bound)
        test_statistic = 2 * (
            self._log_likelihood(estimate) - self._log_likelihood(constrained_estimate)
        )
        return (
            (test_statistic <= num_stddevs**2)
            & ((upper_bound >= threshold) | np.isclose(upper_bound, threshold))
        ).ravel()

    def _ceiling(self) -> np.ndarray:
        """Return the upper bound on similarity, reached when the smaller set is a subset of the larger."""
        return np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def probability_greater(
            share: np.ndarray, other_share: np.ndarray
        ) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 0)
            return -np.log1p(-exclusive_share * (1 - 1 / self.sketch.base)) / math.log(
                self.sketch.base
            )

        p_above = probability_greater(self.share, 1 - self.share)
        p_below = probability_greater(1 - self.share, self.share)
        n_equal = self.sketch.size - self.above - self.below
        outcomes = (
            (self.above, p_above),
            (self.below, p_below),
            (n_equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, np.finfo(float).tiny))
            for count, probability in outcomes
        )
