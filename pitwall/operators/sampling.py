"""Deterministic samples and splits that depend only on each row's key and a seed.

Unlike ``sample`` and ``randomSplit``, the results are unaffected by row order, partitioning
and task retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2

# Split fractions for the classifiers. The nested split holds out 15%, then 17.5% of the remainder.
SPLIT_FRACTIONS = {"train": 0.7, "validation": 0.15, "test": 0.15}
NESTED_SPLIT_FRACTIONS = {
    "test": 0.15,
    "validation": 0.85 * 0.175,
    "train": 0.85 * 0.825,
}

MAX_STRATA = 100

_HASH_BITS = 60
_BITS_PER_PASS = 12


def seeded_hash(key: Sequence[Column | str], seed: int = SEED) -> Column:
    """Hash each key with the seed to a non-negative integer."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _HASH_BITS)


def random_fraction(key: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a pseudorandom number between 0 and 1 for each key."""
    return seeded_hash(key, seed) / float(1 << _HASH_BITS)


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement. Each task emits only its rows with the lowest hashes."""
    return df.orderBy(seeded_hash(key, seed), *key).limit(size)


def holdout(
    key: Sequence[str], test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign each key to ``test`` with probability ``test_fraction``, otherwise to ``train``."""
    return F.when(random_fraction(key, seed) < test_fraction, "test").otherwise("train")


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    fractions: Mapping[str, float],
    seed: int = SEED,
) -> Column:
    """Return each row's split name, stratified by ``label`` in the given fractions.

    Split sizes are exact to the nearest row. Only the hash boundaries between splits are
    computed, so the rows themselves are never sorted or shuffled.
    """
    *split_names, last_split = fractions
    key_hash = seeded_hash(key, seed)
    hashes = df.select(F.col(label).alias("stratum"), key_hash.alias("draw"))
    split = F.lit(last_split)
    for stratum, boundaries in _find_split_boundaries(
        hashes, list(accumulate(fractions.values()))[:-1]
    ).items():
        for name, boundary in reversed(list(zip(split_names, boundaries))):
            split = F.when(
                F.col(label).eqNullSafe(stratum) & (key_hash < boundary), name
            ).otherwise(split)
    return split


@dataclass
class _SplitBoundary:
    """A hash threshold with a target number of rows below it, resolved incrementally from its leading bits."""

    rows_short: int
    draw: int = 0

    def refine(self, bucket_counts: Mapping[int, int], shift: int) -> None:
        """Resolve the next bits, given the row count for each value of ``draw >> shift``."""
        bucket = self.draw >> shift
        while self.rows_short and bucket_counts.get(bucket, 0) <= self.rows_short:
            self.rows_short -= bucket_counts.get(bucket, 0)
            bucket += 1
        self.draw = bucket << shift


def _find_split_boundaries(
    hashes: DataFrame, cumulative_fractions: Sequence[float]
) -> dict[Hashable, list[int]]:
    """Find each stratum's split boundaries by radix selection, narrowing the range 4096-fold per pass."""
    shift = _HASH_BITS - _BITS_PER_PASS
    counts = _count_by_bucket(hashes, shift)
    boundaries_by_stratum = {
        stratum: [
            _SplitBoundary(round(fraction * sum(bucket_counts.values())))
            for fraction in cumulative_fractions
        ]
        for stratum, bucket_counts in counts.items()
    }
    while True:
        for stratum, boundaries in boundaries_by_stratum.items():
            for boundary in boundaries:
                boundary.refine(counts[stratum], shift)
        unresolved_buckets = {
            boundary.draw >> shift
            for boundaries in boundaries_by_stratum.values()
            for boundary in boundaries
            if boundary.rows_short
        }
        if not unresolved_buckets or shift == 0:
            return {
                stratum: [boundary.draw for boundary in boundaries]
                for stratum, boundaries in boundaries_by_stratum.items()
            }
        counts = _count_by_bucket(
            hashes.filter(F.shiftright("draw", shift).isin(*unresolved_buckets)),
            shift - _BITS_PER_PASS,
        )
        shift -= _BITS_PER_PASS


def _count_by_bucket(hashes: DataFrame, shift: int) -> dict[Hashable, dict[int, int]]:
    max_buckets = MAX_STRATA << _BITS_PER_PASS
    bucket_rows = (
        hashes.groupBy("stratum", F.shiftright("draw", shift))
        .count()
        .take(max_buckets + 1)
    )
    counts: dict[Hashable, dict[int, int]] = defaultdict(dict)
    for stratum, bucket, count in bucket_rows:
        counts[stratum][bucket] = count
    if len(bucket_rows) > max_buckets or len(counts) > MAX_STRATA:
        raise ValueError("The label has too many distinct values to stratify by")
    return counts
