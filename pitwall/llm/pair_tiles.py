"""Pairwise divergence between the sources of each language, computed like a blocked matrix multiplication.

A language's sources are hashed into *bands* and its terms into *slices*. A *tile* holds the data of two bands for
one slice and emits one partial sum per source pair. This avoids materializing a row per term and source pair, and
keeps any single task from having to process a whole large source or language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import counts_to_offsets
from pitwall.llm.term_counts import GROUP_KEY
from pitwall.operators.keyed import lookup_stored
from pitwall.session import get_shuffle_partitions
from pitwall.sources.storage import ship_library, stage

_TILE_KEY = ("lang", "low_band", "high_band", "slice")

# Tiles are shrunk below their maximum size to keep all tasks busy, but not below this size.
_MIN_TILE_USES = 2_048


@dataclass(frozen=True)
class TilingConfig:
    """Approximate tile sizing: ``sources`` per band, and at most ``uses`` term count rows per band in a tile."""

    sources: int = 64
    uses: int = 1 << 16

    def divergences(
        self,
        term_counts: DataFrame,
        groups: DataFrame,
        share_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return each source's divergence (``value``) from every other source (``item``) in the same language.

        ``term_counts`` has the ``count`` of each ``term`` in each group that uses it. ``groups`` has each group's
        number of ``used`` terms, its language's number of ``kept`` terms, and the ``mass`` that normalizes counts to shares.
        """
        ship_library(term_counts.sparkSession)
        tiles = self.tiles(term_counts, groups, share_fn).repartition(
            get_shuffle_partitions(term_counts.sparkSession), *_TILE_KEY
        )
        partial_sums = tiles.groupBy(*_TILE_KEY).applyInArrow(
            _sum_tile, "lang string, source string, item string, value bigint"
        )
        return (
            partial_sums.filter("source != item")
            .groupBy(*GROUP_KEY, "item")
            .agg(F.sum("value").alias("value"))
        )

    def tiles(
        self,
        term_counts: DataFrame,
        groups: DataFrame,
        share_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return the rows of all tiles. In each tile, every source also has a null-``term`` row for its missing terms."""
        layout = stage(self._layout(groups), "tiling")
        term_rows = lookup_stored(
            term_counts.select(*GROUP_KEY, "term", "count"),
            layout,
            GROUP_KEY,
            spread_by="term",
        )
        missing_term_rows = layout.withColumn(
            "slice", _explode_range("slices")
        ).withColumn("count", F.lit(0))
        rows = term_rows.withColumn("slice", F.pmod(F.xxhash64("term"), "slices"))
        rows = rows.unionByName(missing_term_rows, allowMissingColumns=True)
        rows = rows.withColumn(
            "share", share_fn(F.col("count"), F.col("mass"))
        ).withColumn("other", _explode_range("bands"))
        band_pair = F.least("band", "other").alias("low_band"), F.greatest(
            "band", "other"
        ).alias("high_band")
        return rows.select(
            "lang", *band_pair, "slice", "kept", "band", "source", "term", "share"
        )

    def _layout(self, groups: DataFrame) -> DataFrame:
        """Add each group's ``band`` and its language's number of ``bands`` and ``slices``, sized for the largest band."""
        band_counts = groups.groupBy("lang").agg(
            F.ceil(F.count("*") / self.sources).alias("bands")
        )
        banded = groups.join(band_counts, "lang").withColumn(
            "band", F.pmod(F.xxhash64("source"), "bands")
        )
        band_sizes = banded.groupBy("lang", "bands", "band").agg(
            F.sum("used").alias("used")
        )
        max_band_size = F.max("used")
        num_partitions = get_shuffle_partitions(groups.sparkSession)
        slices_for_parallelism = F.least(
            num_partitions / F.max("bands") ** 2, max_band_size / _MIN_TILE_USES
        )
        num_slices = F.ceil(
            F.greatest(max_band_size / self.uses, slices_for_parallelism, F.lit(1.0))
        ).alias("slices")
        return banded.join(band_sizes.groupBy("lang").agg(num_slices), "lang")


class _Band(NamedTuple):
    """One side of a tile in CSR layout. Source ``i``'s ``terms`` start at ``bounds[i]``; others default to ``floors[i]``."""

    sources: pa.Array
    floors: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Band:
        missing_term_rows = rows.filter(rows["term"].is_null())
        term_rows = rows.drop_null()
        sources = missing_term_rows["source"].combine_chunks()
        source_indices = pc.index_in(term_rows["source"], sources).to_numpy()
        terms, shares = (
            term_rows[name].to_numpy()[source_indices.argsort(kind="stable")]
            for name in ("term", "share")
        )
        offsets = counts_to_offsets(np.bincount(source_indices, minlength=len(sources)))
        return cls(
            sources, missing_term_rows["share"].to_numpy(), offsets, terms, shares
        )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _sum_tile(tile: pa.Table) -> pa.Table:
    encoded_terms = tile["term"].combine_chunks().dictionary_encode()
    rows = tile.select(["source", "share"]).append_column("term", encoded_terms.indices)
    bands = [
        _Band.of(rows.filter(pc.equal(tile["band"], band)))
        for band in tile["band"].unique()
    ]
    # Slice 0 adds a baseline that treats all kept terms as missing; each slice then corrects it for its own terms.
    num_baseline_terms = tile["kept"][0].as_py() if tile["slice"][0].as_py() == 0 else 0
    tables = []
    for source_band, reference_band in zip(bands, reversed(bands)):
        values = np.concatenate(
            list(
                _sums(
                    source_band,
                    reference_band,
                    len(encoded_terms.dictionary),
                    num_baseline_terms,
                )
            )
        )
        item_indices, source_indices = np.divmod(
            np.arange(len(values)), len(source_band.sources)
        )
        pair_columns = {
            "source": source_band.sources.take(source_indices),
            "item": reference_band.sources.take(item_indices),
        }
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(tile["lang"][0], len(values)),
                    **pair_columns,
                    "value": values,
                }
            )
        )
    return pa.concat_tables(tables)


def _sums(
    source_band: _Band, reference_band: _Band, num_terms: int, num_baseline_terms: int
) -> Iterator[np.ndarray]:
    """For each source in ``reference_band``, yield the partial sums of all sources in ``source_band``.

    The sums are first computed as if ``source_band`` used no terms, which needs only the reference's distinct
    shares and their counts, and are then corrected for the terms it does use.
    """
    source_floors = source_band.floors.repeat(np.diff(source_band.bounds))
    for reference_floor, start, stop in zip(
        reference_band.floors, reference_band.bounds, reference_band.bounds[1:]
    ):
        distinct_shares, share_counts = np.unique(
            reference_band.shares[start:stop], return_counts=True
        )
        distinct_shares = np.append(distinct_shares, reference_floor)
        share_counts = np.append(share_counts, num_baseline_terms - (stop - start))
        reference_shares = np.full(num_terms, reference_floor)
        reference_shares[reference_band.terms[start:stop]] = reference_band.shares[
            start:stop
        ]
        reference_shares = reference_shares[source_band.terms]
        cumulative_corrections = counts_to_offsets(
            _chi_square_terms(source_band.shares, reference_shares)
            - _chi_square_terms(source_floors, reference_shares)
        )
        # The cumulative sum may overflow and wrap around, but the per-source differences are still exact.
        yield _chi_square_terms(
            source_band.floors[:, None], distinct_shares
        ) @ share_counts + np.diff(cumulative_corrections[source_band.bounds])


def _chi_square_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (observed - expected) ** 2 // expected
