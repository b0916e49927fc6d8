"""Near-duplicate criteria and the shingle set operations that run within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from pitwall.llm.batches import (
    TokenizedTexts,
    build_binary_array,
    get_bytes_and_offsets,
    map_texts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    hash_windows,
)
from pitwall.llm.set_sketch import REGISTER_TYPE, SetSketch

# With this margin, sketch-based pruning drops a true match only once in millions of pairs.
_MARGIN_STDDEVS = 5.0


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are near-duplicates if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words is a single
    shingle, and a text without words has none. Shingles are identified by 64-bit hashes.

    Sketches have ``bands`` LSH bands of ``band_size`` registers each. With the defaults, the probability that a
    pair shares no band is 1 in 750,000 at exactly 75% similarity, and 1 in 400 million at 80%.
    """

    width: int = 5
    percent: int = 75
    bands: int = 50
    band_size: int = 5

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_size)

    def summary(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, the sketch ``registers``, and a ``set_digest`` that identical sets share."""
        return map_texts(
            text,
            self._summarise,
            "n_shingles bigint, registers binary, set_digest binary",
        )

    def full_set(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, the sketch ``registers``, and the sorted ``shingles``."""
        return map_texts(
            text,
            self._spell_out,
            "n_shingles bigint, registers binary, shingles array<bigint>",
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of near-duplicate edges, verified against the documents' full shingle sets.

        Only pairs that include a ``probe`` row are compared. Pairs that are already connected, through a shared
        ``component`` or earlier edges, are skipped, so there are always fewer edges than rows.
        """
        tile = (
            tile.sort_by([("probe", "descending"), ("node", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        nodes, sizes, components = (
            np.array(tile[name]) for name in ("node", "n_shingles", "component")
        )
        registers = (
            get_bytes_and_offsets(tile["registers"])[0]
            .view(REGISTER_TYPE)
            .reshape(len(nodes), -1)
        )
        shingles = tile["shingles"].flatten().to_numpy()
        offsets = counts_to_offsets(sizes)
        left, right = [], []
        for probe in range(tile["probe"].true_count):
            candidates = probe + np.flatnonzero(components[probe:] != components[probe])
            candidates = self._plausible(registers, sizes, probe, candidates)
            if not len(candidates):
                continue
            probe_set = shingles[offsets[probe] : offsets[probe + 1]]
            candidate_sets = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            n_shared = np.bincount(
                counts_to_segment_ids(sizes[candidates]),
                probe_set.take(probe_set.searchsorted(candidate_sets), mode="clip")
                == candidate_sets,
            )
            for duplicate in candidates[
                100 * n_shared
                >= self.percent * (sizes[probe] + sizes[candidates] - n_shared)
            ]:
                if components[duplicate] != components[probe]:
                    components[components == components[duplicate]] = components[probe]
                    left.append(probe)
                    right.append(duplicate)
        return pa.table({"left": nodes[left], "right": nodes[right]})

    def _plausible(
        self,
        registers: np.ndarray,
        sizes: np.ndarray,
        probe: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that pass the joint likelihood test, after a looser prefilter on equal registers."""
        sketch = self.sketch
        threshold = self.percent / 100
        stddev = math.sqrt(sketch.size * threshold * (1 - threshold))
        n_equal = np.count_nonzero(registers[candidates] == registers[probe], axis=1)
        candidates = candidates[
            n_equal >= sketch.size * threshold - 1.5 * _MARGIN_STDDEVS * stddev
        ]
        if not len(candidates):
            return candidates
        comparison = sketch.compare(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        return candidates[comparison.may_reach(threshold, _MARGIN_STDDEVS)]

    def _summarise(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._shingle_sets(texts)
        return self._with_sketches(
            shingle_sets,
            set_digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        )

    def _spell_out(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._shingle_sets(texts)
        return self._with_sketches(
            shingle_sets, shingles=pa.array(shingle_sets, pa.list_(pa.int64()))
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.width), 0
        )
        padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        padded_hashes[
            concat_ranges(counts_to_offsets(padded_lengths)[:-1], words.counts)
        ] = words.hashes()
        hashes, counts = hash_windows(padded_hashes, padded_lengths, self.width)
        return [
            _sorted_distinct(shingles)
            for shingles in np.split(
                hashes.view(np.int64), counts_to_offsets(counts)[1:-1]
            )
        ]

    def _with_sketches(
        self, shingle_sets: list[np.ndarray], **extra_columns: object
    ) -> pa.StructArray:
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        registers = self.sketch.registers(
            np.concatenate(shingle_sets).view(np.uint64), sizes
        )
        packed_registers = build_binary_array(
            registers, np.arange(len(shingle_sets) + 1) * self.sketch.size
        )
        return pa.record_batch(
            {"n_shingles": sizes, "registers": packed_registers, **extra_columns}
        ).to_struct_array()


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
