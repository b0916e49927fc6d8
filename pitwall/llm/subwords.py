"""Hashed character n-gram features for linear text models."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.batches import (
    TokenizedTexts,
    get_bytes_and_offsets,
    hash_strings,
    counts_to_offsets,
    hash_windows,
)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Hashing uses about 40 bytes of memory per character, so large vocabularies are processed in batches.
_WORD_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class SparseCounts:
    """A sparse count matrix in which row ``i`` consists of the next ``sizes[i]`` column indices in ``items``."""

    sizes: np.ndarray
    items: np.ndarray
    columns: int

    @classmethod
    def stacked(cls, matrices: Sequence[SparseCounts]) -> SparseCounts:
        """Stack the matrices vertically."""
        sizes, items = zip(*((matrix.sizes, matrix.items) for matrix in matrices))
        return cls(np.concatenate(sizes), np.concatenate(items), matrices[0].columns)

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            column_values[self.items], counts_to_offsets(self.sizes)[:-1][non_empty]
        )
        return sums

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.columns, row_values.dtype)
        np.add.at(sums, self.items, np.repeat(row_values, self.sizes))
        return sums


@dataclass(frozen=True)
class SubwordFeatures:
    """A text-by-word count matrix, plus one word-by-hash-bucket count matrix per n-gram size.

    With two levels, each distinct word is split into n-grams only once, however often it occurs.
    """

    words: SparseCounts
    ngrams: Sequence[SparseCounts]

    @classmethod
    def of(
        cls, texts: pa.Array, ngram_sizes: Sequence[int], num_buckets: int
    ) -> SubwordFeatures:
        """Extract features from lowercased words stripped of surrounding punctuation. Whole words count as subwords."""
        counts, codes, raw_vocabulary = TokenizedTexts.of(texts)
        normalised = pc.utf8_trim(
            pc.utf8_lower(raw_vocabulary.cast(pa.string())), _PUNCTUATION
        ).dictionary_encode()
        vocabulary = normalised.dictionary
        pa.default_memory_pool().release_unused()
        batches = [
            vocabulary[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(vocabulary) + 1, _WORD_BATCH_SIZE)
        ]
        matrices_by_size = zip(
            *(_hash_subwords(batch, ngram_sizes, num_buckets) for batch in batches)
        )
        return cls(
            SparseCounts(counts, normalised.indices.to_numpy()[codes], len(vocabulary)),
            list(map(SparseCounts.stacked, matrices_by_size)),
        )

    def text_sums(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the bucket values of all subwords in each text."""
        return self.words.row_sums(
            sum(matrix.row_sums(bucket_values) for matrix in self.ngrams)
        )

    def bucket_sums(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`text_sums`, which backpropagates a gradient to the buckets."""
        word_values = self.words.column_sums(text_values)
        return sum(matrix.column_sums(word_values) for matrix in self.ngrams)

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return self.words.row_sums(sum(matrix.sizes for matrix in self.ngrams))


def _hash_subwords(
    words: pa.Array, ngram_sizes: Sequence[int], num_buckets: int
) -> list[SparseCounts]:
    """Hash whole words and their n-grams of each size into buckets. For n-grams, words are space-padded on both sides."""
    padded_words = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded_words)[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    hashes_and_counts = [(hash_strings(words), np.ones(len(words), np.int32))]
    hashes_and_counts += [
        hash_windows(code_points, pc.utf8_length(padded_words).to_numpy(), size)
        for size in ngram_sizes
    ]
    return [
        SparseCounts(
            counts, ((hashes >> 32) * num_buckets >> 32).astype(np.int32), num_buckets
        )
        for hashes, counts in hashes_and_counts
    ]
