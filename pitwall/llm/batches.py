"""Vectorised text processing within a Spark task: size-bounded batch slicing, word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.sources.storage import ship_library

# Intermediate arrays are tens of times larger than the input text, so Arrow batches are processed in slices.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slices(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges whose sizes total at most ``max_size``. An oversized row gets its own slice, unsplit."""
    offsets = counts_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(sizes):
        max_stop = (
            int(offsets.searchsorted(offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of rows at a time. Nulls are passed as empty strings."""
    ship_library(SparkSession.active())

    @F.arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(pc.binary_length(texts), max_bytes):
                yield func(texts[row_slice])

    # Mark the UDF as nondeterministic so that Spark doesn't re-evaluate it for each filter that references the column.
    return map_texts_udf.asNondeterministic()(text_or_empty(text))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word ``counts`` per text, and all words in order as ``codes`` into ``vocabulary``."""

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts by splitting on ASCII whitespace."""
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        # Leading or trailing whitespace produces empty tokens, which are dropped.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            np.diff(offsets - empty_indices.searchsorted(offsets)),
            np.delete(codes, empty_indices),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word, in order."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(strings)), np.uint64, len(strings)
    )


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert the values to an array of Python ``bytes``. Several times faster than ``to_pylist``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all values, and the value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, as delimited by ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment id of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def hash_windows(
    items: np.ndarray, counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window within a segment, and the number of windows per segment."""
    window_counts = np.maximum(counts - window_size + 1, 0)
    num_positions = max(len(items) - window_size + 1, 0)
    hashes = np.full(num_positions, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO
        hashes += items[offset : offset + num_positions]
    return (
        splitmix64(
            hashes[concat_ranges(counts_to_offsets(counts)[:-1], window_counts)]
        ),
        window_counts,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
