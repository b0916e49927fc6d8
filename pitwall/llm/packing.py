"""Pack tokenized documents into training sequences with bounded-space best fit (Csirik and Johnson, 2001)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.llm.batches import (
    to_bytes_array,
    build_binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    slices,
)
from pitwall.llm.corpus import text_or_empty
from pitwall.llm.tokenizer import ENCODING_SLICE_BYTES, Tokenizer
from pitwall.sources.storage import repartition_small_input

Item = TypeVar("Item")

SEQUENCE_SCHEMA = """
    part int, number bigint, tokens binary,
    pieces array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, offset: bigint>>"""

# Each partition ends with a partially filled sequence, so it needs enough documents to make that waste negligible.
# As input grows, partitions are added up to the target count, then grow to their maximum size, then are added again.
_MIN_PART_DOCUMENTS = 8192
_TARGET_PART_COUNT = 4096
_MAX_PART_DOCUMENTS = 131_072

_SEQUENCE_NUMBER_BITS = 32
_SEQUENCES_PER_BATCH = 128


class OpenBins(Generic[Item]):
    """Best-fit bin packer with at most ``max_open_bins`` open bins, indexed by free space.

    A bitmask records which amounts of free space have an open bin. The best fit for an item is the lowest
    set bit at or above the item's size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._shelves: list[list[list[Item]]] = [[] for _ in range(capacity)]
        self._stocked, self._count = 0, 0

    def pack(self, items: Iterable[tuple[int, Item]]) -> Iterator[list[Item]]:
        """Pack ``(size, item)`` pairs in input order, yielding each bin when it closes."""
        for size, item in items:
            if self._stocked >> size:
                free_space, contents = self._take(size)
            else:
                if self._count >= self._limit:
                    yield self._take(0)[1]
                free_space, contents = self._capacity, []
            contents.append(item)
            if free_space == size:
                yield contents
            else:
                self._shelve(free_space - size, contents)
        while self._count:
            yield self._take(0)[1]

    def _take(self, min_free_space: int) -> tuple[int, list[Item]]:
        fit_mask = self._stocked >> min_free_space
        free_space = min_free_space + (fit_mask & -fit_mask).bit_length() - 1
        contents = self._shelves[free_space].pop()
        if not self._shelves[free_space]:
            self._stocked ^= 1 << free_space
        self._count -= 1
        return free_space, contents

    def _shelve(self, free_space: int, contents: list[Item]) -> None:
        self._shelves[free_space].append(contents)
        self._stocked |= 1 << free_space
        self._count += 1


class _Piece(NamedTuple):
    part: int
    doc_id: int | None
    start: int
    tokens: bytes


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` token ids.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are
    split, into full-size pieces plus a remainder. Documents are hashed into ``parts`` partitions, each packed with
    up to ``open_bins`` open sequences. Pieces are buffered ``lookahead`` at a time and packed longest first, leaving
    the short ones to fill gaps. Ids are stored as little-endian unsigned integers of ``id_bytes`` bytes (2 or 4).
    """

    tokenizer: Tokenizer
    capacity: int = 4096
    end_id: int = 1
    open_bins: int = 512
    lookahead: int = 2048
    id_bytes: int = 4
    parts: int | None = None

    def __post_init__(self) -> None:
        if (
            min(
                self.capacity,
                self.open_bins,
                self.lookahead,
                1 if self.parts is None else self.parts,
            )
            < 1
        ):
            raise ValueError(
                "capacity, open_bins, lookahead and parts must be at least 1"
            )
        if self.id_bytes not in (2, 4) or self.id_bytes < self._least_id_bytes:
            raise ValueError(f"The ids cannot be stored in {self.id_bytes} bytes")

    def sized_for(self, documents: DataFrame) -> SequencePacker:
        """Return a packer with ``parts`` set, deriving it from the row count alone if it is not configured."""
        if self.parts is not None:
            return self
        row_count = documents.count()
        target_parts = min(
            math.ceil(row_count / _MIN_PART_DOCUMENTS), _TARGET_PART_COUNT
        )
        return replace(
            self, parts=max(target_parts, math.ceil(row_count / _MAX_PART_DOCUMENTS), 1)
        )

    def settings(self) -> dict[str, object]:
        """Return all settings that affect the output, to be stored alongside the sequences."""
        return vars(self) | {"tokenizer": self.tokenizer.sha256}

    def pack(self, documents: DataFrame) -> DataFrame:
        """Return one row per sequence: ``part``, zero-based ``number`` within the part, ``tokens`` and ``pieces``.

        Texts are tokenized map-side, and the pieces are shuffled once. A document's partition and sort order
        come from a hash of its id and text, so the output is deterministic regardless of file layout, input
        partitioning or task retries.

        Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and null ids.
        Other columns are ignored, and empty input gives empty output. Tokenizing a text needs about ten times
        its size in memory; packing holds only the open sequences and the lookahead buffer.
        """
        num_parts = self.sized_for(documents).parts
        texts = repartition_small_input(
            documents.select(
                F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
            )
        )
        pieces = texts.withColumn("turn", F.xxhash64("doc_id", "text")).mapInArrow(
            self._cut, "turn bigint, doc_id bigint, start bigint, tokens binary"
        )
        partitioned = pieces.withColumn(
            "part", F.pmod("turn", F.lit(num_parts)).cast("int")
        ).repartitionById(num_parts, "part")
        schema = StructType.fromDDL(SEQUENCE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sequences = self._sequences(batches)
            while rows := list(itertools.islice(sequences, _SEQUENCES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return partitioned.sortWithinPartitions(
            "part", "turn", "doc_id", "start", "tokens"
        ).mapInArrow(pack_partition, schema)

    def placements(self, sequences: DataFrame) -> DataFrame:
        """Explode packed sequences into one row per piece, with its source position, sequence position and ``tokens``."""
        sequence_id = F.shiftleft(
            F.col("part").cast("bigint"), _SEQUENCE_NUMBER_BITS
        ) + F.col("number")
        pieces = sequences.select(
            F.inline("pieces"), sequence_id.alias("sequence_id"), "tokens"
        )
        first_byte = F.col("offset") * self.id_bytes + 1
        byte_length = F.col("length") * self.id_bytes
        return pieces.withColumn(
            "tokens",
            F.substring("tokens", first_byte.cast("int"), byte_length.cast("int")),
        )

    @property
    def _least_id_bytes(self) -> int:
        """Minimum byte width of a token id. The shuffle uses this width regardless of ``id_bytes``."""
        return 2 if max(self.tokenizer.id_count - 1, self.end_id) < 256**2 else 4

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(
                pc.binary_length(batch["text"]), ENCODING_SLICE_BYTES
            ):
                encoded = self.tokenizer.vocabulary().encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                token_ids = np.insert(
                    encoded.values.to_numpy().astype(f"<u{self._least_id_bytes}"),
                    offsets[1:],
                    self.end_id,
                )
                lengths = np.diff(offsets) + 1
                piece_counts = -(-lengths // self.capacity)
                doc_indices = counts_to_segment_ids(piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts)
                    * self.capacity
                )
                tokens = build_binary_array(
                    token_ids,
                    np.append(
                        counts_to_offsets(lengths)[doc_indices] + starts, len(token_ids)
                    ),
                )
                documents = batch.select(["turn", "doc_id"])[row_slice].take(
                    doc_indices
                )
                yield documents.append_column("start", pa.array(starts)).append_column(
                    "tokens", tokens
                )
        pa.default_memory_pool().release_unused()

    def _sequences(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        def iter_pieces(batch: pa.RecordBatch) -> Iterator[_Piece]:
            return map(
                _Piece,
                *(batch[name].to_pylist() for name in _Piece._fields[:-1]),
                to_bytes_array(batch["tokens"]),
            )

        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(pc.binary_length(batch["tokens"]))
        )
        for part, part_pieces in itertools.groupby(
            itertools.chain.from_iterable(map(iter_pieces, sliced_batches)),
            lambda piece: piece.part,
        ):
            bins = OpenBins(self.capacity, self.open_bins).pack(
                self._longest_first(part_pieces)
            )
            yield from (
                self._sequence(part, number, pieces)
                for number, pieces in enumerate(bins)
            )

    def _length(self, piece: _Piece) -> int:
        return len(piece.tokens) // self._least_id_bytes

    def _longest_first(self, pieces: Iterator[_Piece]) -> Iterator[tuple[int, _Piece]]:
        while buffer := [
            (self._length(piece), piece)
            for piece in itertools.islice(pieces, self.lookahead)
        ]:
            yield from sorted(buffer, key=lambda entry: -entry[0])

    def _sequence(self, part: int, number: int, pieces: list[_Piece]) -> dict:
        offsets = itertools.accumulate(map(self._length, pieces), initial=0)
        placements = [
            (
                piece.doc_id,
                piece.start // self.capacity,
                piece.start,
                self._length(piece),
                offset,
            )
            for piece, offset in zip(pieces, offsets)
        ]
        token_ids = np.frombuffer(
            b"".join(piece.tokens for piece in pieces), f"<u{self._least_id_bytes}"
        )
        return {
            "part": part,
            "number": number,
            "tokens": token_ids.astype(f"<u{self.id_bytes}").tobytes(),
            "pieces": placements,
        }


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Rebuild sequences from :meth:`SequencePacker.placements`. Each group is one sequence, so its size is bounded."""
    piece = F.struct("doc_id", "piece", "start", "length", "offset").alias("piece")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", piece, "tokens"))
    ).alias("in_order")
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            F.shiftright("sequence_id", _SEQUENCE_NUMBER_BITS)
            .cast("int")
            .alias("part"),
            (F.col("sequence_id") % 2**_SEQUENCE_NUMBER_BITS).alias("number"),
            F.aggregate(
                "in_order.tokens", F.lit(b""), lambda acc, tokens: F.concat(acc, tokens)
            ).alias("tokens"),
            F.col("in_order.piece").alias("pieces"),
        )
    )
