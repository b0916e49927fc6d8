"""Token sequences stored in training order, in binary shards of fixed-size records.

Slot ``s`` is record ``s % records_per_shard`` of shard ``s // records_per_shard``. A trainer can therefore
read the files sequentially and resume after an interruption by seeking to the slot it had reached.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.batches import to_bytes_array, build_binary_array
from pitwall.llm.permutation import permute
from pitwall.llm.results import get_unused_column_name
from pitwall.operators.sampling import SEED
from pitwall.session import changed_settings
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import (
    exists,
    load_json,
    qualify_path,
    save_json,
    ship_library,
    stage,
)

# Limits the collect to the driver, which returns one row per packer part.
MAX_PARTS = 2_000_000

# Staged tokens share disk space with the shuffle files and the shards, so stronger compression pays off.
_COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 7,
    "parquet.page.size": 8 << 20,
}

# Once the sequences are staged, the upstream shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_MAX_TASKS = 200_000
_RECORDS_PER_READ = 256


@dataclass(frozen=True)
class RecordLayout:
    """Record format: ``record_ids`` little-endian unsigned ids of ``id_bytes`` each, padded with ``pad_id``.

    ``key`` seeds the permutation that orders the records.
    """

    record_ids: int = 4096
    id_bytes: int = 2
    pad_id: int = 0
    records_per_shard: int = 4096
    key: int = SEED

    @property
    def stride(self) -> int:
        return self.record_ids * self.id_bytes


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset of ``slot_count`` records in ``folder``, which PyArrow must be able to access from every executor.

    The same documents, ``layout`` and ``packing`` settings reproduce the shards byte for byte.
    """

    folder: str
    layout: RecordLayout
    slot_count: int
    index_name: str
    packing: Mapping[str, object] | None = None

    @classmethod
    def write(
        cls,
        sequences: DataFrame,
        folder: str,
        layout: RecordLayout = RecordLayout(),
        packing: Mapping[str, object] | None = None,
    ) -> ShardedDataset:
        """Assign each sequence a slot using a keyed permutation, then write the shards, an index and a manifest.

        ``sequences`` is the output of :meth:`Packer.pack`: ``tokens``, plus a zero-based ``number`` within
        each ``part``. Slots depend on the total count, so the sequences are staged, counted, and then
        shuffled once.

        Null or empty tokens produce an all-padding record, and duplicate sequences each get their own slot.
        Empty input produces no shards. Other columns are written to the index, where ``slot`` and ``n_tokens``
        overwrite columns of the same name. Null, duplicate or non-contiguous numbers raise an error, as do
        tokens that don't fit a record and a folder that is already complete. The manifest is written last,
        so an interrupted write can safely be retried.
        """
        spark = sequences.sparkSession
        if cls.are_complete(spark, folder):
            raise FileExistsError(
                f"{folder} already holds shards that a training run may depend on"
            )
        ship_library(spark)
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
            sequences, offset_col = stage(
                sequences, "sequences", **_COMPACT_PARQUET_OPTIONS
            ), get_unused_column_name(sequences)
        offsets_df, slot_count = _compute_part_offsets(sequences)
        dataset = cls(
            qualify_path(spark, folder),
            layout,
            slot_count,
            f"index-{uuid.uuid4().hex}",
            packing,
        )

        tokens = F.coalesce("tokens", F.lit(b""))
        slotted_df = sequences.join(
            F.broadcast(offsets_df.toDF("part", offset_col)), "part"
        ).withColumns(
            {
                "slot": permute(
                    F.col(offset_col) + F.col("number"), slot_count, layout.key
                ),
                "n_tokens": F.floor(F.length(tokens) / layout.id_bytes),
            }
        )
        entries_df = slotted_df.drop(offset_col).select(
            "slot", tokens, F.struct("*").dropFields("tokens")
        )
        # Slots are contiguous, so balanced range partitions can be computed without sampling.
        partition_id = F.floor(
            F.col("slot") / (layout.records_per_shard * dataset._shards_per_task)
        ).cast("int")
        partitioned_df = entries_df.toDF("slot", "tokens", "entry").repartitionById(
            dataset._tasks, partition_id
        )
        index_df = partitioned_df.sortWithinPartitions("slot").mapInArrow(
            dataset._write_range, partitioned_df.select("entry").schema
        )
        index_df.select("entry.*").write.parquet(f"{folder}/{dataset.index_name}")
        manifest = {
            name: value for name, value in asdict(dataset).items() if name != "folder"
        }
        save_json(spark, manifest, f"{folder}/manifest")
        return dataset

    @staticmethod
    def are_complete(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`write` has completed in ``folder``."""
        return exists(spark, f"{folder}/manifest/_SUCCESS")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedDataset:
        """Open the dataset that a completed :meth:`write` produced in ``folder``."""
        manifest = load_json(spark, f"{folder}/manifest")
        return cls(
            qualify_path(spark, folder),
            RecordLayout(**manifest.pop("layout")),
            **manifest,
        )

    @property
    def shard_count(self) -> int:
        return math.ceil(self.slot_count / self.layout.records_per_shard)

    def index(self, spark: SparkSession) -> DataFrame:
        """Load the index: each sequence's ``slot``, its ``n_tokens`` before padding, and its other input columns."""
        return spark.read.parquet(f"{unquote(self.folder)}/{self.index_name}")

    def records(
        self, first_slot: int = 0, stop_slot: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start slot, block of records)`` pairs in training order, as a data loader would read them."""
        layout, (filesystem, folder) = self.layout, FileSystem.from_uri(self.folder)
        slot = first_slot
        stop = self.slot_count if stop_slot is None else min(stop_slot, self.slot_count)
        while slot < stop:
            shard_id, record_offset = divmod(slot, layout.records_per_shard)
            shard_stop = min(slot - record_offset + layout.records_per_shard, stop)
            with filesystem.open_input_file(_shard_path(folder, shard_id)) as file:
                file.seek(record_offset * layout.stride)
                for start in range(slot, shard_stop, _RECORDS_PER_READ):
                    data = file.read(
                        min(_RECORDS_PER_READ, shard_stop - start) * layout.stride
                    )
                    yield start, np.frombuffer(data, f"<u{layout.id_bytes}").reshape(
                        -1, layout.record_ids
                    )
            slot = shard_stop

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read each ``slot`` and its padded ``record`` shard by shard, starting at ``first_slot``."""
        ship_library(spark)
        records_per_shard = self.layout.records_per_shard

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in itertools.chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                for slot, block in self.records(
                    max(shard_id * records_per_shard, first_slot),
                    (shard_id + 1) * records_per_shard,
                ):
                    record_offsets = np.arange(len(block) + 1)
                    records = build_binary_array(
                        block, record_offsets * self.layout.record_ids
                    )
                    yield pa.record_batch(
                        {"slot": slot + record_offsets[:-1], "record": records}
                    )

        shard_ids_df = spark.range(
            first_slot // records_per_shard, self.shard_count, numPartitions=self._tasks
        )
        # Spark estimates the output size from the small list of shard ids, so hint a merge join to prevent a broadcast.
        return shard_ids_df.mapInArrow(read_shards, "slot bigint, record binary").hint(
            "merge"
        )

    @property
    def _shards_per_task(self) -> int:
        return self.shard_count // _MAX_TASKS + 1

    @property
    def _tasks(self) -> int:
        return max(math.ceil(self.shard_count / self._shards_per_task), 1)

    def _write_range(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index_batches = []

        def iter_sequences() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                # take() copies the rows, so the index doesn't keep the batch's token buffers in memory.
                index_batches.append(
                    batch.select(["entry"]).take(np.arange(len(batch)))
                )
                yield from zip(
                    batch["slot"].to_pylist(), to_bytes_array(batch["tokens"])
                )

        for shard_id, shard_sequences in itertools.groupby(
            iter_sequences(), lambda row: row[0] // self.layout.records_per_shard
        ):
            self._write_shard(shard_id, shard_sequences)
            yield from index_batches
            index_batches.clear()

    def _write_shard(
        self, shard_id: int, sequences: Iterable[tuple[int, bytes]]
    ) -> None:
        """Write to a temporary file and rename it, so a failed or retried task leaves no partial shard."""
        layout, (filesystem, folder) = self.layout, FileSystem.from_uri(self.folder)
        padding = layout.pad_id.to_bytes(layout.id_bytes, "little") * layout.record_ids
        slots = range(self.slot_count)[shard_id * layout.records_per_shard :][
            : layout.records_per_shard
        ]
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as file:
            for expected_slot, (slot, tokens) in itertools.zip_longest(
                slots, sequences, fillvalue=(None, b"")
            ):
                if slot != expected_slot:
                    raise ValueError(
                        "Sequences are numbered twice, or have changed since they were counted"
                    )
                if len(tokens) > layout.stride or len(tokens) % layout.id_bytes:
                    raise ValueError(
                        f"{len(tokens)} bytes of tokens don't fit a record of {layout}"
                    )
                file.write(tokens + padding[len(tokens) :])
        filesystem.move(temp_path, _shard_path(folder, shard_id))


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:08}.bin"


def _compute_part_offsets(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting offset of each part and the total number of sequences."""
    part_stats_df = sequences.groupBy("part").agg(
        F.count("*"), F.count("number"), F.min("number"), F.max("number")
    )
    part_stats = part_stats_df.orderBy("part").limit(MAX_PARTS + 1).collect()
    if len(part_stats) > MAX_PARTS:
        raise ValueError(f"Expected at most {MAX_PARTS} parts; give the packer fewer")
    offsets, total = [], 0
    for part, row_count, non_null_count, min_number, max_number in part_stats:
        if part is None or (non_null_count, min_number, max_number) != (
            row_count,
            0,
            row_count - 1,
        ):
            raise ValueError(
                f"The sequences of part {part} are not numbered from 0 without gaps"
            )
        offsets.append((part, total))
        total += row_count
    return (
        create_small_dataframe(
            sequences.sparkSession, offsets, "part bigint, start bigint"
        ),
        total,
    )
