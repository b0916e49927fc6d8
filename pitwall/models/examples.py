"""Training data in the formats that the learners consume."""

from __future__ import annotations

import math
import pickle
import threading
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.models.bins import BLOCK_ROWS, FeatureBins, concat_binned
from pitwall.models.trees import TrainingBlock
from pitwall.operators.sampling import seeded_hash
from pitwall.sources.storage import ship_library, stage

FEATURES_COL = "_features"

# At each level of each tree, every task shuffles split statistics to all others and reports to the driver, so small
# tasks cost more than they save. The task count scales up to one wave; then tasks get larger; then whole waves are added.
MIN_TASK_ROWS = 10_000
_TASKS_PER_WAVE = 12
_ROWS_PER_WAVE = _TASKS_PER_WAVE * 500_000

# Binned rows are compact, so each task handles many blocks before another wave is added.
_BLOCKS_PER_WAVE = _TASKS_PER_WAVE * 20

# As in MLlib, bin boundaries come from a random sample of this size. All rows are then binned and used for training.
_BINNING_SAMPLE_ROWS = 10_000

_LAYOUT_SEED = 0


class Examples:
    """Staged feature vectors and labels, with a row ``count`` and an order-independent ``digest``.

    The digest hashes features in single precision. Their low-order digits depend on floating-point summation
    order, which varies between runs on a cluster and must not force a rerun to retrain.
    The last ``indicators`` elements of each vector are 0/1 indicator features.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], label: str, num_indicators: int = 0
    ) -> None:
        key_hash = seeded_hash(key, _LAYOUT_SEED).alias("draw")
        self._rows = stage(
            rows.select(
                FEATURES_COL, F.col(label).cast("double").alias("label"), key_hash
            ),
            "examples",
        )
        vector = F.unwrap_udt(FEATURES_COL)
        row_hash = F.xxhash64(
            vector["size"],
            vector["indices"],
            vector["values"].cast("array<float>"),
            "label",
            "draw",
        )
        self.count, hash_sum = self._rows.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(38)"))
        ).first()
        if self.count == 0:
            raise ValueError("There are no rows to train on")
        self.spark, self.digest = rows.sparkSession, f"{self.count}:{hash_sum}"
        self.indicators = num_indicators
        self._layouts: dict[int, DataFrame] = {}
        self._binned: tuple[FeatureBins, RDD[TrainingBlock]] | None = None
        self._lock = threading.Lock()

    def tasks(self, min_task_rows: int = MIN_TASK_ROWS) -> int:
        """Return the number of training tasks, given that split-statistics overhead dominates below ``min_task_rows``."""
        return min(
            math.ceil(self.count / min_task_rows),
            _TASKS_PER_WAVE * math.ceil(self.count / _ROWS_PER_WAVE),
        )

    def laid_out(self, num_partitions: int) -> DataFrame:
        """Return a checkpointed DataFrame whose partitioning and row order depend only on the row keys.

        MLlib generates random numbers by partition and row position, so a deterministic layout is needed
        for a seed to reproduce the same model across runs and sessions.
        """
        with self._lock:
            if num_partitions not in self._layouts:
                partitioned_df = self._rows.repartition(
                    num_partitions, "draw"
                ).sortWithinPartitions("draw")
                self._layouts[num_partitions] = partitioned_df.drop("draw").checkpoint()
            return self._layouts[num_partitions]

    def binned(self) -> tuple[FeatureBins, RDD[TrainingBlock]]:
        """Return the feature bins and all rows as cached blocks, whose contents and order depend only on the row keys."""
        with self._lock:
            if self._binned is None:
                ship_library(self.spark)
                unwrapped_df = self._rows.withColumn(
                    FEATURES_COL, F.unwrap_udt(FEATURES_COL)
                )
                sample = (
                    unwrapped_df.orderBy("draw")
                    .limit(_BINNING_SAMPLE_ROWS)
                    .toArrow()[FEATURES_COL]
                    .combine_chunks()
                )
                bins = FeatureBins.learn(sample, self.indicators)
                self._binned = bins, _build_blocks(unwrapped_df, self.count, bins)
            return self._binned


def _build_blocks(
    rows: DataFrame, num_rows: int, bins: FeatureBins
) -> RDD[TrainingBlock]:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [
            (
                bins.of(batch[FEATURES_COL]),
                np.array(batch["label"]),
                np.array(batch["draw"]),
            )
            for batch in batches
        ]
        if not parts:
            return
        binned, labels, key_hashes = zip(*parts)
        order = np.concatenate(key_hashes).argsort(kind="stable")
        labels = np.concatenate(labels)[order]
        block_id = TaskContext.get().partitionId()
        if not np.isfinite(labels).all():
            raise ValueError("Labels must be finite and not null")
        uint8_labels = labels.clip(0, 255).astype(np.uint8)
        block = TrainingBlock(
            block_id,
            concat_binned(binned).take(order),
            uint8_labels if (uint8_labels == labels).all() else labels,
        )
        yield pa.record_batch(
            {"number": pa.array([block_id], pa.int32()), "block": [pickle.dumps(block)]}
        )

    min_blocks = max(math.ceil(num_rows / BLOCK_ROWS), 2)
    num_partitions = min(
        min_blocks, _TASKS_PER_WAVE * math.ceil(min_blocks / _BLOCKS_PER_WAVE)
    )
    packed_df = rows.repartition(
        num_partitions * math.ceil(min_blocks / num_partitions), "draw"
    ).mapInArrow(pack_partition, "number int, block binary")
    partitioned_df = packed_df.repartitionById(
        num_partitions, F.col("number") % num_partitions
    ).sortWithinPartitions("number")
    blocks = partitioned_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    blocks.checkpoint()
    blocks.count()
    return blocks
