"""Document frequency per line, stored as LSM-style leveled sorted runs of line hashes."""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bucketed import BucketSpec
from pitwall.session import get_shuffle_partitions
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import read_first_line, list_folder, stage, write_file

HASH_COLUMN = "line_hash"
MIN_DOCUMENTS = 10

_RUN_SCHEMA = f"{HASH_COLUMN} string, documents bigint"


class Run(NamedTuple):
    name: str
    level: int


class LineCountStore:
    """Persistent document counts per line hash, used to find lines that occur in at least ``min_documents``.

    A run is an immutable Parquet table, bucketed and sorted by hash. A new batch is merge-anti-joined with each
    run's frequent lines, which need no further counting, and the remainder is written as a level 0 run.
    Two runs at the same level are compacted into one at the next level by a merge join that sums their counts.
    A batch is therefore joined with only a logarithmic number of runs, and neither step shuffles or sorts them.

    ``min_documents`` and ``buckets`` are fixed by the first batch; choose the bucket count for the final data size.
    A manifest of the current runs is committed after each step, so a failed step does not affect the counts.
    Unreferenced runs are left to the storage retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        buckets: int | None = None,
    ) -> None:
        self._spark, self._folder = spark, folder
        manifests = (
            read_first_line(spark, f"{folder}/lists/{name}")
            for name in reversed(list_folder(spark, f"{folder}/lists"))
        )
        manifest = json.loads(next(filter(None, manifests), "{}"))
        if manifest.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"The runs in {folder} count only up to {manifest['min_documents']} documents"
            )
        self._min_documents = min_documents
        self._buckets = BucketSpec(
            spark,
            _RUN_SCHEMA,
            HASH_COLUMN,
            manifest.get("buckets") or buckets or get_shuffle_partitions(spark),
        )
        self._steps: int = manifest.get("steps", 0)
        self.batches: list[str] = manifest.get("batches", [])
        self.runs = [Run(*run) for run in manifest.get("runs", [])]

    def add(self, lines: DataFrame, batch_id: str) -> None:
        """Count a batch with one ``line_hash`` row per document and distinct line, unless it is already committed."""
        if batch_id not in self.batches:
            new_counts = lines.groupBy(HASH_COLUMN).agg(F.count("*").alias("documents"))
            for run in self.runs:
                new_counts = new_counts.join(
                    self._frequent_in(self._read(run)).hint("merge"),
                    HASH_COLUMN,
                    "left_anti",
                )
            self._record(
                [*self.runs, self._write(new_counts, level=0)],
                [*self.batches, batch_id],
            )
        self._compact()

    def counts(self) -> DataFrame:
        """Return the ``documents`` count per ``line_hash``: exact below ``min_documents``, otherwise a lower bound."""
        return self._merged(self.runs)

    def frequent(self) -> DataFrame:
        """Return the ``line_hash`` of every frequent line as a materialized table."""
        with self._buckets.merging():
            return stage(self._frequent_in(self.counts()), "frequent-lines")

    def _compact(self) -> None:
        """Merge runs of equal level. Levels never increase from oldest to newest, so only the last two need checking."""
        while len(self.runs) > 1 and self.runs[-2].level == self.runs[-1].level:
            compacted_run = self._write(
                self._merged(self.runs[-2:]), self.runs[-1].level + 1
            )
            self._record([*self.runs[:-2], compacted_run], self.batches)

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Sum the runs smallest first, so that with more than two runs only the smaller ones' sum is shuffled."""
        if not runs:
            return create_small_dataframe(self._spark, [], _RUN_SCHEMA)
        return reduce(_merge_counts, map(self._read, reversed(runs)))

    def _frequent_in(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self._min_documents).select(
            HASH_COLUMN
        )

    def _read(self, run: Run) -> DataFrame:
        return self._buckets.read(f"{self._folder}/runs/{run.name}")

    def _write(self, counts: DataFrame, level: int) -> Run:
        run = Run(f"level-{level}-{uuid.uuid4().hex}", level)
        self._buckets.append(counts, f"{self._folder}/runs/{run.name}")
        return run

    def _record(self, runs: list[Run], batches: list[str]) -> None:
        version = self._steps + 1
        settings = {
            "min_documents": self._min_documents,
            "buckets": self._buckets.count,
        }
        manifest_json = json.dumps(
            {**settings, "steps": version, "batches": batches, "runs": runs}
        )
        write_file(
            self._spark,
            f"{self._folder}/lists/{version:012d}.json",
            manifest_json.encode(),
        )
        self._steps, self.runs, self.batches = version, runs, batches


def _merge_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    joined = counts.join(
        more.toDF(HASH_COLUMN, "more").hint("merge"), HASH_COLUMN, "full"
    )
    return joined.select(
        HASH_COLUMN,
        (F.zeroifnull("documents") + F.zeroifnull("more")).alias("documents"),
    )
