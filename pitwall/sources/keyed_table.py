"""A merge-on-read Parquet table, partitioned by batch and bucket, that returns the latest rows for each key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.keyed import filter_by_keys
from pitwall.session import get_shuffle_partitions
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import exists, read_first_line, list_folder, write_file


@dataclass(frozen=True)
class KeyedTable:
    """A changelog table in which each numbered batch is one partition, visible once Spark has committed it.

    Batches can therefore safely fail or be retried. A read is a partition filter plus a window function. Within a
    batch, keys are hashed into ``buckets``, so key lookups scan only the matching buckets. The bucket count is fixed
    at the first write and defaults to the number of shuffle partitions. Every ``snapshot_every``-th batch is a full
    snapshot of the current rows. Earlier batches are never read again and can be expired by a retention policy.
    If ``period`` names an integer column, such as a year, each batch is also partitioned by that column.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: str
    snapshot_every: int = 32
    buckets: int | None = None
    period: str | None = None

    def latest_batch(self) -> int | None:
        """Return the highest committed batch ID, or ``None`` if the table has never been written."""
        return max(self._batches_since_snapshot(), default=None)

    def read(
        self,
        keys: DataFrame | None = None,
        before: int | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read the current rows, or the state ``before`` a batch, optionally filtered by full or partial ``keys``.

        ``since`` prunes partitions of earlier periods. The caller must ensure they contain none of the requested rows.
        """
        df = self._scan(self._batches_since_snapshot(before))
        if since is not None:
            df = df.filter(F.isnull(self.period) | (F.col(self.period) >= since))
        if keys is not None and set(keys.columns) == set(self.key):
            bucket_ids = [
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(F.col("bucket").isin(bucket_ids))
        return self._without_removals(
            self._latest(df if keys is None else filter_by_keys(df, keys))
        )

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted in the given batch."""
        return self._without_removals(
            self._scan([batch_id]).filter(F.col("written_in") == batch_id)
        )

    def upsert(
        self, batch_id: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Keys found only in ``replacing`` are deleted."""
        if batch_id < (self.latest_batch() or 0):
            raise ValueError(
                f"{self.path} is already past batch {batch_id}; was its stream's checkpoint lost?"
            )
        changes_df = rows.select(*self._fields.names, F.lit(False).alias("is_removal"))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key, F.lit(True).alias("is_removal"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("written_in", F.lit(batch_id).cast("bigint"))

        previous_batch_ids = self._batches_since_snapshot(before=batch_id)
        if not previous_batch_ids:
            write_file(
                self.spark, f"{self.path}/buckets.txt", str(self._bucket_count).encode()
            )
        elif previous_batch_ids[-1] < batch_id - batch_id % self.snapshot_every:
            changes_df = self._latest(
                changes_df.unionByName(
                    self._scan(previous_batch_ids).select(*changes_df.columns)
                )
            )
            changes_df = changes_df.filter(~F.col("is_removal"))
        partition_columns = [self.period, "bucket"] if self.period else ["bucket"]
        writer = self._dealt(changes_df, partition_columns).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            f"{self.path}/batch={batch_id}",
            mode="overwrite",
            partitionBy=partition_columns,
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _bucket_count(self) -> int:
        return int(
            read_first_line(self.spark, f"{self.path}/buckets.txt")
            or self.buckets
            or get_shuffle_partitions(self.spark)
        )

    def _dealt(
        self, changes_df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Bucket and repartition for writing. Tasks sort all their output, so let AQE split large partitions if enabled."""
        bucketed_df = changes_df.withColumn("bucket", self._bucket())
        if (
            changes_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "true"
        ):
            return bucketed_df.hint("rebalance", *partition_columns)
        return bucketed_df.repartition(self._bucket_count, *self._typed_key())

    def _typed_key(self) -> list[Column]:
        return [F.col(name).cast(self._fields[name].dataType) for name in self.key]

    def _bucket(self) -> Column:
        """Compute the bucket ID with the same hash partitioning as ``repartition``, so each task gets one bucket."""
        return F.pmod(F.hash(*self._typed_key()), F.lit(self._bucket_count))

    def _batches_since_snapshot(self, before: int | None = None) -> list[int]:
        partition_specs = (
            name.partition("=") for name in list_folder(self.spark, self.path)
        )
        all_batch_ids = sorted(
            int(value) for column, _, value in partition_specs if column == "batch"
        )
        batch_ids = [
            batch_id
            for batch_id in all_batch_ids
            if before is None or batch_id < before
        ]
        while batch_ids and not exists(
            self.spark, f"{self.path}/batch={batch_ids[-1]}/_SUCCESS"
        ):
            batch_ids.pop()
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id >= batch_ids[-1] - batch_ids[-1] % self.snapshot_every
        ]

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        storage_schema = f"{self.schema}, is_removal boolean, written_in bigint, batch bigint, bucket int"
        if not batch_ids:
            return create_small_dataframe(self.spark, [], storage_schema)
        batch_paths = (f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("written_in"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _without_removals(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~F.col("is_removal")).select(*self._fields.names)
