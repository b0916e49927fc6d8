"""Parquet directories bucketed and sorted by a key, so that sort-merge joins don't need to shuffle or sort them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import changed_settings
from pitwall.sources.storage import make_folder


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout shared by Parquet directories: the ``schema``, bucket ``key`` and bucket ``count``."""

    spark: SparkSession
    schema: str
    key: str
    count: int

    def read(self, path: str) -> DataFrame:
        """Read the rows currently stored at ``path``."""
        with self._as_table(path) as table:
            return self.spark.table(table)

    def append(self, df: DataFrame, path: str) -> None:
        """Append ``df``, which should come from an aggregation or join on the key to produce one sorted file per bucket."""
        with self._as_table(path) as table, self.merging():
            df.write.insertInto(table)

    def merging(self) -> AbstractContextManager[None]:
        """Temporarily apply the Spark settings for actions that join against the bucketed data.

        An aggregation, its joins and the write then share a single shuffle, and single-file buckets are read
        in their stored sort order. Disabling broadcast joins also stops Spark from pushing an anti-join below
        an aggregation, which would send all rows of a hot key to one task.
        """
        settings = {
            "spark.sql.shuffle.partitions": self.count,
            "spark.sql.legacy.bucketedTableScan.outputOrdering": True,
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        return changed_settings(self.spark, settings)

    @contextmanager
    def _as_table(self, path: str) -> Iterator[str]:
        """Temporarily register ``path`` as an external table, because bucketing metadata only exists in the catalog."""
        table = f"bucketed_{uuid.uuid4().hex}"
        self.spark.sql(
            f"""CREATE TABLE {table} ({self.schema}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION {{location}}""",
            location=make_folder(self.spark, path),
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")
