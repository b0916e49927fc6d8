"""Access to the racing archive's tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import table_schema


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in the archive at ``folder``."""
    return f"{folder}/{name}.parquet"


class Archive:
    """A folder of Parquet tables, read by name with declared schemas: ``archive["results"]``.

    DataFrames passed as keyword arguments override the folder's tables, so an archive can also
    be built from catalog tables or from filtered views of another archive.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = table_schema(name)
            if self._folder is None:
                raise ValueError(
                    f"The archive has no folder and was not given table {name!r}"
                )
            # Select only the declared columns, since partition discovery can add others.
            stored_df = self.spark.read.schema(schema).parquet(
                table_path(self._folder, name)
            )
            self._tables[name] = stored_df.select(*schema.names)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Archive:
        """Return a copy of this archive with the given tables replaced."""
        return Archive(self.spark, self._folder, **{**self._tables, **tables})
