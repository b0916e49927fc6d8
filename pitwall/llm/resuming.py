"""Checkpoint directory that lets a later run on the same input reuse completed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.storage import exists, read_first_line, rename, write_file


class CheckpointDirectory:
    """Stores tables derived from the files under ``inputs``. Existing tables are never overwritten or deleted.

    Input files are compared by name, size and modification time. A directory created for other inputs is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str]) -> None:
        self._spark, self.folder = spark, folder
        input_fingerprint = _fingerprint_files(spark, inputs)
        stored_fingerprint = read_first_line(spark, f"{folder}/input.txt")
        if stored_fingerprint is None:
            write_file(spark, f"{folder}/input.txt", input_fingerprint.encode())
        elif stored_fingerprint != input_fingerprint:
            raise FileExistsError(
                f"{folder} holds the results of other input files; choose a new folder"
            )

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Load the named table, building it if missing. It is written to a temporary path and renamed once complete."""
        path = f"{self.folder}/{name}"
        if not exists(self._spark, f"{path}/_SUCCESS"):
            temp_path = f"{self.folder}/drafts/{name}-{uuid.uuid4().hex}"
            build_df().write.parquet(temp_path)
            rename(self._spark, temp_path, path)
        return self._spark.read.parquet(path)


def _fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint the files from their listing metadata, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    ).cast("decimal(38)")
    return "{} files, {} bytes, hash {}".format(
        *files_df.agg(F.count("*"), F.sum("length"), F.sum(file_hash)).first()
    )
