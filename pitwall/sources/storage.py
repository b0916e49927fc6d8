"""Shared storage helpers: scratch space, staging tables and file system operations."""

from __future__ import annotations

import io
import json
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import choose_task_count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MIN_TASK_BYTES = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]

_scratch_folders: dict[tuple[str, str], str] = {}
_apps_with_library: set[str] = set()
_scratch_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and staging tables, which is accessible to all executors.

    It is configured by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary
    folder. Also sets the checkpoint directory if needed, so ``DataFrame.checkpoint`` can be used.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="pitwall-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder


def get_scratch_folder(spark: SparkSession) -> str:
    """Get or create the application's scratch folder, which is deleted on exit."""
    with _scratch_lock:
        parent = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _scratch_folders:
            folder = f"{parent}/pitwall-{uuid.uuid4().hex}"
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _scratch_folders[cache_key] = folder
        return _scratch_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under :func:`get_scratch_folder`."""
    return f"{get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python tasks can import it without it being installed."""
    sc = spark.sparkContext
    with _scratch_lock:
        # If the package was imported from an archive, it was already submitted with the application.
        if sc.applicationId in _apps_with_library or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        sc.addPyFile(
            write_file(
                spark,
                f"{new_scratch_path(spark, 'library')}.zip",
                zip_buffer.getvalue(),
            )
        )
        _apps_with_library.add(sc.applicationId)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def save_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write a Parquet table, overwriting existing data, and read it back."""
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_column: str,
    should_replace: Callable[[int], bool],
    **options: object,
) -> None:
    """Overwrite the partitions present in ``rows``, partitioning by the integer column ``partition_column``.

    Existing partitions that match ``should_replace`` but receive no new rows are emptied. All others are kept.
    ``options``, such as ``format``, are passed to the writer.
    """
    spark = rows.sparkSession
    matches = (
        re.fullmatch(rf"{partition_column}=(-?\d+)", name)
        for name in list_folder(spark, path)
    )
    partition_folders = [
        f"{path}/{match[0]}"
        for match in matches
        if match and should_replace(int(match[1]))
    ]
    old_files = {folder: list_folder(spark, folder) for folder in partition_folders}
    rows.write.save(
        path,
        mode="overwrite",
        partitionBy=partition_column,
        partitionOverwriteMode="dynamic",
        **options,
    )
    for folder in partition_folders:
        if list_folder(spark, folder) == old_files[folder]:
            rows.drop(partition_column).limit(0).write.save(
                folder, mode="overwrite", **options
            )


def stage(rows: DataFrame, label: str, **options: object) -> DataFrame:
    """Materialize ``rows`` as a staging table in scratch space, passing ``options`` to the Parquet writer.

    Unlike a cache, the table survives executor loss, has a known size for join planning and
    supports column pruning for each reader.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession, label), **options)


def save_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write a small dict, such as settings or fitted parameters, as JSON, overwriting existing data."""
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(document))).write.mode(
        "overwrite"
    ).text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    """Load a dict written by :func:`save_json`."""
    return json.loads(spark.read.text(path).first().value)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the sources of ``rows``. Sources of unknown size are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before a compute-heavy step.

    Spark sizes tasks by input bytes, not compute cost. Large inputs and streams are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    input_bytes = estimate_input_bytes(rows)
    num_tasks = choose_task_count(rows.sparkSession, input_bytes, _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and input_bytes < num_tasks * _MIN_SPLIT_BYTES
        else rows
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI on the file system that Spark resolves it to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it doesn't exist, and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def copy_directory(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a location that doesn't exist yet."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"Cannot move {source} to {target}")


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def read_first_line(spark: SparkSession, location: str) -> str | None:
    """Return the first line of a text file or of a folder's first data file, or ``None`` if there is none."""
    file_system, path = _resolve_hadoop_path(spark, location)
    statuses = file_system.listStatus(path) if file_system.exists(path) else ()
    files = (status.getPath() for status in statuses if status.getLen() > 0)
    file = next(
        (file for file in files if not file.getName().startswith(("_", "."))), None
    )
    if file is None:
        return None
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(file_system.open(file), "UTF-8")
    )
    try:
        return reader.readLine()
    finally:
        reader.close()


def write_file(spark: SparkSession, location: str, content: bytes) -> str:
    """Write a small file without running a Spark job, and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    stream.write(content)
    stream.close()
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
