"""CSV I/O for two dialects: raw source files and tables saved by jobs.

Both are RFC 4180 with a header. In source files an empty field and ``\\N`` mean null. Saved
tables must round-trip exactly, so there an empty field is null, ``""`` is an empty string and ``\\N``
is a literal string.

Quoted fields may contain line breaks, in which case record boundaries can only be found by reading from the start of
the file. Large source files are therefore scanned first, and split across tasks if every line is a complete record.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.sources.storage import (
    estimate_input_bytes,
    overwrite_partitions,
    get_max_split_bytes,
)

MISSING_MARKER = "\\N"

# Cap the file size, because a multiline CSV file is not splittable and is read by a single task.
MAX_ROWS_PER_FILE = 2_000_000

_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
}
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Spark reads "" as null unless nullValue is set to another string. Unicode noncharacters never occur in the data.
_NULL_SENTINEL = "\ufdd0null\ufdd0"

# Match an empty line or a complete record. Whitespace-only lines are excluded, as a split read would skip them.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns that are missing from ``source``."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")


def write_csv(
    rows: DataFrame,
    path: str,
    null_marker: str = "",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write a CSV dataset, overwriting existing data by default."""
    options = _WRITE_OPTIONS | {
        "nullValue": null_marker,
        "maxRecordsPerFile": rows_per_file,
    }
    rows.write.mode(mode).partitionBy(*partition_by).options(**options).csv(path)


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a CSV dataset, overwriting existing data, and read it back."""
    write_csv(rows, path)
    return read_saved_csv(rows.sparkSession, path, rows.schema)


def save_csv_by_year(
    rows: DataFrame,
    path: str,
    year: str,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Like :func:`save_csv`, but write one ``year=`` partition per value of the column named by ``year``.

    If either bound is given, partitions in that range are overwritten, even those with no new rows. Others are kept.
    """
    with_year_df = rows.withColumn("year", F.col(year))
    if first_year is None and last_year is None:
        with_year_df.write.options(
            **_WRITE_OPTIONS, partitionOverwriteMode="static"
        ).partitionBy("year").csv(path, "overwrite")
    else:
        min_year = -math.inf if first_year is None else first_year
        max_year = math.inf if last_year is None else last_year
        overwrite_partitions(
            with_year_df,
            path,
            "year",
            lambda value: min_year <= value <= max_year,
            format="csv",
            **_WRITE_OPTIONS,
        )
    return read_saved_csv(rows.sparkSession, path, rows.schema)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a saved table. Every file's header must match ``schema``."""
    reader = spark.read.options(
        **_READ_OPTIONS, nullValue=_NULL_SENTINEL, recursiveFileLookup=True
    )
    return reader.schema(schema).csv(path)


def read_source_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read source files, selecting ``columns`` (by default all columns in ``schema``) by header name.

    If multiple paths are given, they must all have the same header.
    """
    first_path = path if isinstance(path, str) else path[0]
    columns = columns or schema.names
    require_columns(schema.names, columns, "The declared schema")
    file_schema = schema_from_header(spark, first_path, schema)
    require_columns(file_schema.names, columns, first_path)
    reader = spark.read.options(
        **_get_read_options(spark, path),
        nullValue=MISSING_MARKER,
        emptyValue=MISSING_MARKER,
    )
    return reader.schema(file_schema).csv(path).select(*columns)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read files with identical headers as string columns. Spark adds an index to empty or duplicate names."""
    base_options = _get_read_options(spark, path)

    def read(**options: object) -> DataFrame:
        return spark.read.options(
            **base_options | options, nullValue=_NULL_SENTINEL, recursiveFileLookup=True
        ).csv(path)

    raw_df, df = read(header=False), read()
    if not df.columns:
        raise MissingColumnsError(f"{path} has no header")
    if list(raw_df.first()) == df.columns:
        return df
    # The generated column names would fail Spark's header validation, so compare the headers here instead.
    header = F.min_by(F.struct(*raw_df.columns), "line").alias("header")
    indexed_df = raw_df.withColumns(
        {"file": F.input_file_name(), "line": F.monotonically_increasing_id()}
    )
    if indexed_df.groupBy("file").agg(header).select("header").distinct().count() > 1:
        raise ValueError(f"The files in {path} have different headers")
    return read(enforceSchema=True)


def schema_from_header(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Build a schema from the CSV header using the declared types. Undeclared columns default to string."""
    header = (
        spark.read.options(**_READ_OPTIONS, recursiveFileLookup=True).csv(path).columns
    )
    types = {field.name: field.dataType for field in declared_schema}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )


def _get_read_options(spark: SparkSession, path: str | list[str]) -> dict[str, object]:
    """Return the reader options, disabling ``multiLine`` if a file exceeds the split size and splitting is safe."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    split_bytes = get_max_split_bytes(spark)
    has_large_file = (
        estimate_input_bytes(lines_df) > split_bytes
        and not lines_df.filter(F.col("_metadata.file_size") > split_bytes).isEmpty()
    )
    can_split = (
        has_large_file
        and lines_df.filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)).count()
        == 0
    )
    return _READ_OPTIONS | {"multiLine": not can_split}
