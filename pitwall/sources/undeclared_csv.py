"""Schema inference for CSV files. Column types are inferred from all values in all files, without sampling."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.numeric import finite_or_null
from pitwall.functions.text import number, parse_bigint
from pitwall.sources.csv_files import MISSING_MARKER, read_csv_as_text
from pitwall.sources.reports import create_small_dataframe

DEFAULT_NULL_VALUES = ("", MISSING_MARKER, "NaN", "n/a")
MIN_NUMERIC_SHARE = 0.5


class _FieldType(IntEnum):
    """Inferred field types, ordered from narrowest to widest. A column's type is the maximum over its fields."""

    MISSING = 0
    WHOLE = 1
    DECIMAL = 2
    TEXT = 3


_SPARK_TYPES = {
    _FieldType.MISSING: "double",
    _FieldType.WHOLE: "bigint",
    _FieldType.DECIMAL: "double",
    _FieldType.TEXT: "string",
}


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, null_values: Sequence[str] = DEFAULT_NULL_VALUES
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, casting each column to its narrowest type.

    Fields that exactly match one of ``null_values`` become null. A column is bigint if all remaining values are
    integers in range, double if all are finite numbers, and otherwise an unmodified string. Dates stay strings, and
    all-null columns are double. Nothing is persisted: the files are parsed once for inference and again for the rows.
    """
    raw_df = read_csv_as_text(spark, path)
    strings_df = _normalize_string_columns(raw_df, null_values)
    typed_columns = (
        F.col(name).cast(data_type)
        for name, data_type in infer_types(strings_df).items()
    )
    return strings_df.select(*typed_columns).toDF(*raw_df.columns)


def infer_types(strings_df: DataFrame) -> dict[str, str]:
    """Infer the Spark type of each string column in a single scan. Each task emits only one integer per column."""
    field_types = strings_df.agg(
        *(F.max(_infer_field_type(name)) for name in strings_df.columns)
    ).first()
    return {
        name: _SPARK_TYPES[field_type or _FieldType.MISSING]
        for name, field_type in zip(strings_df.columns, field_types)
    }


def find_non_numeric_values(
    df: DataFrame,
    null_values: Sequence[str] = DEFAULT_NULL_VALUES,
    min_numeric_share: float = MIN_NUMERIC_SHARE,
) -> DataFrame:
    """Return each value that prevents a mostly numeric string column from being inferred as numeric.

    Each row has the value's ``row_count``, the column's ``numeric_share`` excluding ``null_values`` (at least
    ``min_numeric_share``), and ``type_without``, the column's type without its non-numeric values. One scan counts
    fields by type, and a second reads only the affected columns.
    """
    strings_df = _normalize_string_columns(df, null_values)
    mixed_columns = []
    types_df = strings_df.select(
        *(_infer_field_type(field).alias(field) for field in strings_df.columns)
    )
    type_counts = (
        F.array(
            *(F.count_if(F.col(field) == field_type.value) for field_type in _FieldType)
        )
        for field in strings_df.columns
    )
    names = (name for name, data_type in df.dtypes if data_type == "string")
    for field, name, (_, n_int, n_decimal, n_text) in zip(
        strings_df.columns, names, types_df.agg(F.array(*type_counts)).first()[0]
    ):
        if (
            n_text
            and n_int + n_decimal
            and (share := (n_int + n_decimal) / (n_int + n_decimal + n_text))
            >= min_numeric_share
        ):
            mixed_columns.append(
                (
                    field,
                    name,
                    share,
                    _SPARK_TYPES[_FieldType.DECIMAL if n_decimal else _FieldType.WHOLE],
                )
            )
    schema = (
        "field string, column_name string, numeric_share double, type_without string"
    )
    cells = F.array(
        *(
            F.struct(F.lit(field), F.col(field).alias("text"))
            for field, *_ in mixed_columns
        )
    )
    return (
        strings_df.select(
            F.inline(cells.cast("array<struct<field: string, value_text: string>>"))
        )
        .filter(_infer_field_type("value_text") == _FieldType.TEXT.value)
        .groupBy("field", "value_text")
        .agg(F.count("*").alias("row_count"))
        .join(
            F.broadcast(create_small_dataframe(df.sparkSession, mixed_columns, schema)),
            "field",
        )
        .select(
            "column_name", "value_text", "row_count", "numeric_share", "type_without"
        )
    )


def _normalize_string_columns(df: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Select the string columns under positional names, replacing ``null_values`` with null."""
    renamed_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    string_columns = (
        name for name, data_type in renamed_df.dtypes if data_type == "string"
    )
    return renamed_df.select(
        *(
            F.when(~F.col(name).isin(*null_values), F.col(name)).alias(name)
            for name in string_columns
        )
    )


def _infer_field_type(column: str) -> Column:
    return (
        F.when(F.isnull(column), _FieldType.MISSING.value)
        .when(parse_bigint(column).isNotNull(), _FieldType.WHOLE.value)
        .when(finite_or_null(number(column)).isNotNull(), _FieldType.DECIMAL.value)
        .otherwise(_FieldType.TEXT.value)
    )
