"""Column profiling and data quality checks for any table. All columns are processed in the same pass."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from pitwall.functions.numeric import finite_or_null, to_indicator
from pitwall.operators.history import WHOLE_GROUP, WindowOrdering, add_history
from pitwall.operators.imputation import SKETCH_ACCURACY
from pitwall.operators.keyed import lookup_stored
from pitwall.operators.quantiles import (
    QUARTILES,
    numeric_value_counts,
    quantiles_from_counts,
)
from pitwall.session import memory_bounded_task_count
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage

# Distinct values are listed for columns with a cardinality below this threshold.
MAX_LISTED_VALUES = 20
HISTOGRAM_BINS = 20

# Outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

# Maximum number of duplicate row hashes to broadcast. Above this, all rows are shuffled.
MAX_REPEATED_HASHES = 4_000_000


def union_with_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union tables with the same schema, prepending a ``label`` column with the source table's name."""
    labeled_dfs = (
        table.select(F.lit(name).alias(label), "*") for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def columns_of_type(rows: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns whose data type string is in ``types``."""
    return [name for name, data_type in rows.dtypes if data_type in types]


def count_nulls(rows: DataFrame) -> dict[str, int]:
    """Return the number of nulls in each column."""
    return (
        rows.agg(*(F.count_if(F.isnull(name)).alias(name) for name in rows.columns))
        .first()
        .asDict()
    )


def rows_with_nulls(rows: DataFrame) -> DataFrame:
    """Return the rows that have a null in any column."""
    return rows.filter(_any_null(rows.columns))


def column_counts(rows: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Return ``data_type``, ``row_count``, ``null_count`` and the exact ``distinct_count`` for each column.

    If ``groups`` supplies grouping keys, non-key columns are counted per group, including empty groups.
    """
    return _build_column_counts(
        rows, _count_values(rows, [] if groups is None else groups.columns), groups
    )


def _count_values(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each value, including null, by column ``position``."""
    cells = rows.select(
        *by,
        F.posexplode(F.array(*map(_to_typed_struct, rows.drop(*by).schema))).alias(
            "position", "cell"
        ),
    )
    return cells.groupBy(
        *by, "position", "cell.whole", "cell.fraction", "cell.text"
    ).count()


def _build_column_counts(
    rows: DataFrame, cell_counts: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    by = [] if groups is None else groups.columns
    values_df = rows.drop(*by)
    is_null = F.isnull("whole") & F.isnull("fraction") & F.isnull("text")
    counts = cell_counts.groupBy(*by, "position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    column_metadata = F.array(
        *(
            F.struct(*map(F.lit, (index, *column)))
            for index, column in enumerate(values_df.dtypes)
        )
    )
    keys = rows.sparkSession.range(1, numPartitions=1) if groups is None else groups
    columns = keys.select(*by, F.inline(column_metadata)).toDF(
        *by, "position", "column_name", "data_type"
    )
    return columns.join(counts, [*by, "position"], "left").drop("position").fillna(0)


def profile_columns(rows: DataFrame, decimals: int = 6) -> DataFrame:
    """Extend :func:`column_counts` with ``is_constant`` and a ``value_list`` for low-cardinality columns.

    Doubles are compared after rounding and are never listed.
    """
    double_columns = columns_of_type(rows, "double")
    counts = stage(
        column_counts(
            rows.withColumns({name: F.round(name, decimals) for name in double_columns})
        ),
        "profile",
    )
    low_cardinality_df = counts.filter(
        F.col("distinct_count").between(1, MAX_LISTED_VALUES - 1)
        & (F.col("data_type") != "double")
    )
    columns_to_list = [row.column_name for row in low_cardinality_df.collect()]
    profile = counts.withColumn("is_constant", F.col("distinct_count") == 1)
    if not columns_to_list:
        return profile.withColumn("value_list", F.lit(None).cast("string"))
    value_lists = rows.agg(
        *(
            F.array_join(
                F.sort_array(F.collect_set(name)).cast("array<string>"), "|"
            ).alias(name)
            for name in columns_to_list
        )
    )
    return profile.join(
        F.broadcast(
            value_lists.unpivot([], columns_to_list, "column_name", "value_list")
        ),
        "column_name",
        "left",
    )


def approximate_column_counts(rows: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_estimate`` per column, shuffling only HLL sketches."""

    def build_column_stats(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return rows.agg(
        F.array(*map(build_column_stats, rows.columns)).alias("columns")
    ).select(F.inline("columns"))


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max, exact quartiles and outlier count."""
    quartiles = quantiles_from_counts(numeric_value_counts(rows, columns), QUARTILES)
    numeric_df = rows.select(*(F.col(name).cast("double") for name in columns))
    summary = (
        numeric_df.unpivot([], list(columns), "column_name", "value")
        .join(F.broadcast(quartiles), "column_name")
        .groupBy("column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.max("value").alias("max_value"),
            F.count_if(_is_outlier("value")).alias("outlier_count"),
        )
    )
    column_names_df = create_small_dataframe(
        rows.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(F.broadcast(summary), "column_name", "left").fillna(
        0, ["value_count", "outlier_count"]
    )


def describe(rows: DataFrame) -> DataFrame:
    """Return each column's type, counts and numeric statistics, along with table-level data quality metrics.

    Supports arbitrary column names. ``rows`` is scanned several times, so pass a materialized table.
    Column counts and statistics reuse the same value counts.
    """
    renamed_df = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    row_count, null_row_count = renamed_df.agg(
        F.count("*"), F.count_if(_any_null(renamed_df.columns))
    ).first()
    table_metrics = {
        "row_count": row_count,
        "rows_with_null": null_row_count,
        "duplicate_rows": _count_duplicate_rows(renamed_df, row_count),
    }
    cell_counts = stage(_count_values(renamed_df), "cell-counts")
    name_mapping = create_small_dataframe(
        rows.sparkSession,
        zip(renamed_df.columns, rows.columns),
        "column_name string, name string",
    )
    profile = _build_column_counts(renamed_df, cell_counts).join(
        F.broadcast(name_mapping), "column_name"
    )
    if numeric_positions := [
        index
        for index, field in enumerate(renamed_df.schema)
        if isinstance(field.dataType, NumericType)
    ]:
        counts = cell_counts.filter(F.col("position").isin(numeric_positions)).select(
            F.lit(renamed_df.columns)[F.col("position")].alias("column_name"),
            F.coalesce(
                *(
                    F.col(field_name).try_cast("double")
                    for field_name in ("whole", "fraction", "text")
                )
            ).alias("value"),
            "count",
        )
        profile = profile.join(
            F.broadcast(_summarize_value_counts(counts.filter(F.isnotnull("value")))),
            "column_name",
            "left",
        )
    statistics = ("mean_value", "std_dev", "min_value", *QUARTILES, "max_value")
    return profile.select(
        F.col("name").alias("column_name"),
        "data_type",
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in table_metrics.items()
        ),
        "null_count",
        "distinct_count",
        *(
            (F.col(name) if numeric_positions else F.lit(None))
            .cast("double")
            .alias(name)
            for name in statistics
        ),
    )


def approximate_quartiles(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's ``value_count``, approximate quartiles and exact ``outlier_count`` for those quartiles."""
    values = rows.select(*by, column).filter(F.isnotnull(column))
    sketch = F.percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)
    quartiles = values.groupBy(*by).agg(
        *(sketch[index].alias(name) for index, name in enumerate(QUARTILES))
    )
    return (
        lookup_stored(values, stage(quartiles, "quartiles"), by, spread_by=column)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(_is_outlier(column)).alias("outlier_count"),
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null value's ``row_count`` and its ``share`` of the column's non-null values."""
    counts = (
        rows.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value_text")
        .filter(F.isnotnull("value_text"))
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"))
    )
    total = WindowOrdering(("column_name",), ("value_text",)).sum(
        "row_count", WHOLE_GROUP
    )
    return (
        add_history(counts, {"total": total})
        .withColumn("share", F.col("row_count") / F.col("total"))
        .drop("total")
    )


def health(rows: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, rows with nulls, duplicates, infinite values and constant columns."""
    occurrences = F.col("_copies")
    infinite_count = sum(
        (
            to_indicator(F.abs(name) == math.inf)
            for name in columns_of_type(rows, "double", "float")
        ),
        F.lit(0),
    )
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.lit(len(rows.columns)).alias("column_count"),
            F.sum(F.when(_any_null(rows.columns), occurrences)).alias("rows_with_null"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
            F.sum(infinite_count * occurrences).alias("infinite_values"),
            sum(
                to_indicator(F.min(name) == F.max(name)) for name in rows.columns
            ).alias("constant_columns"),
        )
        .fillna(0)
    )


def histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins between each column's finite min and max, including empty bins."""
    float_columns = columns_of_type(rows.select(*columns), "double", "float")
    rows = rows.withColumns(
        {name: finite_or_null(F.col(name)) for name in float_columns}
    )
    bounds = (
        rows.agg(*(F.struct(F.min(name), F.max(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )
    edges = {
        name: [
            Fraction(low) + (Fraction(high) - Fraction(low)) * index / bins
            for index in range(bins + 1)
        ]
        for name, (low, high) in bounds.items()
        if low is not None
    }
    bins_df = create_small_dataframe(
        rows.sparkSession,
        (
            (name, i, float(bin_edges[i]), float(bin_edges[i + 1]))
            for name, bin_edges in edges.items()
            for i in range(bins)
        ),
        "measure string, bin_index int, lower_edge double, upper_edge double",
    )
    counts = (
        rows.select(
            *(
                _bin_index(rows.schema[name], edges.get(name, [])).alias(name)
                for name in columns
            )
        )
        .unpivot([], list(columns), "measure", "bin_index")
        .groupBy("measure", "bin_index")
        .agg(F.count("*").alias("row_count"))
    )
    return bins_df.join(F.broadcast(counts), ["measure", "bin_index"], "left").fillna(
        {"row_count": 0}
    )


def join_coverage(
    rows: DataFrame, tables: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Report unmatched rows and fan-out for a left join from ``rows`` to each table, without running the join.

    The join keys of all tables are counted in a single shuffle.
    """
    labeled_keys = union_with_label(
        {
            "": rows.select(*key),
            **{name: table.select(*key) for name, table in tables.items()},
        },
        "side",
    )
    key_counts = labeled_keys.groupBy(*key).agg(
        *(
            F.count_if(F.col("side") == name).alias(f"rows_{name}")
            for name in ("", *tables)
        )
    )

    def build_coverage_stats(name: str) -> Column:
        left_count = F.col("rows_")
        right_count = F.col(f"rows_{name}")
        return F.struct(
            F.lit(name).alias("lookup_table"),
            F.count_if(right_count > 0).alias("key_count"),
            F.count_if(right_count > 1).alias("repeated_keys"),
            F.count_if((right_count > 0) & (left_count == 0)).alias("unused_keys"),
            F.sum(F.when(right_count == 0, left_count)).alias("unmatched_rows"),
            F.sum(left_count * F.greatest(right_count, F.lit(1))).alias("joined_rows"),
        )

    return (
        key_counts.agg(F.array(*map(build_coverage_stats, tables)).alias("tables"))
        .select(F.inline("tables"))
        .fillna(0)
    )


def _count_duplicate_rows(rows: DataFrame, row_count: int) -> int:
    """Return total rows minus distinct rows. Hashes are counted first to limit full-row comparisons."""
    row_hash = F.xxhash64(*rows.columns)
    hashes = rows.select(row_hash.alias("_hash"))
    if num_partitions := memory_bounded_task_count(rows.sparkSession, row_count):
        hashes = hashes.repartition(num_partitions, "_hash")
    duplicate_hashes = stage(
        hashes.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash"),
        "repeated-hashes",
    )
    duplicate_hash_count = duplicate_hashes.count()
    if not duplicate_hash_count:
        return 0
    if duplicate_hash_count <= MAX_REPEATED_HASHES:
        rows = rows.join(
            F.broadcast(duplicate_hashes), row_hash == F.col("_hash"), "left_semi"
        )
    return health(rows).first().duplicate_rows


def _summarize_value_counts(counts: DataFrame) -> DataFrame:
    """Compute each column's mean, sample standard deviation, min, max and exact quartiles from value counts."""
    value, count = F.col("value"), F.col("count")
    # Center on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    offset, total = value - F.col("p50"), F.sum(count)
    sum_of_squares = F.sum(count * offset * offset) - F.sum(count * offset) * (
        F.sum(count * offset) / total
    )
    return (
        counts.join(
            F.broadcast(quantiles_from_counts(counts, QUARTILES)), "column_name"
        )
        .groupBy("column_name")
        .agg(
            (F.sum(count * value) / total).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, total - 1)).alias("std_dev"),
            F.min(value).alias("min_value"),
            *(F.min(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
        )
    )


def _to_typed_struct(field: StructField) -> Column:
    """Wrap a value in a struct's bigint, double or string field by type, to avoid casting numbers to strings."""
    value = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        target_field, value = "whole", F.unix_micros(value)
    elif isinstance(field.dataType, IntegralType):
        target_field = "whole"
    else:
        target_field = (
            "fraction" if field.dataType.typeName() in ("double", "float") else "text"
        )
    field_types = {"whole": "bigint", "fraction": "double", "text": "string"}
    return F.struct(
        *(
            (value if name == target_field else F.lit(None)).cast(data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _is_outlier(column: str) -> Column:
    margin = (
        IQR_MULTIPLIER * (F.col("p75").cast("double") - F.col("p25")) + _FENCE_TOLERANCE
    )
    return ~F.col(column).between(F.col("p25") - margin, F.col("p75") + margin)


def _bin_index(field: StructField, edges: Sequence[Fraction]) -> Column:
    """Return the bin index by counting inner edges at or below the value. Integers are compared exactly."""
    value = F.col(field.name)
    to_threshold = float if isinstance(field.dataType, FractionalType) else math.ceil
    edge_indicators = (
        (value >= to_threshold(edge)).cast("int")
        for edge in edges[1:-1]
        if edge > edges[0]
    )
    return sum(edge_indicators, F.when(value.isNotNull(), 0))
