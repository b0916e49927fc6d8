"""Remove boilerplate lines shared by many documents, such as menus and notices, using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.line_runs import HASH_COLUMN, LineCountStore
from pitwall.llm.results import fingerprint, get_unused_column_name, with_struct_fields
from pitwall.operators.keyed import lookup_stored
from pitwall.sources.storage import new_scratch_path

NUM_BATCHES = 3

# With 96-bit hashes, the probability of any collision among 100 billion distinct lines is about 1 in 10 million.
_HASH_BYTES = 12


def line_hash(line: Column, min_length: int = 1) -> Column:
    """Hash a line after trimming ASCII whitespace and lowercasing A-Z; null if it trims to under ``min_length``."""
    stripped = F.btrim(line, F.lit(string.whitespace))
    # ``lower`` is much faster but also lowercases non-ASCII letters, so use it only for pure ASCII lines.
    normalized = F.when(
        F.length(line) == F.octet_length(line), F.lower(stripped)
    ).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(
        F.length(stripped) >= min_length,
        F.base64(F.substring(F.unhex(F.sha2(normalized, 256)), 1, _HASH_BYTES)),
    )


def drop_frequent_lines(
    documents: DataFrame,
    runs: LineCountStore,
    delivery: str | None,
    batches: int = NUM_BATCHES,
    min_length: int = 1,
) -> DataFrame:
    """Add a delivery's line counts to ``runs``, then remove all frequent lines from its texts.

    Returns every row with its cleaned ``text``, original ``n_lines`` and ``n_dropped``; existing columns with these
    names are overwritten and all others pass through. Lines are split on ``\\n`` and compared by :func:`line_hash`.
    Every occurrence of a frequent line is removed, including the first. Blank lines and lines shorter than
    ``min_length`` are kept. Null text is treated as a single empty line. A line is counted at most once per row, and
    duplicate rows count separately. Empty input gives empty output. A text needs a few times its size in memory.

    The delivery is ingested in ``batches``, each committed independently so that it survives a later failure. Reruns
    with the same delivery name and batch count are idempotent. If ``delivery`` is ``None``, counts are not updated;
    use this to clean earlier documents of lines that have since become frequent.
    """
    line_hashes = _stage_line_hashes(documents, batches, min_length)
    for batch in range(0 if delivery is None else batches):
        distinct_lines = F.explode(F.array_distinct(F.array_compact("hashes"))).alias(
            HASH_COLUMN
        )
        runs.add(
            line_hashes.filter(F.col("batch") == batch).select(distinct_lines),
            f"{delivery} {batch + 1}/{batches}",
        )
    return _remove_lines(
        documents, _find_frequent_line_positions(runs.frequent(), line_hashes)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _row_key() -> Column:
    """Build the join key for a row. Rows with the same key have the same text, so the same lines are removed."""
    return F.concat_ws(" ", fingerprint(), "doc_id")


def _stage_line_hashes(
    documents: DataFrame, batches: int, min_length: int
) -> DataFrame:
    """Materialize each ``row`` key and its line ``hashes`` as Parquet, partitioned by ``batch``."""
    spark = documents.sparkSession
    hashes = F.transform(_split_lines(), lambda line: line_hash(line, min_length))
    line_hashes = documents.select(_row_key().alias("row"), hashes.alias("hashes"))
    line_hashes = line_hashes.withColumn("batch", F.pmod(F.hash("row"), F.lit(batches)))
    path = new_scratch_path(spark, "line-hashes")
    line_hashes.write.partitionBy("batch").parquet(path)
    return spark.read.schema(line_hashes.schema).parquet(path)


def _find_frequent_line_positions(
    frequent_lines: DataFrame, line_hashes: DataFrame
) -> DataFrame:
    """Return the positions (``places``) of the frequent lines in each ``row`` that has any.

    The frequent lines table is broadcast if small. Otherwise all lines are shuffled once, with hot keys salted.
    """
    lines = line_hashes.select(
        "row", F.posexplode("hashes").alias("place", HASH_COLUMN)
    ).dropna(subset=HASH_COLUMN)
    lines = lines.withColumn("occurrence", F.xxhash64("row", "place"))
    flagged_lines = lookup_stored(
        lines,
        frequent_lines.withColumn("is_frequent", F.lit(True)),
        [HASH_COLUMN],
        spread_by="occurrence",
    )
    return (
        flagged_lines.filter("is_frequent")
        .groupBy("row")
        .agg(F.collect_set("place").alias("places"))
    )


def _remove_lines(documents: DataFrame, positions_to_drop: DataFrame) -> DataFrame:
    key_col, dropped_col, lines_col = (
        f"{get_unused_column_name(documents)}{suffix}"
        for suffix in ("key", "dropped", "lines")
    )
    joined = documents.withColumn(key_col, _row_key()).join(
        positions_to_drop.toDF(key_col, dropped_col), key_col, "left"
    )
    with_lines = joined.withColumns(
        {lines_col: _split_lines(), dropped_col: F.coalesce(dropped_col, F.array())}
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned = F.struct(
        F.array_join(
            F.transform(kept_positions, lambda position: F.get(lines_col, position)),
            "\n",
        ).alias("text"),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        F.size(dropped_col).cast("bigint").alias("n_dropped"),
    )
    return with_struct_fields(with_lines, cleaned).drop(key_col, dropped_col, lines_col)
