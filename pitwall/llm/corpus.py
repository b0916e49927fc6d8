"""Corpus table reader and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.archive import table_path

# Word delimiters: the space and the control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory.

    The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id, url)
    and ``embeddings`` (vec_id, embedding, label).
    """
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign each row a holdout fold: the CRC-32 of its key as a string, modulo ``num_folds``."""
    return F.crc32(F.col(key).cast("string")) % num_folds
