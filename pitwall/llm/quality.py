"""Quality rules: remove per-host boilerplate lines and filter out documents with too little content left."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.results import fingerprint, get_unused_column_name, with_struct_fields
from pitwall.llm.text_measures import compute_text_metrics
from pitwall.sources.storage import stage

# Matches any whitespace within a line other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"


@dataclass(frozen=True)
class QualityRules:
    """Detects boilerplate (menus, footers, notices) by document frequency per host. ``host`` names the host column.

    Lines are compared after lowercasing, replacing every number with 0 and normalising whitespace. A line is
    boilerplate if it appears in more than ``max_documents`` documents of its host and in more than
    ``max_share`` of them. The first threshold protects small hosts, the second common phrases on large ones.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. It is marked ``depleted`` if boilerplate removal
    leaves fewer than ``min_words`` words or less than ``min_left_percent`` of the original words.

    Null text has no words and fails. Documents with a null host are grouped as one host. Rows with the same
    id, host and text count as one document and get the same result; ids may be null. Blank lines are never
    removed. Processing a text takes about twenty times its size in memory.
    """

    host: str = "source"
    max_documents: int = 10
    max_share: float = 0.01
    min_words: int = 20
    max_repeat_percent: int = 30
    min_left_percent: int = 25

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the metrics from :func:`compute_text_metrics`, the text without boilerplate, and the quality flags.

        Besides the metrics, the new columns are ``clean_text``, ``n_removed_lines``, ``n_removed_words``,
        ``base_failed``, ``depleted``, and ``kept`` (neither failed nor depleted). Counting shuffles only line
        hashes; the text is shuffled only if the caller uses it downstream.
        """
        metrics_df = with_struct_fields(documents, compute_text_metrics("text"))
        key_col, removal_col = (
            get_unused_column_name(metrics_df) + suffix for suffix in ("key", "removal")
        )
        removals_df = self._removals(documents).toDF(key_col, removal_col)
        joined_df = metrics_df.withColumn(key_col, self._document()).join(
            removals_df, key_col, "left"
        )

        removed_line_numbers = F.coalesce(F.col(removal_col)["numbers"], F.array())
        n_words = F.col("n_words")
        n_removed = F.coalesce(F.col(removal_col)["words"], F.lit(0))
        n_remaining = n_words - n_removed
        is_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        is_depleted = (n_removed > 0) & (
            (n_remaining < self.min_words)
            | (100 * n_remaining < self.min_left_percent * n_words)
        )
        result_columns = {
            "clean_text": _remove_lines(F.col("text"), removed_line_numbers),
            "n_removed_lines": F.size(removed_line_numbers).cast("bigint"),
            "n_removed_words": n_removed,
            "base_failed": is_failed,
            "depleted": is_depleted,
            "kept": ~is_failed & ~is_depleted,
        }
        return joined_df.withColumns(result_columns).drop(key_col, removal_col)

    def clean(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass, with their original columns and boilerplate removed from ``text``."""
        passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
        passed_df = self.judge(
            documents.select("doc_id", "text", self.host, passthrough)
        ).filter("kept")
        return passed_df.select(
            F.col("others").withField("text", F.col("clean_text")).alias("row")
        ).select("row.*")

    def _document(self) -> Column:
        return F.struct("doc_id", F.xxhash64(self.host).alias("host"), fingerprint())

    def _removals(self, documents: DataFrame) -> DataFrame:
        """Return the boilerplate line ``numbers`` and their total ``words`` for each document that has any."""
        normalised = F.regexp_replace(
            F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0"),
            _IRREGULAR_WHITESPACE_PATTERN,
            " ",
        )
        line = F.trim("line")
        word_count = F.when(
            line != "",
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1,
        ).otherwise(0)
        # Use an outer explode; otherwise Spark normalises every text a second time to check that the array is non-empty.
        lines_df = stage(
            documents.select(
                self._document().alias("document"),
                F.split(normalised, "\n").alias("lines"),
            )
            .select("document", F.posexplode_outer("lines").alias("number", "line"))
            .select(
                "document",
                "document.host",
                "number",
                F.xxhash64(line).alias("line"),
                word_count.alias("words"),
            ),
            "lines",
        )
        host_sizes_df = (
            lines_df.filter("number = 0")
            .groupBy("host")
            .agg(F.count_distinct("document").alias("host_size"))
        )
        line_groups = SkewSafeGroups(
            lines_df.filter("words > 0"), ["host", "line"], "document"
        )
        line_counts_df = line_groups.totals(documents=F.count_distinct("document"))
        frequent_lines_df = stage(
            line_counts_df.filter(F.col("documents") > self.max_documents),
            "frequent-lines",
        )
        candidates_df = SkewSafeGroups(frequent_lines_df, ["host"], "line").lookup(
            host_sizes_df, "inner"
        )
        boilerplate_df = candidates_df.filter(
            F.col("documents") > self.max_share * F.col("host_size")
        )
        removal_agg = F.struct(
            F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
        )
        removed_lines_df = line_groups.attach(boilerplate_df)
        return (
            removed_lines_df.select("document", "number", "words")
            .distinct()
            .groupBy("document")
            .agg(removal_agg)
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once instead of once per line.
    return F.when(
        F.size(line_numbers) > 0,
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    ).otherwise(text)
