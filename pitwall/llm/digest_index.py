"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bucketed import BucketSpec
from pitwall.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.results import fingerprint, select_kept_documents
from pitwall.session import get_shuffle_partitions
from pitwall.sources.storage import exists, load_json, save_json, stage

DIGEST_COLUMN = "text_sha256"

_INDEX_SCHEMA = f"{DIGEST_COLUMN} string, keep_id bigint, length int, delivery string"


def text_digest(text: Column | str = "text") -> Column:
    """Return the hex SHA-256 of the text with ASCII whitespace removed. Null is treated as an empty string."""
    return F.sha2(F.regexp_replace(text_or_empty(text), WHITESPACE_PATTERN, ""), 256)


class DigestIndex:
    """A persistent index of every distinct text seen, storing its digest, canonical row and delivery (ingestion batch).

    The index is a Parquet table in ``folder``, bucketed and sorted by digest. Incoming rows are deduplicated by
    digest, shuffled and sort-merge anti-joined against it, and the unmatched rows are appended. The index itself
    is therefore never shuffled or rewritten. ``buckets`` is fixed at creation and defaults to the session's shuffle
    partition count; choose it for the eventual size of the index. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        if not exists(spark, f"{folder}/layout/_SUCCESS"):
            save_json(
                spark,
                {"buckets": buckets or get_shuffle_partitions(spark)},
                f"{folder}/layout",
            )
        self.buckets = BucketSpec(
            spark,
            _INDEX_SCHEMA,
            DIGEST_COLUMN,
            load_json(spark, f"{folder}/layout")["buckets"],
        )
        self._folder = f"{folder}/digests"

    def entries(self) -> DataFrame:
        """Return each ``text_sha256`` currently in the index, with the ``keep_id`` and ``delivery`` of its canonical row."""
        best_row = F.min_by(
            F.struct("keep_id", "delivery"), _dedup_sort_key("length", "keep_id")
        )
        return (
            self.buckets.read(self._folder)
            .groupBy(DIGEST_COLUMN)
            .agg(best_row.alias("best"))
            .select(DIGEST_COLUMN, "best.*")
        )

    def unseen(self, digests: DataFrame, delivery: str) -> DataFrame:
        """Return the index entries to append for a subset of a delivery's rows (text_sha256, doc_id, length).

        Selects the top-ranked row per digest, unless the digest is already indexed under another delivery,
        or under this one with an equal or better row.
        """
        best_row = F.min_by(
            F.struct("doc_id", "length"), _dedup_sort_key("length", "doc_id")
        )
        candidates = digests.groupBy(DIGEST_COLUMN).agg(best_row.alias("best"))
        existing = self.buckets.read(self._folder).toDF(
            "known", "keep_id", "length", "delivery"
        )
        is_equal_or_better = _dedup_sort_key("length", "keep_id") <= _dedup_sort_key(
            "best.length", "best.doc_id"
        )
        join_condition = (F.col(DIGEST_COLUMN) == F.col("known")) & (
            (F.col("delivery") != delivery) | is_equal_or_better
        )
        return candidates.join(
            existing.hint("merge"), join_condition, "left_anti"
        ).select(DIGEST_COLUMN, "best.*", F.lit(delivery))

    def add(self, documents: DataFrame, delivery: str, parts: int = 1) -> DataFrame:
        """Index a delivery's new texts, and return one deduplication result per input row.

        The result columns are ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the delivery with
        that text), ``kept``, ``text_sha256`` and the raw text's ``fingerprint``. Texts are duplicates if they
        differ only in ASCII whitespace, so null, empty and blank texts all match. A text indexed by an earlier
        delivery keeps its canonical row. For each new text exactly one row is kept, even among identical rows:
        the one with the most code points, then the smallest id, nulls last. Empty input returns no rows, and
        extra columns are ignored. Processing a text takes a few times its size in memory.

        Rows are hash-partitioned into ``parts`` chunks, appended in sequence. Each chunk sees the entries of the
        earlier ones, and stays committed if a later one fails. The results don't depend on ``parts``. The operation
        is idempotent: adding a delivery again under the same name returns the same results and appends only the
        missing entries, so a failed run can be retried.
        """
        digests = documents.select(
            F.col("doc_id").cast("bigint"),
            fingerprint(),
            text_digest().alias(DIGEST_COLUMN),
            F.length(text_or_empty()).alias("length"),
            F.monotonically_increasing_id().alias("row"),
        )
        digests = stage(digests, "digests")
        groups = SkewSafeGroups(digests, [DIGEST_COLUMN], "row")
        part_id = F.pmod(F.hash("doc_id", "fingerprint"), F.lit(parts))
        # The index cannot distinguish identical rows, so break ties here by row id.
        first_row = F.min_by(
            "row", F.struct(_dedup_sort_key("length", "doc_id"), "row")
        )
        with self.buckets.merging():
            for part in range(parts):
                self.buckets.append(
                    self.unseen(digests.filter(part_id == part), delivery), self._folder
                )
            group_stats = groups.totals(first_row=first_row, group_size=F.count("*"))
            canonical_rows = stage(
                group_stats.join(self.entries(), DIGEST_COLUMN), "owners"
            )
        is_canonical = (F.col("delivery") == delivery) & F.col("keep_id").eqNullSafe(
            F.col("doc_id")
        )
        is_kept = (is_canonical & (F.col("row") == F.col("first_row"))).alias("kept")
        return groups.attach(canonical_rows).select(
            "doc_id", "keep_id", "group_size", is_kept, DIGEST_COLUMN, "fingerprint"
        )

    def deduplicate(
        self, documents: DataFrame, delivery: str, parts: int = 1
    ) -> DataFrame:
        """Index a delivery with :meth:`add`, and return its retained documents unchanged."""
        return select_kept_documents(documents, self.add(documents, delivery, parts))


def _dedup_sort_key(length_col: str, id_col: str) -> Column:
    """Build a sort key that ranks the duplicate to keep first: longest text, then smallest id, nulls last."""
    return F.struct(
        F.negate(length_col).alias("shortness"),
        F.isnull(id_col).alias("lacks_id"),
        F.col(id_col).alias("id"),
    )
