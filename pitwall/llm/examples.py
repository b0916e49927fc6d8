"""Bounded, stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.operators.sampling import random_fraction
from pitwall.sources.storage import stage

MAX_CLASSES = 1_000

# Rows are first downsampled to this multiple of the limit, so sampling variance doesn't leave a class under quota.
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the size of a training sample, split equally among its classes."""

    documents: int = 6_000
    characters: int = 24_000_000


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, list]:
    """Sample full texts and their labels. ``labels`` must have ``doc_id`` and ``label`` columns.

    Each class is filled up to its share of the limits, in a deterministic order that depends only on the
    document ids. Rows with a null id, label or text are dropped, and the rest are deduplicated by id.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = stage(labels.groupBy("label").count(), "classes")
    num_classes = max(class_sizes.count(), 1)
    if num_classes > MAX_CLASSES:
        raise ValueError(
            f"Expected at most {MAX_CLASSES} classes, but found {num_classes}"
        )
    max_documents, max_characters = (
        max(limit // num_classes, 1) for limit in (limits.documents, limits.characters)
    )

    sampled_labels = (
        labels.join(F.broadcast(class_sizes), "label")
        .withColumn("draw", random_fraction(["doc_id"]))
        .filter(F.col("draw") * F.col("count") < _OVERSAMPLING_FACTOR * max_documents)
        .groupBy("doc_id", "draw")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.filter(F.col("text").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )
    grouped_texts = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "draw", "doc_id", "label"
    )
    candidates = stage(grouped_texts.agg(F.max("text").alias("text")), "examples")

    selected_ids = []
    doc_counts = Counter()
    char_counts = Counter()
    for _, doc_id, label, length in sorted(
        candidates.select("draw", "doc_id", "label", F.length("text")).collect()
    ):
        if (
            doc_counts[label] < max_documents
            and char_counts[label] + length <= max_characters
        ):
            selected_ids.append(doc_id)
            doc_counts[label] += 1
            char_counts[label] += length
    if not selected_ids:
        return pa.array([], pa.string()), []
    selected_ids_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": selected_ids})
    )
    examples = (
        candidates.join(F.broadcast(selected_ids_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return examples["text"].combine_chunks(), examples["label"].to_pylist()
