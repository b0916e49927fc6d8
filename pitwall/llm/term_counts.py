"""Term and document frequencies per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    TokenizedTexts,
    build_binary_array,
    get_bytes_and_offsets,
    counts_to_segment_ids,
    slices,
)
from pitwall.llm.corpus import text_or_empty
from pitwall.sources.storage import ship_library

GROUP_KEY = ("lang", "source")

_SLICE_BYTES = 4 << 20

# Translation table for UTF-8 bytes: lowercases ASCII letters and maps all other ASCII to a space, which separates terms.
_CASE_FOLD_TABLE = np.array(
    [
        code if code > 127 else code | 32 if chr(code).isalpha() else 32
        for code in range(256)
    ],
    np.uint8,
)


def get_distinct_groups(documents: DataFrame) -> DataFrame:
    """Return the distinct ``lang`` and ``source`` pairs, with nulls replaced by empty strings."""
    return documents.select(
        *(text_or_empty(name).alias(name) for name in GROUP_KEY)
    ).distinct()


def count_terms(documents: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Counts are
    pre-aggregated within each task, so a frequent term shuffles one row per source and task.
    """
    ship_library(documents.sparkSession)
    texts_df = documents.select(
        *(text_or_empty(name).alias(name) for name in (*GROUP_KEY, "text"))
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_batches,
        "lang string, source string, term string, count long, documents long",
    )
    return partial_counts_df.groupBy(*GROUP_KEY, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["text"]), _SLICE_BYTES):
            data, offsets = get_bytes_and_offsets(batch["text"][row_slice])
            terms = TokenizedTexts.of(
                build_binary_array(_CASE_FOLD_TABLE[data], offsets).view(pa.string())
            )
            if len(terms.codes):
                yield _count(batch[row_slice], terms)


def _count(batch: pa.RecordBatch, terms: TokenizedTexts) -> pa.RecordBatch:
    encoded_keys = np.column_stack(
        [batch[name].dictionary_encode().indices for name in GROUP_KEY]
    )
    _, first_rows, row_group_ids = np.unique(
        encoded_keys, axis=0, return_index=True, return_inverse=True
    )
    row_indices = counts_to_segment_ids(terms.counts)
    vocabulary_size = len(terms.vocabulary)
    group_term_keys = row_group_ids.ravel()[row_indices] * vocabulary_size + terms.codes
    document_term_keys, term_counts = np.unique(
        group_term_keys * len(batch) + row_indices, return_counts=True
    )
    distinct_keys, starts, document_counts = np.unique(
        document_term_keys // len(batch), return_index=True, return_counts=True
    )
    group_ids, term_codes = np.divmod(distinct_keys, vocabulary_size)
    return pa.record_batch(
        {
            **{name: batch[name].take(first_rows[group_ids]) for name in GROUP_KEY},
            "term": terms.vocabulary.take(term_codes),
            "count": np.add.reduceat(term_counts, starts),
            "documents": document_counts,
        }
    )
