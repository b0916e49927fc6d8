"""Quality metrics computed from each document's text alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pitwall.llm.batches import (
    TokenizedTexts,
    get_bytes_and_offsets,
    map_texts,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    splitmix64,
    hash_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of five counts per text, all 0 for null or empty text. Words are split on ASCII whitespace.

    * ``n_words`` and ``word_chars``: the number of words and the total code points in them.
    * ``n_symbols``: characters that are typical of markup and noise.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any repeated 8-gram, including its first occurrence.
    """
    return map_texts(text, _compute_batch_metrics, _METRICS_SCHEMA)


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words, (data, offsets) = TokenizedTexts.of(texts), get_bytes_and_offsets(texts)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    metrics = {
        "n_words": words.counts,
        "word_chars": _segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.counts
        ),
        "n_symbols": np.diff(np.flatnonzero(is_symbol).searchsorted(offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    flat_lines = lines.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(flat_lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        text_indices * len(flat_lines)
        + flat_lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(text_indices[is_duplicate & is_non_blank], minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Salt each word with its text's index so that windows only match within the same text.
    salted_codes = (
        counts_to_segment_ids(words.counts) * len(words.vocabulary) + words.codes + 1
    )
    hashes, window_counts = hash_windows(
        splitmix64(salted_codes.view(np.uint64)), words.counts, REPEAT_WINDOW
    )
    repeat_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], window_counts)[
        pd.Index(hashes).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return _segment_sums(is_repeated, words.counts)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])
