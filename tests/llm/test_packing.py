import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from pitwall.llm import jobs
from pitwall.llm.corpus import read_table
from pitwall.llm.packing import OpenBins, SequencePacker, assemble_sequences
from pitwall.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir


def reference_best_fit(sizes, capacity, max_open_bins):
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        elif len(open_loads) == max_open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        (closed_loads if load + size == capacity else open_loads).append(load + size)
    return closed_loads + sorted(open_loads, reverse=True)


def assert_valid_packing(pieces_df, documents_df):
    """Validate the packed pieces and return the sequence count and its theoretical lower bound."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    expected = Counter()
    for doc_id, text in documents_df.select("doc_id", "text").collect():
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            expected[
                doc_id,
                piece_index,
                start,
                len(token_ids[start:][:4096]),
                zlib.crc32(token_ids[start:][:4096]),
            ] += 1
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    sequence_lengths = defaultdict(int)
    assert Counter(row[:5] for row in rows) == expected
    for row in rows:
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.offset + row.length <= 4096
        )
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths), math.ceil(sum(sequence_lengths.values()) / 4096)


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_best_fit_matches_linear_scan(limit):
    sizes = random.Random(limit).choices(range(1, 101), k=2000)
    bins = list(
        OpenBins(100, limit).pack((size, index) for index, size in enumerate(sizes))
    )
    assert [
        sum(sizes[index] for index in contents) for contents in bins
    ] == reference_best_fit(sizes, 100, limit)
    assert sorted(index for contents in bins for index in contents) == list(range(2000))


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark):
    documents_df = read_table(spark, data_dir("sf0.01"), "documents")
    n_sequences, lower_bound = assert_valid_packing(
        jobs.packed_pieces(spark, data_dir("sf0.01")), documents_df
    )
    assert n_sequences <= lower_bound + 1


def test_edge_case_rows_and_lengths_at_capacity_boundary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *("a " * n_words for n_words in (4094, 4095, 4096, 8191)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "tokens", "piece", "offset", "part"
    )
    assert_valid_packing(jobs.packing_list(documents_df), documents_df)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(n % 50, generate_text(n, 1 + n % 30)) for n in range(300)]
    packer = SequencePacker(
        Tokenizer(spark), capacity=64, open_bins=3, lookahead=10, id_bytes=2, parts=3
    )
    sequences = packer.pack(create_documents_df(spark, rows)).collect()
    repacked_df = packer.pack(create_documents_df(spark, rows[::-1]).repartition(5))
    assert repacked_df.collect() == sequences and {row.part for row in sequences} == {
        0,
        1,
        2,
    }
    assert (
        sorted(assemble_sequences(packer.placements(repacked_df)).collect())
        == sequences
    )
    with pytest.raises(ValueError, match="2 bytes"):
        SequencePacker(packer.tokenizer, end_id=70_000, id_bytes=2)
