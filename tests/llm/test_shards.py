import math
import struct
import zlib
from dataclasses import replace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import jobs
from pitwall.llm.corpus import read_table
from pitwall.llm.permutation import permute
from pitwall.llm.shards import RecordLayout, ShardedDataset
from pitwall.llm.tokenizer import Tokenizer
from pitwall.sources.archive import table_path
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import data_dir

LAYOUT = RecordLayout(record_ids=3, pad_id=999, records_per_shard=8)


def create_sequences_df(spark, rows):
    encoded_rows = [
        (part, number, token_ids and np.array(token_ids, "<u2").tobytes() or None)
        for part, number, token_ids in rows
    ]
    return create_small_dataframe(
        spark, encoded_rows, "part int, number bigint, tokens binary"
    )


def collect_permutation(spark, size, key, indexes=None):
    return [
        slot
        for (slot,) in spark.range(indexes or size)
        .select(permute(F.col("id"), size, key))
        .collect()
    ]


def reference_permute(index, size, key):
    """Apply an 8-round Feistel network, cycle-walking until in range. Field hashes are chained as in Spark."""
    base = math.ceil(math.sqrt(size))
    left, right = divmod(index, base)
    while True:
        for round_index in range(8):
            hash_value = 42
            for field in (
                struct.pack("<q", key),
                struct.pack("<i", round_index),
                struct.pack("<q", right),
            ):
                hash_value = xxhash.xxh64_intdigest(field, hash_value)
            left, right = right, (left + hash_value - (hash_value >> 63 << 64)) % base
        if left * base + right < size:
            return left * base + right


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 65, 1025, 10_001])
def test_permutation_is_bijective_and_matches_reference(spark, size):
    slots = collect_permutation(spark, size, key=7)
    assert sorted(slots) == list(range(size))
    assert slots == [reference_permute(index, size, 7) for index in range(size)]


def test_permutation_is_well_mixed_and_depends_on_key(spark):
    key1_slots = collect_permutation(spark, 5_000, key=1)
    key2_slots = collect_permutation(spark, 5_000, key=2)
    correlations = np.corrcoef(
        [range(5_000), key1_slots, key2_slots, np.roll(key1_slots, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    large_domain_slots = collect_permutation(spark, 10**13 + 1, key=1, indexes=1_000)
    assert (
        len(set(large_domain_slots)) == 1_000
        and 0 <= min(large_domain_slots) < 10**12
        and 9 * 10**12 < max(large_domain_slots) <= 10**13
    )


def test_records_are_written_at_indexed_slots_and_reads_resume_from_any_slot(
    spark, tmp_path
):
    rows = [
        (part, n, [part, n, 65_535][: n % 4])
        for part, count in ((0, 20), (5, 1), (9, 14))
        for n in range(count)
    ]
    sequences_df = add_conflicting_columns(
        create_sequences_df(spark, rows), "slot", "start", "n_tokens"
    )
    output_dir = tmp_path / "with space"
    ShardedDataset.write(sequences_df.repartition(3), str(output_dir), LAYOUT)

    dataset = ShardedDataset.open(spark, str(output_dir))
    shard_files = sorted(output_dir.glob("*.bin"))
    assert [file.stat().st_size for file in shard_files] == [48, 48, 48, 48, 18]
    records = np.concatenate(
        [np.fromfile(file, "<u2") for file in shard_files]
    ).reshape(-1, 3)
    index = {(row.part, row.number): row for row in dataset.index(spark).collect()}
    assert sorted(row.slot for row in index.values()) == list(range(35))
    for part, number, token_ids in rows:
        assert (
            records[index[part, number].slot].tolist()
            == [*token_ids, 999, 999, 999][:3]
        )
        assert (
            index[part, number].n_tokens == len(token_ids)
            and index[part, number].start == "mine"
        )
    for slot in (0, 7, 8, 34, 35, 99):
        assert [
            token_ids
            for _, block in dataset.records(slot)
            for token_ids in block.tolist()
        ] == records[slot:].tolist()
    assert sorted(dataset.read(spark, 13).collect()) == [
        (slot, records[slot].tobytes()) for slot in range(13, 35)
    ]

    same_key_dataset, other_key_dataset = (
        ShardedDataset.write(
            sequences_df, f"{tmp_path}/{key}", replace(LAYOUT, key=key)
        )
        for key in (LAYOUT.key, 1)
    )
    assert (
        dataset.read(spark).collect()
        == same_key_dataset.read(spark).collect()
        != other_key_dataset.read(spark).collect()
    )
    with pytest.raises(FileExistsError):
        ShardedDataset.write(sequences_df, str(output_dir), LAYOUT)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(0, 0, [1]), (0, 2, [1])], "without gaps"),
        ([(None, 0, [1]), (0, None, [1])], "without gaps"),
        ([(0, 0, [1]), (0, 0, [1]), (0, 2, [1])], "numbered twice"),
        ([(0, 0, [1, 2, 3, 4])], "don't fit"),
    ],
)
def test_write_can_be_retried_after_validation_failure(
    spark, tmp_path, rows, complaint
):
    with pytest.raises(Exception, match=complaint):
        ShardedDataset.write(create_sequences_df(spark, rows), str(tmp_path), LAYOUT)
    assert not list(tmp_path.glob("*.bin"))
    assert (
        ShardedDataset.write(
            create_sequences_df(spark, [(0, 0, [1])]), str(tmp_path), LAYOUT
        )
        .read(spark)
        .count()
        == 1
    )


def test_document_tokens_round_trip_through_shards(spark, tmp_path):
    record_metadata = jobs.training_shards(
        spark, data_dir("sf0.001"), str(tmp_path)
    ).collect()
    shard_bytes = (tmp_path / "shards" / "shard-00000000.bin").read_bytes()
    assert all(
        zlib.crc32(shard_bytes[row.byte_offset :][:8192]) == row.record_crc32
        for row in record_metadata
    )
    records = np.frombuffer(shard_bytes, "<u2").reshape(len(record_metadata), 4096)
    tokens_by_doc_id = {}
    pieces_df = (
        ShardedDataset.open(spark, f"{tmp_path}/shards")
        .index(spark)
        .select("slot", F.inline("pieces"))
    )
    for piece in pieces_df.orderBy("piece").collect():
        tokens_by_doc_id.setdefault(piece.doc_id, []).extend(
            records[piece.slot, piece.offset :][: piece.length].tolist()
        )
    documents_df = read_table(spark, data_dir("sf0.001"), "documents")
    assert tokens_by_doc_id == dict(
        documents_df.select(
            "doc_id", F.array_append(Tokenizer(spark).encode("text"), 1)
        ).collect()
    )


def test_shard_bytes_are_independent_of_input_file_count(spark, tmp_path):
    documents_df = read_table(spark, data_dir("sf0.001"), "documents")
    shard_contents = []
    for n_files in (1, 7):
        run_dir = tmp_path / str(n_files)
        documents_df.repartition(n_files).write.parquet(
            table_path(run_dir, "documents")
        )
        jobs.training_shards(spark, str(run_dir), str(run_dir), parts=3)
        shard_contents.append(
            [path.read_bytes() for path in sorted(run_dir.glob("shards/*.bin"))]
        )
        assert ShardedDataset.open(spark, f"{run_dir}/shards").packing["parts"] == 3
    assert shard_contents[0] == shard_contents[1] != []
