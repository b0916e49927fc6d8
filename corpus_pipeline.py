"""Build packed training sequences from raw documents: filter, clean, deduplicate and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, whatever the schema, and accept an empty
DataFrame. Run with ``spark-submit corpus_pipeline.py <corpus folder> <output folder>``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import build_session
from pitwall.llm.corpus import read_table
from pitwall.llm.digest_index import DigestIndex
from pitwall.llm.jobs import packing_list, toxicity_model
from pitwall.llm.near_duplicates import drop_near_duplicates
from pitwall.llm.packing import SequencePacker, assemble_sequences
from pitwall.llm.quality import QualityRules
from pitwall.llm.resuming import CheckpointDirectory
from pitwall.llm.shards import RecordLayout, ShardedDataset
from pitwall.sources.archive import table_path
from pitwall.sources.storage import resolve_output_folder, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the model trained on the corpus labels. Null and empty texts score as neutral."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines, and drop texts that are null, short, repetitive or mostly boilerplate."""
    cleaned = QualityRules().clean(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, then the smallest id. Null is treated as empty."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).deduplicate(
        docs, delivery=sf_dir, parts=2
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or no id are not clustered and are kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences and return the chunks with their tokens. Null text yields only the EOS token."""
    return packing_list(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and write the sequences to ``shards`` in training order.

    Each stage checkpoints a table in ``output_dir`` for the next stage to read, and the final table is returned.
    Rerunning an interrupted job with the same arguments resumes from the last completed checkpoint.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "labels")]
    checkpoints = CheckpointDirectory(
        spark, resolve_output_folder(spark, output_dir), input_paths
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.table(name, partial(stage, spark, docs, sf_dir))
    if not ShardedDataset.are_complete(spark, f"{checkpoints.folder}/shards"):
        ShardedDataset.write(
            assemble_sequences(docs),
            f"{checkpoints.folder}/shards",
            RecordLayout(SequencePacker.capacity, SequencePacker.id_bytes),
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
