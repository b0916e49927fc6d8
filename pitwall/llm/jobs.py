"""Jobs that run each operator with its default settings on a full table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import assign_fold, read_table
from pitwall.llm.digest_index import DigestIndex
from pitwall.llm.divergence import DivergenceAudit
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.language_id import LanguageTrainer
from pitwall.llm.license_templates import TEMPLATES, load_templates
from pitwall.llm.licenses import scan_licenses
from pitwall.llm.line_dedup import drop_frequent_lines
from pitwall.llm.line_runs import LineCountStore
from pitwall.llm.near_duplicates import find_near_duplicates
from pitwall.llm.packing import SequencePacker
from pitwall.llm.quality import QualityRules
from pitwall.llm.shards import RecordLayout, ShardedDataset
from pitwall.llm.tokenizer import Tokenizer
from pitwall.llm.toxicity import THRESHOLD, ToxicityLearner, ToxicityModel
from pitwall.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from pitwall.llm.vector_codes import ProductQuantiser
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import resolve_output_folder, stage

__all__ = [
    "cleaned_line_digests",
    "document_languages",
    "embedding_codes",
    "exact_duplicate_groups",
    "file_licenses",
    "near_duplicate_groups",
    "packed_pieces",
    "quality_verdicts",
    "source_divergences",
    "token_digests",
    "toxicity_scores",
    "training_shards",
    "url_verdicts",
]

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = (
        LanguageTrainer()
        .fit(documents.filter(~held_out))
        .predict(documents.select("doc_id", "text"))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% similarity of five-word shingles, and flag the one to keep per group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "fingerprint"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text for comparing tokenizers."""
    round_trip = Tokenizer(spark, tokenizer_path).round_trip("text").alias("trip")
    encoded = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much of its source's boilerplate it contains, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return QualityRules().judge(documents).drop("text", "source", "clean_text")


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace.

    The corpus is added to the index in ``index_dir`` (a new index by default) in two batches: half of the rows
    first, then the other half, deduplicated against the first.
    """
    index = DigestIndex(spark, resolve_output_folder(spark, index_dir))
    return index.add(
        read_table(spark, data_dir, "documents"), delivery=data_dir, parts=2
    ).drop("fingerprint")


def file_licenses(
    spark: SparkSession, files_path: str, texts_dir: str | None = None
) -> DataFrame:
    """Detect the licence of each file in a Parquet table with ``doc_id``, ``repository``, ``path`` and ``text``.

    ``texts_dir`` holds additional licence templates, as files named ``<identifier>.txt``.
    """
    return scan_licenses(
        spark.read.parquet(files_path),
        load_templates(spark, texts_dir) if texts_dir else TEMPLATES,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    return packing_list(read_table(spark, data_dir, "documents"), tokenizer_path).drop(
        "tokens"
    )


def packing_list(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents and return each piece with the 32-bit ``tokens`` stored at its position and their checksum."""
    packer = SequencePacker(Tokenizer(documents.sparkSession, tokenizer_path))
    return packer.placements(packer.pack(documents)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "tokens",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Pack all documents in ``parts`` partitions and write them as shuffled shards. The manifest records ``parts``.

    Returns one row per slot with its shard and byte offset, its documents, and a checksum of the record as read back.
    """
    layout = RecordLayout()
    documents = read_table(spark, data_dir, "documents")
    packer = SequencePacker(
        Tokenizer(spark, tokenizer_path),
        layout.record_ids,
        id_bytes=layout.id_bytes,
        parts=parts,
    )
    packer = packer.sized_for(documents)
    shards_dir = f"{resolve_output_folder(spark, output_dir)}/shards"
    shards = ShardedDataset.write(
        packer.pack(documents), shards_dir, layout, packer.settings()
    )
    checksums = shards.read(spark).select(
        "slot", F.crc32("record").alias("record_crc32")
    )
    return checksums.join(shards.index(spark), "slot").select(
        "slot",
        F.floor(F.col("slot") / layout.records_per_shard).alias("shard"),
        (F.col("slot") % layout.records_per_shard * layout.stride).alias("byte_offset"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        "record_crc32",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the documents are ``held_out`` of training for evaluation."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    score = F.col("toxicity")
    return scored.select(
        "doc_id", _is_in_fold(0, of=5), score, (score >= THRESHOLD).cast("int")
    ).toDF("doc_id", "held_out", "score", "predicted")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, of=5))
    return ToxicityLearner().fit(read_table(spark, data_dir, "documents"), labels)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. ``rules_path`` is a Parquet table of rules."""
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        rules = create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source in a language, rank the other sources by term divergence and list its 200 most distinctive terms."""
    return DivergenceAudit().report(read_table(spark, data_dir, "documents"))


def cleaned_line_digests(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Drop lines shared by ten or more documents, and return each document's line counts and a digest of what remains.

    The corpus's line counts are added to the store in ``index_dir`` (a new store by default).
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_frequent_lines(
        documents,
        LineCountStore(spark, resolve_output_folder(spark, index_dir)),
        delivery=data_dir,
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantise each finite embedding to a four-byte code, with its squared error and the total error for its label.

    The codebooks are saved in ``output_dir``. Null labels form one group, and a total that overflows a bigint is null.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = ProductQuantiser().fit(embeddings)
    codebooks.save(spark, f"{resolve_output_folder(spark, output_dir)}/codebooks")
    codes = stage(
        codebooks.encode(embeddings).dropna(subset="code").drop("embedding"),
        "vector-codes",
    )
    label_groups = SkewSafeGroups(
        codes.withColumn("label", F.struct("label")), ["label"], spread_by="vec_id"
    )
    return label_groups.with_totals(label_error=F.try_sum("error")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return assign_fold("doc_id", of).eqNullSafe(fold)
