"""Check that a document larger than 20 MB is processed in full, without truncation."""

import pytest
from pyspark.sql import functions as F

from pitwall.llm import jobs
from pitwall.llm.digest_index import DigestIndex
from pitwall.llm.language_id import LanguageTrainer
from pitwall.llm.quality import QualityRules
from pitwall.llm.shingles import ShingleSimilarity
from pitwall.llm.tokenizer import Tokenizer
from pitwall.llm.toxicity import ToxicityLearner
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage
from tests.llm.support import create_documents_df, generate_text

# Syllables of a synthetic second language, also used as the toxic class.
OTHER_SYLLABLES = "sch ung keit ver ein".split()
OPENING = f"{generate_text(1, 10_000)}\n"
ENDING = f"{generate_text(2, 10_000, OTHER_SYLLABLES)}\n"
OPENINGS, ENDINGS = 40, 200


@pytest.fixture(scope="module")
def huge(spark):
    text = OPENING * OPENINGS + ENDING * ENDINGS
    assert len(text) > 20_000_000
    return stage(
        create_documents_df(spark, [(1, text, "site")], "source string"), "huge"
    )


def test_classifiers_use_full_text(spark, huge):
    rows = [
        (
            n,
            generate_text(n, 30, OTHER_SYLLABLES) if n % 2 else generate_text(n, 30),
            "ab"[n % 2],
        )
        for n in range(40)
    ]
    training_df = create_documents_df(spark, rows, "lang string")
    assert LanguageTrainer().fit(training_df).predict(huge).select(
        "lang_pred"
    ).first() == ("b",)
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(40)], "doc_id bigint, toxic int"
    )
    assert ToxicityLearner().fit(training_df, labels_df).drop_toxic(huge).count() == 0


def test_counts_and_digests_use_full_text(spark, huge, tmp_path):
    assert QualityRules().judge(huge).select("n_words", "n_dup_lines").first() == (
        2_400_000,
        238,
    )
    words = (OPENING * 2 + ENDING * 2).split()
    shingles = set(zip(*(words[start:] for start in range(5))))
    assert huge.select(ShingleSimilarity().summary("text")["n_shingles"]).first() == (
        len(shingles),
    )
    suffix_variants_df = huge.union(
        huge.withColumn("text", F.concat("text", F.lit(".")))
    )
    assert (
        DigestIndex(spark, str(tmp_path))
        .add(suffix_variants_df, "first")
        .filter("kept")
        .count()
        == 2
    )


def test_packing_preserves_token_count(spark, huge):
    token_counts_df = create_documents_df(spark, enumerate([OPENING, ENDING])).select(
        "doc_id", F.size(Tokenizer(spark).encode("text"))
    )
    (_, opening_length), (_, ending_length) = sorted(token_counts_df.collect())
    assert jobs.packing_list(huge).agg(F.sum("length")).first() == (
        OPENINGS * opening_length + ENDINGS * ending_length + 1,
    )
