import itertools
import math
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitwall.llm.examples import SampleLimits, sample_training_examples
from pitwall.llm.language_id import LanguageTrainer, generate_codewords
from pitwall.llm.subwords import SubwordFeatures
from pitwall.llm.toxicity import ToxicityLearner
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic languages and toxic words for testing.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra".split(),
    "bb": "sch ung keit ver ein ö".split(),
    "cc": "eau ment ois é que lle".split(),
    "dd": "zhi xiao yong qu wei dao".split(),
    "ee": "при вет сло во ска да".split(),
}
TOXIC_WORDS = ["grobblesnark", "zintwaffler", "quarmudgel"]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in zip(range(150), itertools.cycle(SYLLABLES))
    ]
    edge_case_rows = [
        (None, "ka lo", "bb"),
        (200, None, "aa"),
        (201, "ka lo", None),
        rows[0],
    ]
    return LanguageTrainer().fit(
        create_documents_df(spark, rows + edge_case_rows, "lang string")
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        f"{generate_text(n, 30)} {TOXIC_WORDS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 30)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return ToxicityLearner().fit(
        create_documents_df(spark, enumerate(texts)),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


def reference_hash_buckets(text, learner):
    """Yield the hash bucket of every word and character n-gram, as a non-vectorized reference."""
    for token in text.split():
        word = token.lower().strip(string.punctuation)
        hashes, padded = [xxhash.xxh3_64_intdigest(word.encode())], f" {word} "
        for size in learner.ngram_sizes:
            for start in range(len(padded) - size + 1):
                value = size
                for character in padded[start : start + size]:
                    value = (value * 0x9E3779B97F4A7C15 + ord(character)) % 2**64
                for shift, factor in (
                    (30, 0xBF58476D1CE4E5B9),
                    (27, 0x94D049BB133111EB),
                    (31, 1),
                ):
                    value = (value ^ value >> shift) * factor % 2**64
                hashes.append(value)
        yield from (value * learner.buckets // 2**64 for value in hashes)


def test_language_scores_match_reference(spark, languages):
    texts = [
        "Ka, ein!",
        "eau ment ka lo",
        "(Привет) zhi",
        "q",
        generate_text(1, 6, SYLLABLES["bb"] + SYLLABLES["dd"]),
    ]
    for row in languages.predict(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        buckets, likelihoods = (
            list(reference_hash_buckets(row.text, languages.learner)),
            {},
        )
        margins = [
            sum(float(bit_weights[bucket]) for bucket in buckets)
            / math.sqrt(len(buckets))
            for bit_weights in languages.weights
        ]
        for lang, codeword, reliability in zip(
            languages.languages, languages.codewords, languages.reliability
        ):
            losses = [
                math.log(1 + math.exp(-sign * margin))
                for sign, margin in zip(codeword, margins)
            ]
            likelihoods[lang] = math.exp(
                -sum(reliability * losses) * len(codeword) / sum(reliability)
            )
        best, second = sorted(likelihoods, key=likelihoods.get, reverse=True)[:2]
        assert (row.lang_pred, row.runner_up) == (best, second)
        assert row.score == pytest.approx(
            likelihoods[best] / sum(likelihoods.values()), rel=1e-4
        )
        assert row.ambiguous == (
            (likelihoods[best] - likelihoods[second]) / sum(likelihoods.values()) < 0.5
        )


def test_language_ties_are_broken_by_name(spark):
    rows = [(1, "ka lo", "zz"), (2, "mi nu", "aa")]
    model = LanguageTrainer().fit(create_documents_df(spark, rows, "lang string"))
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert zero_weight_model.predict(
        create_documents_df(spark, [(3, "ka lo")])
    ).first()[2:] == ("aa", 0.5, "zz", True)


def test_toxicity_scores_match_reference(spark, toxicity):
    embeddings = dict(zip(toxicity.used_buckets, toxicity.embeddings))
    texts = [
        "",
        f"{generate_text(1, 200)} Grobble!",
        f"{generate_text(2, 300)} z1ntwaffler",
        generate_text(3, 20),
        TOXIC_WORDS[2],
    ]
    for row in toxicity.score(create_documents_df(spark, enumerate(texts))).collect():
        buckets, zero = list(
            reference_hash_buckets(row.text, toxicity.learner)
        ), np.zeros(toxicity.learner.dimensions)
        average = (
            1000
            * sum((embeddings.get(bucket, zero) for bucket in buckets), zero)
            / (len(buckets) + 500)
        )
        clean, toxic = np.exp(average @ toxicity.output + toxicity.bias)
        assert row.toxicity == pytest.approx(toxic / (clean + toxic), rel=1e-4)


def test_subword_features_include_padded_ngrams_and_whole_words():
    subwords = SubwordFeatures.of(
        pa.array(["Abc, (abc) é", "", "abcd"]), (2, 4), 1 << 20
    )
    assert subwords.counts().tolist() == [2 * (1 + 4 + 2) + (1 + 2), 0, 1 + 5 + 3]
    first_mask, last_mask = (
        subwords.bucket_sums(np.eye(3)[text_index]) > 0 for text_index in (0, 2)
    )
    assert (first_mask & last_mask).sum() == len([" a", "ab", "bc", " abc"])
    values = np.random.default_rng(0).normal(size=1 << 20)
    weights = np.array([1.0, 2.0, 3.0])
    assert subwords.text_sums(values) @ weights == pytest.approx(
        subwords.bucket_sums(weights) @ values
    )


def test_sampling_respects_limits_without_truncation_regardless_of_partitioning(spark):
    rows = [(n, f"{n:04} " * 10, "rare" if n < 5 else "common") for n in range(900)]
    documents_df = create_documents_df(spark, rows, "label string")
    texts, labels = sample_training_examples(
        documents_df, documents_df, SampleLimits(documents=200)
    )
    assert Counter(labels) == {"rare": 5, "common": 100} and {
        len(text) for text in texts.to_pylist()
    } == {50}
    assert (
        sample_training_examples(
            documents_df.repartition(5),
            documents_df.repartition(3),
            SampleLimits(documents=200),
        )[0]
        == texts
    )
    assert Counter(
        sample_training_examples(
            documents_df, documents_df, SampleLimits(characters=400)
        )[1]
    ) == {"rare": 4, "common": 4}


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = generate_codewords(count)
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords, 2)
        )
        >= distance
    )
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decode_corrects_three_bit_errors(languages):
    for index, codeword in enumerate(languages.codewords):
        for flipped_bits in itertools.combinations(range(len(codeword)), 3):
            margins = 3.0 * np.where(
                np.isin(range(len(codeword)), flipped_bits), -codeword, codeword
            )
            assert languages.decode(margins[None]).argmax() == index


def test_classifies_unseen_texts_and_flags_unknown_languages_as_ambiguous(
    spark, languages
):
    texts = [
        generate_text(f"new {lang}", 12, syllables)
        for lang, syllables in SYLLABLES.items()
    ]
    text_with_dominant_suffix = f"{generate_text(1, 300, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['cc'])}"
    rows = sorted(
        languages.predict(
            create_documents_df(
                spark, enumerate([*texts, text_with_dominant_suffix, "אבג"])
            )
        ).collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in rows[:-1]] == [
        (lang, False) for lang in [*SYLLABLES, "cc"]
    ]
    assert (
        rows[-1].ambiguous
        and rows[-1].lang_pred != rows[-1].runner_up
        and rows[-1].lang_pred in SYLLABLES
    )


def test_language_prediction_handles_edge_cases(spark, languages):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "lang_pred",
    )
    predictions_df = languages.predict(documents_df)
    assert predictions_df.columns == [
        *documents_df.columns,
        "runner_up",
        "ambiguous",
    ] and "Exchange" not in get_executed_plan(predictions_df)
    rows = predictions_df.collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.runner_up, row.ambiguous) == (
                "und",
                0,
                None,
                True,
            )


@pytest.mark.parametrize(
    ("lang", "expected"),
    [(None, ("und", 0.0, None, True)), ("aa", ("aa", 1.0, None, False))],
)
def test_training_with_zero_or_one_language(spark, lang, expected):
    documents_df = create_documents_df(spark, [(1, "ka lo", lang)], "lang string")
    assert (
        LanguageTrainer().fit(documents_df).predict(documents_df).first()[3:]
        == expected
    )


def test_drop_toxic_removes_unseen_misspellings_and_keeps_clean_texts(spark, toxicity):
    obfuscated_words = [
        "grobblesnarks",
        "Z1ntwaffler!",
        "quarmudgell",
        "(GROBBLESNARK)",
    ]
    texts = [f"{generate_text(word, 40)} {word}" for word in obfuscated_words] + [
        generate_text(f"clean {n}", 3 + 9 * n) for n in range(20)
    ]
    filtered_df = toxicity.drop_toxic(create_documents_df(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(obfuscated_words), len(texts))
    )


def test_toxicity_scoring_handles_edge_cases(spark, toxicity):
    text_with_toxic_suffix = f"{LONG_TEXT} {' '.join(TOXIC_WORDS * 300)}"
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT, text_with_toxic_suffix]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "toxicity"
    )
    scored_df = toxicity.score(documents_df)
    assert (
        scored_df.columns == documents_df.columns
        and "Exchange" not in get_executed_plan(scored_df)
    )
    rows = scored_df.collect()
    assert len(rows) == len(texts) and all(0 <= row.toxicity <= 1 for row in rows)
    assert [row.text for row in rows if row.toxicity >= 0.5] == [text_with_toxic_suffix]
    assert {row.toxicity for row in toxicity.drop_toxic(documents_df).collect()} == {
        "mine"
    }


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_drop_toxic_keeps_all_rows_when_a_training_class_is_missing(spark, labels):
    documents_df = create_documents_df(spark, [(1, TOXIC_WORDS[0])])
    model = ToxicityLearner().fit(
        documents_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert model.drop_toxic(documents_df).count() == 1
