"""Sparse TF-IDF cosine similarity between passages and licence templates, with lossless prefilters that prune most passages.

Terms are word unigrams and bigrams. Input texts must already be lowercased.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import stage

UNKNOWN = "unknown"

# Template terms are collected to the driver and broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_SIMILARITY_DECIMALS = 9
_TEXT_SAMPLE_SIZE = 400
_UNKNOWN_TERM_IDF = 0.5
_WORD_PATTERN = r"[0-9]+(?:\.[0-9]+)?|\p{L}+"
_NAME_MARKUP_PATTERN = r"\[\[(.*?)\]\]"


class LicenseMatcher:
    """Matches passages against the texts of each licence in ``templates``.

    Related licences often differ only by a word or version number, which barely affects cosine similarity. A template
    therefore marks its *name* in double square brackets, and a passage must contain that name to match the licence.

    A sample of ``texts`` is used to estimate which terms are too common to be selective. This affects only performance.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_similarity: float,
        texts: DataFrame,
    ) -> None:
        self._terms = stage(
            _build_template_index(texts.sparkSession, templates), "template-terms"
        )
        self._min_similarity = min_similarity
        self._floor = min_similarity - 10**-_SIMILARITY_DECIMALS
        index_rows = sorted(self._terms.collect())
        known_terms = F.array_intersect(
            _terms("text"), F.lit([row.term for row in index_rows])
        )
        sample = texts.toDF("text").select(known_terms).take(_TEXT_SAMPLE_SIZE)
        doc_frequencies = Counter(term for (terms,) in sample for term in terms)
        prefix_terms = sorted(
            _select_prefix_terms(index_rows, doc_frequencies, self._floor)
        )
        self._telling = [F.lit(term) for term in prefix_terms]
        self._openers = [
            F.lit(word)
            for word in dict.fromkeys(term.split()[0] for term in prefix_terms)
        ]
        self._by_idf: dict[float, list[Column]] = defaultdict(list)
        for term, idf, _ in index_rows:
            self._by_idf[math.ceil(idf * 10) / 10].append(F.lit(term))

    def has_telling_term(self, text: Column) -> Column:
        """Return a prefix filter that costs one lookup per word and passes every text with a match on more than one term."""

        def contains_prefix_term(words: Column) -> Column:
            def starts_prefix_term(word: Column, index: Column) -> Column:
                bigram = F.concat(word, F.lit(" "), F.get(words, index + 1))
                return word.isin(self._openers) & (
                    word.isin(self._telling) | bigram.isin(self._telling)
                )

            return F.size(F.filter(words, starts_prefix_term)) > 0

        return evaluate_once(_extract_words(text), contains_prefix_term)

    def is_within_reach(self, passage: Column) -> Column:
        """Return a tighter upper-bound filter, which also needs no shuffle and passes every matching passage.

        By the Cauchy-Schwarz inequality, cosine similarity cannot exceed the norm of the passage's unit vector
        projected onto the template vocabulary. That norm is never underestimated here: the IDF of vocabulary terms
        is rounded up to the next tenth, and each out-of-vocabulary term is counted as occurring once.
        """
        idf_buckets = self._by_idf.items()
        vocabulary = [term for _, terms in idf_buckets for term in terms]

        def lookup_idf(term: Column) -> Column:
            return F.coalesce(
                *(F.when(term.isin(terms), idf) for idf, terms in idf_buckets)
            )

        def compute_weights(sorted_terms: Column) -> Column:
            def compute_run_weights(run_ends: Column) -> Column:
                def compute_tf_idf(run_end: Column, run_index: Column) -> Column:
                    count = run_end - F.coalesce(
                        F.get(run_ends, run_index - 1), F.lit(-1)
                    )
                    return (1 + F.log(count)) * evaluate_once(
                        F.get(sorted_terms, run_end), lookup_idf
                    )

                return F.transform(run_ends, compute_tf_idf)

            run_ends = F.transform(
                sorted_terms,
                lambda term, index: F.when(
                    ~term.eqNullSafe(F.get(sorted_terms, index + 1)), index
                ),
            )
            return evaluate_once(F.array_compact(run_ends), compute_run_weights)

        def can_match(terms: Column) -> Column:
            def bound_meets_threshold(known_weights: Column) -> Column:
                known_sq_norm = F.aggregate(
                    known_weights, F.lit(0.0), lambda acc, weight: acc + weight * weight
                )
                unknown_sq_norm = (
                    F.size(F.array_distinct(terms)) - F.size(known_weights)
                ) * _UNKNOWN_TERM_IDF**2
                return (F.size(known_weights) > 0) & (
                    F.sqrt(known_sq_norm)
                    >= self._floor * F.sqrt(known_sq_norm + unknown_sq_norm)
                )

            sorted_terms = F.sort_array(
                F.filter(terms, lambda term: term.isin(vocabulary))
            )
            return evaluate_once(
                evaluate_once(sorted_terms, compute_weights), bound_meets_threshold
            )

        return evaluate_once(_terms(passage), can_match)

    def best_matches(self, passages: DataFrame) -> DataFrame:
        """Return the ``license``, ``similarity`` and number of shared ``terms`` for each ``key`` whose ``passage`` matches.

        A passage gets the most similar template whose name it contains. If it is only similar to templates whose
        name it lacks, its licence is unknown. The dot product is computed over shared terms only.
        """
        # Names and dates appear in no template. They lower the similarity, but only as much as a common term would.
        weight = F.col("tf") * F.coalesce("idf", F.lit(_UNKNOWN_TERM_IDF))
        terms = _compute_term_frequencies(passages, "key").join(
            F.broadcast(self._terms), "term", "left"
        )
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("key")))
        similarity = F.round(
            F.sum(F.col("weight") * F.col("unit_weight")), _SIMILARITY_DECIMALS
        )
        contains_name = F.count_if("in_name") == F.col("name_terms")
        matches = (
            terms.withColumn("weight", weight / norm)
            .select("key", "weight", F.inline("postings"))
            .groupBy("key", "template", "license", "name_terms")
            .agg(
                similarity.alias("similarity"),
                F.count("*").alias("terms"),
                contains_name.alias("is_named"),
            )
            .filter(F.col("similarity") >= self._min_similarity)
            .withColumn(
                "license",
                F.when(F.col("is_named"), F.col("license")).otherwise(UNKNOWN),
            )
        )
        best_match = F.max(
            F.struct("is_named", "similarity", "license", "terms")
        ).alias("best")
        return (
            matches.groupBy("key")
            .agg(best_match)
            .select("key", "best.license", "best.similarity", "best.terms")
        )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside higher-order functions, Spark re-evaluates every reference."""
    return F.transform(F.array(value), func)[0]


def _extract_words(passage: Column | str) -> Column:
    return F.regexp_extract_all(passage, F.lit(_WORD_PATTERN), 0)


def _terms(passage: Column | str) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
        return F.concat(words, F.array_compact(bigrams))

    return evaluate_once(_extract_words(passage), append_bigrams)


def _compute_term_frequencies(passages: DataFrame, *key_columns: str) -> DataFrame:
    """Return each ``term`` of a ``passage`` with its sublinear term frequency ``tf``."""
    terms = passages.select(*key_columns, F.explode(_terms("passage")).alias("term"))
    return terms.groupBy(*key_columns, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of the templates: each ``term`` with its ``idf`` and ``postings`` of L2-normalised weights."""
    entries = [
        (license_id, text) for license_id in templates for text in templates[license_id]
    ]
    if not 0 < sum(len(text) for _, text in entries) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Expected some templates, of at most {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = ((template_id, *entry) for template_id, entry in enumerate(entries))
    passages = create_small_dataframe(
        spark, rows, "template int, license string, passage string"
    )
    passages = passages.coalesce(1).withColumn("passage", F.lower("passage"))
    name_terms = F.array_distinct(
        F.flatten(
            F.transform(
                F.regexp_extract_all("passage", F.lit(_NAME_MARKUP_PATTERN)), _terms
            )
        )
    )
    term_frequencies = _compute_term_frequencies(
        passages.withColumn("name", name_terms), "template", "license", "name"
    )

    idf = F.log1p(
        len(entries) / F.count("*").over(Window.partitionBy("term"))
    ) / F.log1p(F.lit(len(entries)))
    weight = F.col("tf") * F.col("idf")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    weighted = term_frequencies.withColumn("idf", idf).withColumn(
        "unit_weight", unit_weight
    )
    name_columns = F.array_contains("name", F.col("term")).alias("in_name"), F.size(
        "name"
    ).alias("name_terms")
    postings = F.collect_list(
        F.struct("template", "license", "unit_weight", *name_columns)
    )
    return weighted.groupBy("term", "idf").agg(postings.alias("postings"))


def _select_prefix_terms(
    template_terms: Sequence[Row], doc_frequencies: Mapping[str, int], threshold: float
) -> set[str]:
    """Select enough terms per template that the rest are a single term or cannot reach a similarity of ``threshold``.

    Any such selection is lossless. As in prefix filtering, frequent terms are excluded first, then short ones.
    """
    vectors: dict[int, dict[str, float]] = defaultdict(dict)
    for term, _, postings in template_terms:
        for posting in postings:
            vectors[posting.template][term] = posting.unit_weight**2
    prefix_terms = set()
    for squared_weights in vectors.values():
        sorted_terms = sorted(
            squared_weights,
            key=lambda term: (
                -doc_frequencies.get(term, 0) / squared_weights[term],
                len(term),
            ),
        )
        num_prunable = sum(
            total < threshold**2
            for total in itertools.accumulate(map(squared_weights.get, sorted_terms))
        )
        prefix_terms.update(sorted_terms[max(num_prunable, 1) :])
    return prefix_terms
