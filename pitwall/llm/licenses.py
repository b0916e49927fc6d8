"""Detect each file's license by TF-IDF cosine similarity to templates, falling back to the nearest ancestor license file.

Uses only built-in Spark functions and joins; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.groups import SkewSafeGroups
from pitwall.llm.license_matching import UNKNOWN, LicenseMatcher, evaluate_once
from pitwall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pitwall.sources.storage import stage

MIN_SIMILARITY = 0.6

LICENSE_FILE_PATTERN = r"(?i)^(un)?(licen[cs]e|copying)([._-].*)?$"
SOURCE_CODE_FILE_PATTERN = r"\.(?!(txt|md|rst|html)$)[a-z]+$"

# Licenses often mention other licenses, so matches past a license file's header must be near-exact.
HEADER_PARAGRAPHS = 4
NEAR_EXACT_SIMILARITY = 0.9

# Minimum terms a passage must share with a template outside license files. "MIT" alone may mean the university.
_LEAST_TERMS, _LEAST_TERMS_OF_UNKNOWN = 2, 5

_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID_PATTERN = r"\(*[A-Za-z0-9](?:[\w.-]*[A-Za-z0-9])?\+?\)*"
_SPDX_EXPRESSION_PATTERN = rf"{_SPDX_TAG}[ \t]*({_SPDX_ID_PATTERN}(?: +(?:AND|OR|WITH) +{_SPDX_ID_PATTERN}){{0,32}})"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_SENTENCE_BREAK_PATTERN = r"\. "

# A text position is encoded as paragraph index * stride + line index within the paragraph.
_PARAGRAPH_STRIDE = 2**32
_MAX_POSITION = 2**63 - 1


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the applicable license for each row of ``files`` (doc_id, repository, path, text).

    Every sentence, line and paragraph is checked for a notice, and license files are also matched in full.
    Since a notice may span paragraphs, template-like paragraphs are also concatenated: each consecutive run,
    and as a fallback all of them. A passage matches its most similar template if the cosine similarity is at
    least ``min_similarity``; see :class:`LicenseMatcher`. An SPDX tag counts as a notice of the license it names.

    The first notice determines the file's license, so a header takes precedence over the body, but "All rights
    reserved" applies only if no license is granted. Passages overlapping that notice are ranked by SPDX tag, then
    known license, then similarity. A file without a notice inherits from the nearest folder, including its own,
    that has a license file. A license file without a recognized notice is "unknown", as are files inheriting from it.

    The output has ``doc_id``, ``repository``, ``path``, ``license``, ``similarity``, ``found_in`` (the path of the
    file declaring the license) and ``basis``: "own", "inherited", or "none" with null license details. Ties are
    broken by license, then path, both descending. Null text is treated as empty, a null path as being in the
    root folder, and null repositories as a single repository. Duplicate rows each get the same result, other
    columns are ignored, and empty input gives empty output. A paragraph needs tens of times its size in memory.
    """
    matcher = LicenseMatcher(
        templates, min_similarity, files.select(F.lower(text_or_empty()))
    )
    candidates = stage(
        _with_candidates(_parse_file_paths(files), matcher), "license-candidates"
    )
    own_licenses = candidates.drop("tag", "paragraphs", "passages").join(
        _select_first_notices(_find_notices(candidates, matcher)), "row", "left"
    )
    default_license = F.when(F.col("is_license_file"), UNKNOWN)
    own_licenses = stage(
        own_licenses.withColumn("license", F.coalesce("license", default_license)),
        "own-licenses",
    )

    by_folder = SkewSafeGroups(own_licenses, ["tree", "folder"], "row")
    is_known = (F.col("license") != UNKNOWN).alias("is_known")
    own_match = F.when(
        F.col("license").isNotNull(),
        F.struct(is_known, "similarity", "license", "path"),
    )
    folder_licenses = (
        own_licenses.filter("is_license_file")
        .groupBy("tree", "folder")
        .agg(F.max(own_match))
    )
    inherited = _resolve_inherited_licenses(
        own_licenses.select("tree", "folder").distinct(),
        folder_licenses.toDF("tree", "ancestor", "inherited"),
    )
    effective_match = F.coalesce(own_match, "inherited")
    basis = (
        F.when(own_match.isNotNull(), "own")
        .when(effective_match.isNotNull(), "inherited")
        .otherwise("none")
    )
    return by_folder.lookup(inherited).select(
        "doc_id",
        "repository",
        "path",
        effective_match["license"].alias("license"),
        effective_match["similarity"].alias("similarity"),
        effective_match["path"].alias("found_in"),
        basis.alias("basis"),
    )


def _parse_file_paths(files: DataFrame) -> DataFrame:
    path_segments = F.array_remove(F.split(text_or_empty("path"), "/"), "")
    file_name = F.coalesce(F.try_element_at(path_segments, F.lit(-1)), F.lit(""))
    return files.select(
        "doc_id",
        "repository",
        "path",
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("repository").alias("tree"),
        F.slice(
            path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0))
        ).alias("folder"),
        (
            file_name.rlike(LICENSE_FILE_PATTERN)
            & ~file_name.rlike(SOURCE_CODE_FILE_PATTERN)
        ).alias("is_license_file"),
        text_or_empty().alias("text"),
    )


def _with_candidates(files: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Replace each text with its first SPDX ``tag`` and the ``paragraphs`` and other ``passages`` that could match."""
    text = F.col("text")
    lowered = F.col("lowered")
    is_license_file = F.col("is_license_file")

    def passes_prefilter(passage: Column) -> Column:
        return is_license_file | matcher.has_telling_term(passage)

    def filter_matchable(passages: Column) -> Column:
        return F.filter(
            passages, lambda candidate: matcher.is_within_reach(candidate["passage"])
        )

    def split_lines(paragraph: Column) -> Column:
        start = paragraph["first"]
        lines = F.split(paragraph["passage"], "\n")
        return F.transform(
            lines,
            lambda line, number: _passage_struct(line, start + number, start + number),
        )

    def expand_with_sentences(line: Column) -> Column:
        texts = F.array_union(
            F.array(line["passage"]), F.split(line["passage"], _SENTENCE_BREAK_PATTERN)
        )
        return F.transform(
            F.filter(texts, passes_prefilter),
            lambda passage: _passage_struct(passage, line["first"], line["last"]),
        )

    def extract_candidates(paragraphs: Column) -> Column:
        lines = F.filter(
            F.flatten(F.transform(paragraphs, split_lines)),
            lambda line: passes_prefilter(line["passage"]),
        )
        full_text = F.array_compact(
            F.array(
                F.when(
                    is_license_file,
                    _passage_struct(lowered, F.lit(0), F.lit(_MAX_POSITION)),
                )
            )
        )
        other_passages = F.concat(
            F.flatten(F.transform(lines, expand_with_sentences)), full_text
        )
        return F.transform(F.array(paragraphs, other_passages), filter_matchable)

    paragraphs = F.transform(
        F.split(lowered, _PARAGRAPH_BREAK_PATTERN), _paragraph_struct
    )
    tag_paragraph_index = F.regexp_count(
        F.substring_index(text, _SPDX_TAG, 1), F.lit(_PARAGRAPH_BREAK_PATTERN)
    )
    tag = F.when(
        text.contains(_SPDX_TAG),
        _paragraph_struct(
            F.regexp_extract(text, _SPDX_EXPRESSION_PATTERN, 1), tag_paragraph_index
        ),
    )
    candidates = files.withColumn("lowered", F.lower(text)).withColumns(
        {
            "tag": tag,
            "found": F.when(
                passes_prefilter(lowered), evaluate_once(paragraphs, extract_candidates)
            ),
        }
    )
    candidate_columns = {"paragraphs": F.col("found")[0], "passages": F.col("found")[1]}
    return candidates.withColumns(candidate_columns).drop("text", "lowered", "found")


def _passage_struct(text: Column, first: Column, last: Column) -> Column:
    return F.struct(
        first.cast("bigint").alias("first"),
        last.cast("bigint").alias("last"),
        text.alias("passage"),
    )


def _paragraph_struct(text: Column, number: Column) -> Column:
    return _passage_struct(
        text, number * _PARAGRAPH_STRIDE, (number + 1) * _PARAGRAPH_STRIDE - 1
    )


def _find_notices(candidates: DataFrame, matcher: LicenseMatcher) -> DataFrame:
    """Return all SPDX tags and qualifying matches with their positions. Passages are deduplicated before matching."""
    file_columns = ("row", "is_license_file")
    paragraphs = candidates.select(*file_columns, F.posexplode("paragraphs")).select(
        *file_columns, "pos", "col.*"
    )
    # Gaps and islands: paragraph index minus array position is constant within a run of consecutive paragraphs.
    run_ids = F.array(
        F.floor(F.col("first") / _PARAGRAPH_STRIDE) - F.col("pos"), F.lit(None)
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("first", "passage")))["passage"], "\n"
    )
    merged_passages = (
        paragraphs.withColumn("run", F.explode(run_ids))
        .groupBy(*file_columns, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            merged_text.alias("passage"),
        )
        .filter(F.col("last") - F.col("first") > _PARAGRAPH_STRIDE)
        .select(
            *file_columns,
            "first",
            "last",
            "passage",
            F.isnull("run").alias("is_scattered"),
        )
    )
    single_passages = candidates.select(
        *file_columns, F.inline(F.concat("paragraphs", "passages")), F.lit(False)
    )
    passages = stage(
        merged_passages.union(single_passages).withColumn("key", F.md5("passage")),
        "license-passages",
    )
    matches = matcher.best_matches(passages.select("key", "passage").distinct())
    matched_passages = SkewSafeGroups(passages.drop("passage"), ["key"], "row").lookup(
        matches, "inner"
    )

    is_header_or_near_exact = (
        F.col("first") < HEADER_PARAGRAPHS * _PARAGRAPH_STRIDE
    ) | (F.col("similarity") >= NEAR_EXACT_SIMILARITY)
    min_terms = F.when(F.col("license") == UNKNOWN, _LEAST_TERMS_OF_UNKNOWN).otherwise(
        _LEAST_TERMS
    )
    valid_matches = matched_passages.filter(
        F.when(F.col("is_license_file"), is_header_or_near_exact).otherwise(
            F.col("terms") >= min_terms
        )
    )
    tags = (
        candidates.filter(F.col("tag.passage") != "")
        .select("row", "tag.*")
        .withColumnRenamed("passage", "license")
    )
    tags = tags.withColumns(
        {"similarity": F.lit(1.0), "is_scattered": F.lit(False), "is_tag": F.lit(True)}
    )
    return tags.unionByName(
        valid_matches.withColumn("is_tag", F.lit(False)).select(tags.columns)
    )


def _select_first_notices(notices: DataFrame) -> DataFrame:
    """Return each ``row``'s ``license`` and ``similarity`` from the best notice overlapping the end of its first one."""
    tier = F.when(F.col("license") == ALL_RIGHTS_RESERVED, 2).otherwise(
        F.col("is_scattered").cast("int")
    )
    earliest = F.min(F.struct("tier", "last")).over(Window.partitionBy("row"))
    best = F.max(
        F.struct(
            "is_tag",
            (F.col("license") != UNKNOWN).alias("is_known"),
            "similarity",
            "license",
        )
    )
    return (
        notices.withColumn("tier", tier)
        .withColumn("earliest", earliest)
        .filter(
            (F.col("tier") == F.col("earliest.tier"))
            & (F.col("first") <= F.col("earliest.last"))
        )
        .groupBy("row")
        .agg(best.alias("best"))
        .select("row", "best.license", "best.similarity")
    )


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return each folder's ``inherited`` license, taken from its deepest ``ancestor`` in ``folder_licenses``."""
    ancestor_paths = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    ancestors = folders.withColumn("ancestor", F.explode(ancestor_paths))
    ancestor_licenses = SkewSafeGroups(
        ancestors, ["tree", "ancestor"], "folder"
    ).lookup(folder_licenses, "inner")
    return ancestor_licenses.groupBy("tree", "folder").agg(
        F.max_by("inherited", F.size("ancestor")).alias("inherited")
    )
