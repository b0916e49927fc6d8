"""Measure how each source's term distribution diverges from other sources in its language, and rank its distinctive terms.

The metric is Pearson's chi-squared divergence of smoothed term frequencies, in integer billionths, so results
do not depend on summation order. A term's contribution depends only on two counts, so terms with equal
counts are grouped into *cells*. There are far fewer cells than terms, and only cells are evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.pair_tiles import TilingConfig
from pitwall.llm.results import broadcast_if_small
from pitwall.llm.term_counts import GROUP_KEY, get_distinct_groups, count_terms
from pitwall.operators.keyed import lookup_stored, top_n_per_group
from pitwall.operators.profiling import union_with_label
from pitwall.sources.storage import stage

SCALE = 1_000_000_000

_CELL_COLUMNS = (*GROUP_KEY, "count", "lang_count")


@dataclass(frozen=True)
class DivergenceAudit:
    """Configuration for a source divergence audit.

    A language's vocabulary is the ``V`` terms that appear in at least ``min_documents`` of its documents. Given
    ``N`` total occurrences, a term with ``count`` occurrences has the relative frequency
    ``p = 1 + SCALE * (count + smoothing) // (N + smoothing * V)``. Its divergence from another frequency ``q``
    is ``(p - q) ** 2 // q``. ``tiling`` does not affect the results.
    """

    min_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200
    tiling: TilingConfig = TilingConfig()

    def report(self, documents: DataFrame) -> DataFrame:
        """Return two rankings per ``lang`` and ``source``, with columns ``part``, ``item``, ``value`` and ``rank``.

        Part ``pair`` ranks all other sources in the language by the divergence from them, summed over the
        vocabulary. Part ``term`` ranks the ``top_terms`` terms that are overrepresented in the source relative to
        its language, by per-term divergence. Ties are broken by the UTF-8 order of ``item``.

        A null text, language or source is treated as an empty string. Duplicate rows count as separate documents,
        and other columns are ignored. A source with no terms still gets its pairs, which are 0 if the language's
        vocabulary is empty. Empty input returns no rows. Each text needs about 15 times its size in memory.
        """
        vocabulary = stage(self._vocabulary(documents), "vocabulary")
        term_counts = vocabulary.select("lang", "term", "lang_count", F.inline("uses"))
        cells = stage(
            term_counts.groupBy(*_CELL_COLUMNS).agg(F.count("*").alias("terms")),
            "count-cells",
        )
        groups = stage(self._groups(documents, vocabulary, cells), "groups")
        rankings = {
            "pair": self._ranked_pairs(term_counts, groups),
            "term": self._ranked_terms(term_counts, cells, groups),
        }
        return union_with_label(rankings, "part").select(
            *GROUP_KEY, "part", "item", "value", F.col("rank").cast("int")
        )

    def share(self, count: Column, total: Column) -> Column:
        """Return a term's smoothed, scaled frequency among ``total`` occurrences. Exact for any count."""
        smoothed = count + self.smoothing
        divisor = F.greatest(total, F.lit(1))
        bigint_quotient = F.call_function("div", smoothed * SCALE, divisor)
        decimal_quotient = F.call_function(
            "div", smoothed.cast("decimal(20)") * SCALE, divisor
        )
        return 1 + F.when(smoothed < 2**63 // SCALE, bigint_quotient).otherwise(
            decimal_quotient
        )

    def _vocabulary(self, documents: DataFrame) -> DataFrame:
        """Build the vocabulary. ``uses`` lists each source once, so it is no longer than one source's list of pairs."""
        return (
            count_terms(documents)
            .groupBy("lang", "term")
            .agg(
                F.sum("documents").alias("documents"),
                F.sum("count").alias("lang_count"),
                F.collect_list(F.struct("source", "count")).alias("uses"),
            )
            .filter(F.col("documents") >= self.min_documents)
            .select("lang", "term", "lang_count", F.sort_array("uses").alias("uses"))
        )

    def _groups(
        self, documents: DataFrame, vocabulary: DataFrame, cells: DataFrame
    ) -> DataFrame:
        """Return each group's ``used`` and ``kept`` term counts, and the smoothed denominators for it and its language."""
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("kept"), F.sum("lang_count").alias("lang_mass")
        )
        total_count = F.sum(F.col("count") * F.col("terms")).alias("mass")
        source_totals = cells.groupBy(*GROUP_KEY).agg(
            F.sum("terms").alias("used"), total_count
        )
        groups = (
            get_distinct_groups(documents)
            .join(source_totals, list(GROUP_KEY), "left")
            .join(lang_totals, "lang", "left")
            .fillna(0)
        )
        pseudocounts = self.smoothing * F.col("kept")
        return groups.withColumns(
            {name: F.col(name) + pseudocounts for name in ("mass", "lang_mass")}
        )

    def _ranked_terms(
        self, term_counts: DataFrame, cells: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Rank each group's top terms. Cells of equal value form a tier, offset by the number of terms in higher tiers."""
        source_freq = self.share(F.col("count"), F.col("mass"))
        lang_freq = self.share(F.col("lang_count"), F.col("lang_mass"))
        window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"))
        # Every tier has at least one term. Spark applies this limit before the shuffle, so a skewed source shuffles few cells.
        candidate_cells = (
            cells.join(broadcast_if_small(groups), list(GROUP_KEY))
            .filter(source_freq > lang_freq)
            .select(
                *_CELL_COLUMNS,
                "terms",
                _chi_square_term(source_freq, lang_freq).alias("value"),
            )
            .withColumn("tier", F.dense_rank().over(window))
            .filter(F.col("tier") <= self.top_terms)
        )
        candidate_cells = stage(candidate_cells, "leading-cells")
        rank_offset = F.zeroifnull(
            F.sum("terms").over(window.rangeBetween(Window.unboundedPreceding, -1))
        )
        top_cells = candidate_cells.select(
            *_CELL_COLUMNS, "value", rank_offset.alias("ahead")
        ).filter(F.col("ahead") < self.top_terms)
        terms = lookup_stored(
            term_counts,
            stage(top_cells, "reached-cells"),
            _CELL_COLUMNS,
            spread_by="term",
        ).dropna(subset="value")
        ranked_in_tier = top_n_per_group(
            terms, [*GROUP_KEY, "value"], ["term"], self.top_terms, "place"
        )
        rank = (F.col("ahead") + F.col("place")).alias("rank")
        return ranked_in_tier.select(
            *GROUP_KEY, F.col("term").alias("item"), "value", rank
        ).filter(F.col("rank") <= self.top_terms)

    def _ranked_pairs(self, term_counts: DataFrame, groups: DataFrame) -> DataFrame:
        divergences = self.tiling.divergences(term_counts, groups, self.share)
        window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("value"), "item")
        return divergences.withColumn("rank", F.row_number().over(window))


def _chi_square_term(observed: Column, expected: Column) -> Column:
    return F.call_function(
        "div", (observed - expected) * (observed - expected), expected
    )
