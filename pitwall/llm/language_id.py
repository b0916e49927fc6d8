"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1 and -1, and each bit is predicted by a logistic classifier over
character n-grams. Codewords are far apart, so a few misclassified bits still decode to the correct language.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import map_texts
from pitwall.llm.descent import Adam, softmax
from pitwall.llm.examples import SampleLimits, sample_training_examples
from pitwall.llm.results import with_struct_fields
from pitwall.llm.subwords import SubwordFeatures
from pitwall.operators.sampling import SEED

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 50
_GRADIENT_FLOOR = 1e-3


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains the per-bit classifiers on a sample bounded by ``limits``.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_lead``.
    """

    limits: SampleLimits = SampleLimits(documents=2_000, characters=8_000_000)
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    buckets: int = 1 << 16
    steps: int = 20
    rate: float = 0.1
    min_lead: float = 0.5

    def fit(self, documents: DataFrame) -> LanguageModel:
        """Train on the ``text`` of documents with a non-null ``lang``. If there are none, all predictions are "und"."""
        labels = documents.select("doc_id", F.col("lang").alias("label"))
        return self.fit_examples(
            *sample_training_examples(documents, labels, self.limits)
        )

    def fit_examples(self, texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
        """Train on in-memory texts and labels."""
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        codewords = generate_codewords(len(languages))
        features = SubwordFeatures.of(texts, self.ngram_sizes, self.buckets)
        scales = _length_scale_factors(features)
        class_sizes = np.bincount(label_ids)
        weights = np.zeros((codewords.shape[1], self.buckets), np.float32)
        reliability = np.zeros(codewords.shape)
        for bit, targets in enumerate(codewords[label_ids].T):
            optimizer = Adam(self.rate, self.steps, _GRADIENT_FLOOR)
            for _ in range(self.steps):
                error_probs = np.exp(
                    -np.logaddexp(
                        0, targets * scales * features.text_sums(weights[bit])
                    )
                )
                weights[bit] -= optimizer.step(
                    features.bucket_sums(
                        -targets * error_probs * scales / class_sizes[label_ids]
                    )
                )
            num_correct = np.bincount(
                label_ids, targets * features.text_sums(weights[bit]) > 0
            )
            reliability[:, bit] = (num_correct + 1) / (class_sizes + 2)
        return LanguageModel(self, list(languages), codewords, weights, reliability)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a codeword per language, n-gram ``weights`` per bit, and each bit's ``reliability`` per language."""

    learner: LanguageTrainer
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

        Each row is classified independently from its full text, without a shuffle. A text that is null or has
        no letters is labelled "und" and ambiguous, with score 0 and no runner-up. Ties are broken by language
        name. Each text needs about ten times its size in memory.
        """
        schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return with_struct_fields(
            documents, map_texts("text", self.predict_texts, schema)
        )

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        features = SubwordFeatures.of(
            texts, self.learner.ngram_sizes, self.learner.buckets
        )
        margins = np.reshape(
            [features.text_sums(bit_weights) for bit_weights in self.weights],
            (-1, len(texts)),
        ) * _length_scale_factors(features)
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )

        # Two zero-score placeholders come first, so the stable sort picks them only when no language has a score.
        labels = pa.array([UNDETERMINED, None, *self.languages], pa.string())
        scores = np.zeros((len(texts), len(labels)))
        if self.languages:
            scores[has_letters, 2:] = np.maximum(
                self.decode(margins.T[has_letters]), np.finfo(float).tiny
            )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, runner_up_score = np.take_along_axis(scores, top_indices, axis=1).T
        columns = {
            "lang_pred": labels.take(top_indices[:, 0]),
            "score": best_score,
            "runner_up": labels.take(np.maximum(top_indices[:, 1], 1)),
            "ambiguous": best_score - runner_up_score < self.learner.min_lead,
        }
        return pa.record_batch(columns).to_struct_array()

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert a row of bit margins per text into per-language scores (Escalera, Pujol and Radeva, 2008).

        The distance to a codeword is the logistic loss of its bits, each weighted by that bit's
        reliability for the language. The nearest codeword scores highest.
        """
        loss_weights = (
            self.reliability
            * self.codewords.shape[1]
            / self.reliability.sum(axis=1, keepdims=True)
        )
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (loss_weights * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        return softmax(-distances)


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a row of +1 and -1 per language: an exhaustive code for a few languages, otherwise a random code."""
    if num_languages < 2:
        return np.ones((num_languages, 0), int)
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            (1, *rest)
            for rest in itertools.product((-1, 1), repeat=num_languages - 1)
            if -1 in rest
        ]
        return np.array(splits).T
    balanced_splits = np.resize([-1, 1], num_languages)[:, None].repeat(
        math.ceil(10 * math.log2(num_languages)), axis=1
    )
    rng = np.random.default_rng(SEED)
    candidates = (
        rng.permuted(balanced_splits, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _length_scale_factors(features: SubwordFeatures) -> np.ndarray:
    """Return ``1 / sqrt(n-gram count)`` per text. N-grams overlap and repeat, so evidence grows sublinearly with length."""
    return 1 / np.sqrt(np.maximum(features.counts(), 1))
