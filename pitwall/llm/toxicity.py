"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import map_texts
from pitwall.llm.descent import Adam, softmax
from pitwall.llm.examples import SampleLimits, sample_training_examples
from pitwall.llm.subwords import SubwordFeatures
from pitwall.operators.sampling import SEED

THRESHOLD = 0.5

# A predictive subword makes up about a thousandth of a text, so averages are scaled to per mille.
_PER_MILLE = 1_000.0
_COMMON_PER_MILLE = 0.1

# Smooth each average with this many zero vectors (about 40 words) so a single n-gram can't dominate a short text.
_NEUTRAL_SUBWORD_COUNT = 500


@dataclass(frozen=True)
class ToxicityLearner:
    """Jointly trains the embeddings and the output layer on a sample bounded by ``limits``.

    Each word and its character n-grams of ``ngram_sizes`` are hashed into ``buckets``, so an unseen
    misspelling still shares embeddings with the original word. ``sparsity`` is a regularisation strength
    that shrinks embeddings to exactly 0 unless they separate the classes better than chance; without it
    the model overfits to each example's rare words.
    """

    limits: SampleLimits = SampleLimits()
    ngram_sizes: tuple[int, ...] = (4, 5, 6)
    buckets: int = 1 << 20
    dimensions: int = 8
    steps: int = 60
    embedding_rate: float = 0.08
    output_rate: float = 0.005
    bias_rate: float = 0.3
    sparsity: float = 0.03

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        If either class has no examples, the model is left untrained and every text scores below 0.5.
        """
        valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
            "doc_id", F.col("toxic").alias("label")
        )
        texts, targets = sample_training_examples(documents, valid_labels, self.limits)
        return self.fit_examples(texts, np.array(targets, int))

    def fit_examples(self, texts: pa.Array, targets: np.ndarray) -> ToxicityModel:
        """Train on in-memory examples by minimising cross-entropy."""
        embeddings = np.zeros((self.buckets, self.dimensions), np.float32)
        output = np.random.default_rng(SEED).normal(size=(self.dimensions, 2))
        output /= np.linalg.norm(output[:, 1] - output[:, 0])
        bias = np.array([1.0, -1.0])
        is_active = np.zeros(self.buckets, bool)
        model = ToxicityModel(
            self, np.flatnonzero(is_active), embeddings[is_active], output, bias
        )
        if len(set(targets)) < 2:
            return model

        subwords = SubwordFeatures.of(texts, self.ngram_sizes, self.buckets)
        weights = _subword_weights(subwords)
        # Frequent subwords have noisier gradients than rare ones, so they get a larger penalty.
        frequencies = subwords.bucket_sums(weights.astype(np.float32)) / len(targets)
        penalty = self.sparsity * np.sqrt(
            (1 + frequencies / _COMMON_PER_MILLE) / len(targets)
        )
        embedding_opt = Adam(self.embedding_rate, self.steps, penalty)
        output_opt = Adam(self.output_rate, self.steps, 1e-6)
        bias_opt = Adam(self.bias_rate, self.steps, 1e-6)
        for _ in range(self.steps):
            errors = (model.probabilities(subwords, weights) - targets) / len(targets)
            # With two classes, an embedding's gradient is a scalar times the difference of the output weight vectors.
            logit_grads = subwords.bucket_sums((errors * weights).astype(np.float32))
            output_diff = output[:, 1] - output[:, 0]
            output = output - output_opt.step(
                np.outer(logit_grads[model.used_buckets] @ model.embeddings, [-1, 1])
            )
            bias = bias - bias_opt.step(errors.sum() * np.array([-1, 1]))

            momentum, rates = embedding_opt.observe(
                logit_grads * np.float32(np.linalg.norm(output_diff))
            )
            rows = np.flatnonzero(is_active | (np.abs(momentum) > penalty))
            updated = embeddings[rows] - np.outer(
                rates[rows] * momentum[rows], output_diff / np.linalg.norm(output_diff)
            )
            embeddings[rows] = _soft_threshold(updated, rates[rows] * penalty[rows])
            is_active[rows] = embeddings[rows].any(axis=1)
            model = ToxicityModel(
                self, np.flatnonzero(is_active), embeddings[is_active], output, bias
            )
        return model


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: ``embeddings`` for the ``used_buckets`` (all others are 0) and a softmax output layer."""

    learner: ToxicityLearner
    used_buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity`` column with the probability (0 to 1) that the full text is toxic.

        Rows are scored independently from their text, without a shuffle. Null or empty text averages to the
        zero vector and scores the same as any text with no predictive subwords. Memory usage is about ten times
        the size of the text.
        """
        return documents.withColumn(
            "toxicity", map_texts("text", self.score_texts, "double")
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.filter(
            map_texts("text", self.score_texts, "double") < threshold
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        subwords = SubwordFeatures.of(
            texts, self.learner.ngram_sizes, self.learner.buckets
        )
        return pa.array(self.probabilities(subwords, _subword_weights(subwords)))

    def probabilities(
        self, subwords: SubwordFeatures, weights: np.ndarray
    ) -> np.ndarray:
        logits = subwords.text_sums(self._bucket_leads) * weights
        return softmax(np.outer(logits, [0, 1]) + self.bias)[:, 1]

    @cached_property
    def _bucket_leads(self) -> np.ndarray:
        """Each bucket's contribution to the toxic log-odds. The layer is linear, so it can run before averaging."""
        logits = np.zeros(self.learner.buckets, np.float32)
        logits[self.used_buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return logits


def _subword_weights(subwords: SubwordFeatures) -> np.ndarray:
    """Return the weight of a single subword in each text's average."""
    return _PER_MILLE / (subwords.counts() + _NEUTRAL_SUBWORD_COUNT)


def _soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each vector's L2 norm by its threshold, clamping at 0."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors * (1 - thresholds / np.maximum(norms, thresholds))[:, None]
