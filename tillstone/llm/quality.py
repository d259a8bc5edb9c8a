"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document-level features. Spark aggregates the
moments of all labelled documents. Each class covariance is shrunk towards the pooled covariance and
the overall variances, so that a feature with near-zero variance in one class can't dominate. The
score is the posterior probability of good quality, computed from the difference of the two
Mahalanobis log densities.
"""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstone.llm.tasks import BoundedCache, map_values
from tillstone.llm.vectors import as_matrix
from tillstone.operators.joins import lookup_join
from tillstone.sources.scratch import materialize

STATISTICS = (
    "words",
    "word length",
    "capitals",
    "digits",
    "sentence marks",
    "other symbols",
    "distinct words",
    "commonest word",
    "words said twice",
    "words without letters",
    "short words",
    "repeated lines",
)

_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _SPACE = range(6)
# Smoothing terms added to ratio denominators, so that very short texts don't give extreme values.
_PRIOR_WORDS, _PRIOR_CHARACTERS = 5, 25


class Gaussian(NamedTuple):
    """A class-conditional Gaussian with the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant."""
        whitened = (features - self.mean) @ self.whitening.T
        return self.log_weight - 0.5 * (whitened**2).sum(axis=-1)


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian

    def score(self, features: Sequence[float] | None) -> float:
        if features is None:
            return 0.0
        values = np.asarray(features)
        log_odds = self.good.log_density(values) - self.poor.log_density(values)
        return math.exp(-np.logaddexp(0, -log_odds))


def document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id` and `statistics`, which is null for null or blank text."""
    statistics = map_values(
        documents.sparkSession, TextStatistics(), "array<double>", "text"
    )
    return materialize(documents.select("doc_id", statistics.alias("statistics")))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model on the `document_statistics` rows that have a `label` (1 = good) in `labels`.

    `pooling` and `shrinkage` are the weights of the pooled covariance and of the overall variances.
    If a class has no examples, every non-blank text scores the smoothed fraction of good examples.
    """
    width = len(STATISTICS) + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            features = as_matrix(batch["statistics"], width, np.float64)
            features[:, -1] = 1
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    examples = lookup_join(
        statistics.dropna(), materialize(labels), ["doc_id"], "inner"
    )
    totals = (
        examples.mapInArrow(sum_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    moments = np.zeros((2, width, width))
    for entry, value in totals.collect():
        moments.flat[entry] = value
    return model_from_moments(moments, pooling, shrinkage)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1. Null and blank texts score 0."""
    score = map_values(statistics.sparkSession, model.score, "double", "statistics")
    return statistics.select("doc_id", score.alias("score"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged and without shuffling text."""
    extract_features = TextStatistics()
    score = map_values(
        documents.sparkSession,
        lambda text: model.score(extract_features(text)),
        "double",
        "text",
    )
    return documents.filter(score >= min_score)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from per-class sums of outer products of feature vectors with a 1 appended."""
    counts = moments[:, -1, -1]
    n_features = moments.shape[1] - 1
    log_priors = np.log(counts + 1)
    if not counts.all():
        return QualityModel(
            *(Gaussian(np.zeros(n_features), np.eye(n_features), p) for p in log_priors)
        )
    means = moments[:, -1, :-1] / counts[:, None]
    covariances = (
        moments[:, :-1, :-1] / counts[:, None, None]
        - means[:, :, None] * means[:, None]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    between_class_var = counts.prod() / counts.sum() ** 2 * (means[1] - means[0]) ** 2
    overall_var = np.diag(np.diag(pooled_cov) + between_class_var + 1e-4)

    gaussians = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * overall_var
        )
        log_weight = log_prior - np.log(np.diag(cholesky_factor)).sum()
        gaussians.append(Gaussian(mean, np.linalg.inv(cholesky_factor), log_weight))
    return QualityModel(*gaussians)


class TextStatistics:
    """Computes a text's `STATISTICS`: log-transformed sizes and arcsine square root ratios."""

    def __init__(self) -> None:
        self._kinds = BoundedCache(_character_kind)

    def __call__(self, text: str | None) -> list[float] | None:
        words = (text or "").split()
        if not words:
            return None
        codepoint_counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        codepoints = np.flatnonzero(codepoint_counts)
        kinds = list(map(self._kinds.__getitem__, map(chr, codepoints.tolist())))
        kind_counts = np.bincount(
            kinds, codepoint_counts[codepoints], _SPACE + 1
        ).tolist()
        n_non_space = sum(kind_counts[:_SPACE])

        word_counts = Counter(words)
        non_alpha_start = (w for w in word_counts if not w[0].isalpha())
        n_non_alpha = sum(
            word_counts[w] for w in non_alpha_start if not any(map(str.isalpha, w))
        )
        n_short = np.count_nonzero(np.fromiter(map(len, words), int, len(words)) <= 3)
        lines = list(filter(None, text.splitlines()))

        def asin_sqrt(count: float, total: float) -> float:
            return math.asin(math.sqrt(count / total))

        word_denom = len(words) + _PRIOR_WORDS
        char_denom = n_non_space + _PRIOR_CHARACTERS
        return [
            math.log(word_denom),
            math.log(char_denom / word_denom),
            *(
                asin_sqrt(kind_counts[k], char_denom)
                for k in (_CAPITAL, _DIGIT, _MARK, _SYMBOL)
            ),
            math.log(len(word_counts) + _PRIOR_WORDS) / math.log(word_denom),
            asin_sqrt(max(word_counts.values()) - 1, word_denom),
            asin_sqrt(sum(map(operator.eq, words, words[1:])), word_denom),
            asin_sqrt(n_non_alpha, word_denom),
            asin_sqrt(n_short + _PRIOR_WORDS / 3, word_denom),
            asin_sqrt(len(lines) - len(set(lines)), len(lines)),
        ]


def _character_kind(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:?'\"-’“”。，、":
        return _MARK
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    return _DIGIT if category[0] == "N" else _SYMBOL
