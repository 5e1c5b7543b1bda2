"""Document quality classification using regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over twelve text features. Bad documents vary
widely while good prose is homogeneous, which per-class covariances capture and a linear decision
boundary cannot. Training needs only each class's moments, summed over all labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    value_lengths,
    map_batches,
    slices_by_size,
    filter_by_computed_columns,
    text_or_empty,
    with_arrow_columns,
)
from millrace.llm.words import (
    code_points,
    distinct_sorted,
    split_words,
    unicode_categories,
    window_hashes,
)
from millrace.operators.joins import broadcast_if_small

# Sizes get a log transform and proportions an arcsine square root transform, making both roughly Gaussian.
SIZES = ("words", "word_length", "words_per_line")
SHARES = (
    "capitals",
    "digits",
    "stops_and_commas",
    "other_signs",
    "repeated_words",
    "repeated_phrases",
    "doubled_words",
    "commonest_word",
    "repeated_lines",
)
STATISTICS = SIZES + SHARES

_LETTER, _CAPITAL, _DIGIT, _STOP, _SIGN, _SPACE = _KINDS = range(6)
_PHRASE_WORDS = 3

# Prevents a feature with zero variance in the training data from dominating every score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior. `whitening` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            math.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity
    good: ClassDensity
    knows_both_classes: bool = True

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier on documents whose `doc_id` has a `quality` of 0 (bad) or 1 (good) in `labels`.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the pooled
    diagonal by `shrinkage`. Null ids and null or invalid labels are ignored. Labels are deduplicated,
    but duplicate documents are counted each time. If either class has no examples, the model cannot
    discriminate and scores every text as the smoothed proportion of good examples (0.5 if there are no
    examples at all).
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(valid_labels.distinct()), "doc_id"
    )
    partial_moments = map_batches(
        examples.select("quality", text_or_empty()),
        _compute_class_moments,
        "quality int, cell int, value double",
    )
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim * dim))
    for quality, cell, value in (
        partial_moments.groupBy("quality", "cell").sum("value").collect()
    ):
        moments[quality, cell] = value
    return _model_from_moments(moments.reshape(2, dim, dim), pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the posterior probability that the text is good. Texts are not truncated.

    Null texts are scored as empty strings, whose features are all 0. Each score depends only on the row's
    text, so duplicate rows and nulls in other columns pass through. Empty input produces empty output.
    """
    return with_arrow_columns(
        docs,
        text_or_empty(),
        lambda texts: [model.probability(text_statistics(texts))],
        "score double",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least `min_score`, unchanged."""
    return filter_by_computed_columns(
        docs, lambda texts: score_quality(texts, model), F.col("score") >= min_score
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of transformed `STATISTICS` per text."""
    words = split_words(texts)
    raw_features = [
        _compute_raw_statistics(*doc)
        for doc in zip(texts.to_pylist(), words.per_text(words.hashes()))
    ]
    sizes, proportions = np.hsplit(
        np.reshape(raw_features, (len(texts), len(STATISTICS))), [len(SIZES)]
    )
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(proportions))])


def _compute_raw_statistics(text: str, words: np.ndarray) -> list[float]:
    if not len(words):
        return [0.0] * len(STATISTICS)
    char_counts = np.bincount(
        _build_character_class_table().take(code_points(text)), minlength=len(_KINDS)
    ).tolist()
    n_non_whitespace = len(text) - char_counts[_SPACE]
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    frequencies = np.unique(words, return_counts=True)[1]
    ngrams = window_hashes(words, _PHRASE_WORDS)
    return [
        len(words),
        n_non_whitespace / len(words),
        len(words) / len(lines),
        *[
            char_counts[char_class] / n_non_whitespace
            for char_class in (_CAPITAL, _DIGIT, _STOP, _SIGN)
        ],
        1 - len(frequencies) / len(words),
        (len(ngrams) - len(distinct_sorted(ngrams))) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        frequencies.max() / len(words),
        1 - len(set(lines)) / len(lines),
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    categories = unicode_categories()
    char_classes = np.full(len(categories), _SIGN, np.uint8)
    char_classes[np.isin(categories.astype("S1"), [b"L", b"M"])] = _LETTER
    char_classes[categories == b"Lu"] = _CAPITAL
    char_classes[categories == b"Nd"] = _DIGIT
    char_classes[code_points(".,")] = _STOP
    char_classes[code_points(" \t\n\v\f\r")] = _SPACE
    return char_classes


def _compute_class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield each class's count, sums and cross products as the summed outer products of (1, features)."""
    for labels, texts in (batch.columns for batch in batches):
        for span in slices_by_size(value_lengths(texts)):
            augmented_features = np.insert(text_statistics(texts[span]), 0, 1.0, axis=1)
            for quality in (0, 1):
                class_features = augmented_features[labels[span].to_numpy() == quality]
                moments = (class_features.T @ class_features).ravel()
                yield [quality] * len(moments), range(len(moments)), moments


def _model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    identity = np.eye(len(STATISTICS))
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        fallback_densities = [
            ClassDensity.of(prior, np.zeros(len(identity)), identity)
            for prior in priors
        ]
        return QualityModel(*fallback_densities, knows_both_classes=False)
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    covariances = (1 - pooling) * covariances + pooling * pooled_covariance
    covariances = (1 - shrinkage) * covariances + (
        shrinkage * pooled_covariance + _MIN_VARIANCE
    ) * identity
    return QualityModel(*map(ClassDensity.of, priors, means, covariances))
