"""Document quality classifier trained with positive-unlabelled (PU) learning.

1. A first model separates trusted documents from the full corpus. Above a high enough score the
   corpus contains only positives, and the fraction in that range gives the class prior (Garg et
   al., "Mixture Proportion Estimation and PU Learning", 2021).
2. The classifier minimises the non-negative unbiased risk for that prior (Kiryo et al.,
   "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Weights are fitted on a bounded sample. Feature scaling and the prior use all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    tanh,
)

from marginscope.llm.frames import column
from marginscope.llm.text_features import FEATURES, text_features
from marginscope.operators.sampling import hash_sample
from marginscope.sources.scratch import StagingArea

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1000
_PRIOR_CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the text features, with the class prior used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1 (higher is better). Null text or text with no words scores 0."""
        weights, bias = np.array(self.weights), self.bias

        def score_texts(texts: pa.Array) -> pa.Array:
            features = text_features(texts)
            has_words = features[:, FEATURES.index("words")] > 0
            return pa.array(
                _sigmoid((features * weights).sum(axis=1) + bias) * has_words
            )

        return arrow_udf(score_texts, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model, using the documents whose id appears in ``trusted`` as positives.

    All of ``docs`` serves as the unlabelled corpus. Weights are fitted on at most ``sample_rows``
    trusted rows and as many unlabelled rows. ``prior``, the fraction of good documents, is
    estimated if not provided. Scores depend only on the text, which is never truncated.

    Texts with no words are excluded. A null id is never trusted, trusted ids are deduplicated, and
    duplicate documents are kept. If no trusted document has any words (e.g. the input is empty),
    training is skipped and every text with words scores 0.5. Other columns are ignored.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The class prior must be above 0 and at most 1")
    with StagingArea() as staging:
        labels_df = trusted.select(
            column(id_col).alias("doc_id"), lit(True).alias("trusted")
        )
        features_df = _extract_features(docs, id_col, text_col)
        joined_df = features_df.join(
            staging.store(labels_df.distinct()), "doc_id", "left"
        )
        corpus = staging.store(joined_df.where("words > 0"))
        positives = _sample_features(corpus.where("trusted"), sample_rows)
        if not len(positives):
            return QualityModel((0.0,) * len(FEATURES), 0.0, prior or 0.5)
        scaler = _FeatureScaler.of(corpus)
        positives, unlabelled = scaler.apply(positives), scaler.apply(
            _sample_features(corpus, sample_rows)
        )
        if prior is None:
            ranking_weights = _optimise_adam(
                lambda weights: _logistic_gradient(weights, positives, unlabelled)
            )
            prior = _estimate_prior(corpus, *scaler.undo(ranking_weights))
    fitted_weights = _optimise_adam(
        lambda weights: risk_gradient(weights, positives, unlabelled, prior)
    )
    return QualityModel(*scaler.undo(fitted_weights), prior)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of ``prior * Rp+ + max(0, Ru- - prior * Rp-)`` under the sigmoid loss.

    The second term estimates the loss on the negatives in the unlabelled set. It can only go
    negative through overfitting, so it is clamped at 0 to avoid rewarding that.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = (
        (positive_scores * (1 - positive_scores)) @ positives / len(positives)
    )
    unlabelled_grad = (
        (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
    )
    gradient = -prior * positive_grad
    if unlabelled_scores.mean() - prior * positive_scores.mean() > 0:
        gradient += unlabelled_grad - prior * positive_grad
    return gradient


@dataclass(frozen=True)
class _FeatureScaler:
    """Standardises features and appends a column of ones for the bias."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame) -> _FeatureScaler:
        moments = corpus.agg(*map(avg, FEATURES), *map(stddev_pop, FEATURES)).first()
        # Round off floating-point noise from Spark's non-deterministic summation order.
        mean, stddev = np.array(moments).round(6).reshape(2, -1)
        return cls(mean, np.maximum(stddev, 0.01))

    def apply(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            ((features - self.centre) / self.spread, np.ones(len(features)))
        )

    def undo(self, fitted_weights: np.ndarray) -> tuple[tuple[float, ...], float]:
        """Return the weights and bias that give the same scores on unscaled features."""
        weights = fitted_weights[:-1] / self.spread
        return tuple(weights.tolist()), float(
            fitted_weights[-1] - weights @ self.centre
        )


def _extract_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(text_features(texts).T), FEATURES)

    schema = ", ".join(f"{feature} double" for feature in FEATURES)
    features = arrow_udf(compute_features, schema)(column(text_col))
    features_df = docs.select(
        column(id_col).alias("doc_id"), features.alias("features")
    )
    return features_df.select("doc_id", "features.*")


def _sample_features(corpus: DataFrame, max_rows: int) -> np.ndarray:
    sample = hash_sample(corpus.drop("trusted"), max_rows).toArrow()
    return np.column_stack([sample[feature].to_numpy() for feature in FEATURES])


def _logistic_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the class-balanced logistic loss gradient for trusted versus unlabelled rows."""
    positive_term = (1 - _sigmoid(positives @ weights)) @ positives / len(positives)
    return (
        _sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled) - positive_term
    ) / 2


def _estimate_prior(
    corpus: DataFrame, weights: tuple[float, ...], bias: float
) -> float:
    """Estimate the prior as the ratio of the corpus and trusted fractions above a score threshold.

    The threshold is chosen to minimise the ratio's upper confidence bound.
    """
    logit = sum(
        (col(name) * weight for name, weight in zip(FEATURES, weights)), lit(bias)
    )
    score_bin = floor((1 + tanh(logit / 2)) / 2 * _SCORE_BINS)
    histogram = corpus.groupBy(score_bin).agg(count("*"), count("trusted")).collect()
    tail_counts = np.array(sorted(map(tuple, histogram), reverse=True))[:, 1:].cumsum(
        axis=0
    )
    totals = tail_counts[-1]
    corpus_fraction, trusted_fraction = (tail_counts[tail_counts[:, 1] > 0] / totals).T
    error_bound = np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * totals)).sum()
    best_index = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    return float(min(corpus_fraction[best_index] / trusted_fraction[best_index], 1.0))


def _optimise_adam(gradient_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Run Adam with linear learning rate decay, and weight decay on everything but the bias."""
    weights, first_moment, second_moment = np.zeros((3, len(FEATURES) + 1))
    decay = np.append(np.full(len(FEATURES), _WEIGHT_DECAY), 0)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
