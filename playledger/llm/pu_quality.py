"""Positive-unlabelled (PU) quality classifier, trained without negative examples.

The unlabelled texts are a mixture of positives (high quality) and negatives. Given an estimate of
the class prior, the risk on the negatives is derived by subtraction. That risk estimate can fall
below zero, which encourages overfitting, so it is clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are text shape statistics and a coarse hashed bag of words. The feature space is small
enough to train on a hundred positive examples.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import log, sqrt
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import WORD_PATTERN, sanitize_utf8
from playledger.llm.training import balanced_sample

MAX_TRAINING_ROWS = 8_000

_SHAPE_FEATURES, _WORD_BUCKETS = 16, 256

_STEPS = 400
_LEARNING_RATE = 0.08
_WEIGHT_DECAY = 2e-3
_MAX_DEVIATION = 4.0
_PRIOR_RANGE = (0.05, 0.95)

# Smoothing terms added to ratio denominators so that very short texts don't get extreme values.
_CUSHION_WORDS, _CUSHION_CHARS = 2, 10


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over word features and shape deviations from the positive examples."""

    prior: float
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return _sigmoid(
            _build_design_matrix(features, self.centre, self.scale) @ self.weights
        )

    def score(self, text: str) -> float:
        """Return the probability that a text is high quality, or 0 if it is blank."""
        return (
            float(self.chances(np.array([extract_text_features(text)]))[0])
            if text.strip()
            else 0.0
        )


def fit_quality_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    text: ColumnOrName = "text",
    seed: int = 0,
) -> QualityModel:
    """Train on at most `max_rows` untruncated texts, half of them positive examples.

    `unlabelled_df` is the unfiltered corpus, including positives. `prior` is the fraction of
    positives in it, and is estimated if omitted. Null and blank texts are ignored, and duplicates
    count once. If either input is empty, the model scores every non-blank text 0.5.
    """

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_text_features(item.as_py()) for item in texts),
            pa.list_(pa.float64()),
        )

    text_col = as_column(text).cast("string")
    pos_df = positive_df.select(text_col, lit(True))
    unl_df = unlabelled_df.select(text_col, lit(False))
    examples = pos_df.union(unl_df).toDF("text", "label")
    sample = balanced_sample(examples, max_rows, seed).where(
        col("text").rlike(WORD_PATTERN)
    )
    rows = sorted(
        sample.select(
            "priority", "label", features_udf(sanitize_utf8("text"))
        ).collect()
    )
    positive, unlabelled = (
        np.array([r[2] for r in rows if r.label == label]) for label in (True, False)
    )
    return fit_features(positive, unlabelled, prior)


def score_quality(
    docs: DataFrame, model: QualityModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`.

    `predicted` is 1 if `score` >= 0.5, otherwise 0. Null, empty and blank texts score 0, and
    identical texts get the same score. Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(item.as_py()) for item in texts), pa.float64())

    scored = docs.withColumn("score", score_udf(sanitize_utf8(text)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_text_features(text: str) -> list[float]:
    """Return shape features followed by hashed word frequencies.

    The shape features cover character classes, word lengths, repetition and layout.
    """
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), return_counts=True
    )
    char_counts = dict(zip(map(chr, code_points.tolist()), counts.tolist()))
    n_words = len(words) + _CUSHION_WORDS
    n_chars = len(text) + _CUSHION_CHARS

    def char_ratio(predicate: Callable[[str], bool]) -> float:
        return sum(map(char_counts.get, filter(predicate, char_counts))) / n_chars

    letters = char_ratio(str.isalpha)
    digits = char_ratio(str.isdigit)
    whitespace = char_ratio(str.isspace)
    punct = char_ratio(".,;:'\"()-。、，".__contains__)
    emphatic_punct = char_ratio("!?".__contains__)
    buckets = [crc32(word.lower().encode()) % _WORD_BUCKETS for word in word_counts]
    bucket_counts = np.bincount(
        np.array(buckets, int), list(word_counts.values()), _WORD_BUCKETS
    )
    return [
        char_ratio(str.isupper),
        digits,
        punct,
        emphatic_punct,
        len(text) / n_chars - letters - digits - whitespace - punct - emphatic_punct,
        int(lengths.sum()) / n_words,
        np.count_nonzero(lengths == 1) / n_words,
        np.count_nonzero((lengths == 2) | (lengths == 3)) / n_words,
        np.count_nonzero(lengths > 20) / n_words,
        log(len(word_counts) + _CUSHION_WORDS) / log(n_words),
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        sum(line[-1] not in '.?"。' for line in lines) / (len(lines) + 1),
        log(n_words),
        *(2 * np.sqrt(bucket_counts / n_words)).tolist(),
    ]


def fit_features(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model to `extract_text_features` rows by minimising the non-negative logistic risk."""
    if not len(positive) or not len(unlabelled):
        weights = np.zeros(2 * _SHAPE_FEATURES + _WORD_BUCKETS + 1)
        return QualityModel(
            0.5, np.zeros(_SHAPE_FEATURES), np.ones(_SHAPE_FEATURES), weights
        )
    centre = np.median(positive[:, :_SHAPE_FEATURES], axis=0)
    scale = unlabelled[:, :_SHAPE_FEATURES].std(axis=0) + 0.01
    positive, unlabelled = _build_design_matrix(
        positive, centre, scale
    ), _build_design_matrix(unlabelled, centre, scale)
    prior = estimate_prior(positive, unlabelled) if prior is None else prior

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        _, pos_grad = _logistic_loss_and_gradient(positive, weights, 1)
        unl_as_neg_risk, unl_as_neg_grad = _logistic_loss_and_gradient(
            unlabelled, weights, -1
        )
        pos_as_neg_risk, pos_as_neg_grad = _logistic_loss_and_gradient(
            positive, weights, -1
        )
        if unl_as_neg_risk < prior * pos_as_neg_risk:
            return prior * pos_as_neg_grad - unl_as_neg_grad
        return prior * (pos_grad - pos_as_neg_grad) + unl_as_neg_grad

    return QualityModel(
        prior, centre, scale, _optimize_adam(compute_gradient, positive.shape[1])
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior: the fraction of unlabelled rows that are positive.

    A classifier scores the rows of both sets. Above a high enough threshold only positives remain,
    so the ratio of the two sets' tail fractions estimates the prior. The threshold with the lowest
    upper confidence bound is used (Garg et al., "Mixture Proportion Estimation and PU Learning",
    2021). Scores come from two-fold cross-fitting.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5

    def fit_fold(fold: int) -> np.ndarray:
        pos_fold = positive[fold::2]
        unl_fold = unlabelled[fold::2]
        return _optimize_adam(
            lambda w: _logistic_loss_and_gradient(pos_fold, w, 1)[1]
            + _logistic_loss_and_gradient(unl_fold, w, -1)[1],
            pos_fold.shape[1],
        )

    w_even, w_odd = fit_fold(0), fit_fold(1)
    pos_scores, unl_scores = (
        np.sort(np.append(x[::2] @ w_odd, x[1::2] @ w_even))
        for x in (positive, unlabelled)
    )
    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unl_tail = 1 - np.searchsorted(unl_scores, pos_scores) / len(unl_scores)
    confidence_margin = sqrt(2 / len(pos_scores)) + sqrt(2 / len(unl_scores))
    best_idx = np.argmin((unl_tail + confidence_margin) / pos_tail)
    return float(np.clip(unl_tail[best_idx] / pos_tail[best_idx], *_PRIOR_RANGE))


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    shape_features, word_features = np.hsplit(features, [len(centre)])
    standardised = (shape_features - centre) / scale
    deviations = np.clip(np.hstack([standardised, -standardised]), 0, _MAX_DEVIATION)
    return np.column_stack([deviations, word_features, np.ones(len(deviations))])


def _logistic_loss_and_gradient(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, with `label` as the target for all rows."""
    neg_margins = -label * (inputs @ weights)
    return np.logaddexp(0, neg_margins).mean(), -label * (
        _sigmoid(neg_margins) @ inputs
    ) / len(inputs)


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam with linear learning rate decay. Weight decay skips the bias (the last weight)."""
    weights, moment1, moment2 = np.zeros((3, n_weights))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
