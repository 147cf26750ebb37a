"""Language identification with error-correcting output codes.

Each language gets a codeword, and each bit of it is predicted by its own logistic classifier over
hashed character n-grams. A text is assigned the codeword with the smallest loss, where each bit's
loss is weighted by that bit's accuracy for that language (Escalera et al., "Loss-Weighted Decoding
for Error-Correcting Output Coding", 2008). Decoding therefore tolerates a few bit errors, and a
hundred languages need fewer than seventy classifiers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import sanitize_utf8, unique_column_name
from playledger.llm.shipping import BroadcastObject
from playledger.llm.training import balanced_sample

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 3_000
MIN_MARGIN = 0.3

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 3
_EXCERPT_CHARS = (12, 60)
_EPOCHS = 2
_LEARNING_RATE = 1.0
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6

_NGRAM_DTYPE = np.dtype([("bucket", "<u4"), ("weight", "<f4")])
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "margin": "double",
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. `codewords` and `trust` (the decoding weights) have one row
    per language, and `weights` has one per n-gram bucket. All have one column per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins into a probability for each language."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        # Two codewords differ in about half their bits, so twice the loss difference is a log-odds.
        odds = np.exp(2 * (losses.min() - losses))
        return odds / odds.sum()

    def identify(self, text: str) -> tuple[str, float, str | None, float]:
        """Return the top language, its probability, the runner-up and the margin between them."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, 1.0
        features = _extract_ngram_features(text)
        probabilities = self.chances(
            features["weight"] @ self.weights.take(features["bucket"], axis=0)
        )
        best, second = np.argsort(-probabilities, kind="stable")[:2]
        margin = probabilities[best] - probabilities[second]
        return self.languages[best], probabilities[best], self.languages[second], margin


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    text: ColumnOrName = "text",
    lang: ColumnOrName = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most `max_rows` full texts, sampled evenly across languages.

    Rows with a null language or no letters are ignored, and duplicates count once. Each text is
    augmented with two short excerpts, so that short inputs get calibrated scores.
    """

    @arrow_udf("array<binary>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = [
            [
                _extract_ngram_features(example).tobytes()
                for example in _augment_with_excerpts(item)
            ]
            for item in texts.to_pylist()
        ]
        return pa.array(features, pa.list_(pa.binary()))

    labeled_df = docs.select(
        as_column(text).cast("string").alias("text"),
        as_column(lang).cast("string").alias("label"),
    )
    sample_df = balanced_sample(labeled_df, max_rows, seed).where(
        col("text").rlike(r"\p{L}")
    )
    rows = sorted(
        sample_df.select(
            "priority", "label", featurize(sanitize_utf8("text"))
        ).collect()
    )

    languages = sorted({label for _, label, _ in rows})
    training_examples = [
        (languages.index(label), np.frombuffer(buffer, _NGRAM_DTYPE))
        for _, label, feature_buffers in rows
        for buffer in feature_buffers
    ]
    codewords = build_codebook(len(languages), seed)
    return LanguageModel(
        languages, codewords, *_train_bit_classifiers(training_examples, codewords)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = MIN_MARGIN,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, `runner_up` and `ambiguous` to every row.

    The full text is scored. A prediction is ambiguous if its margin over the runner-up is below
    `min_margin`; an exact tie goes to the language that sorts first. A text that is null or has no
    letters is `und` and ambiguous with score 0, as is every text if the model has no languages.
    Invalid UTF-8 bytes are decoded as U+FFFD.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, runner_up string, margin double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(
            (broadcast_model.value.identify(item.as_py()) for item in texts),
            _PREDICTION_TYPE,
        )

    prediction_col = unique_column_name(docs, "verdict")
    outputs = {
        name: col(prediction_col)[name] for name in ("lang_pred", "score", "runner_up")
    }
    outputs["ambiguous"] = col(prediction_col)["margin"] < min_margin
    return (
        docs.withColumn(prediction_col, identify(sanitize_utf8(text)))
        .withColumns(outputs)
        .drop(prediction_col)
    )


def build_codebook(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 values per language.

    Small language sets get an exhaustive code, with one bit per binary split. Larger sets get about
    10 log2(n) balanced splits, using whichever of 100 random codes has the largest minimum Hamming
    distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1

    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        np.resize([1, -1], n_languages)[:, None], ceil(10 * log2(n_languages))
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _augment_with_excerpts(text: str) -> list[str]:
    middle = text.rfind(" ", 0, len(text) // 2) + 1
    return [
        text,
        *(text[middle : middle + size].rsplit(" ", 1)[0] for size in _EXCERPT_CHARS),
    ]


def _extract_ngram_features(text: str) -> np.ndarray:
    """Return hashed character n-gram features, weighted by sqrt(count) and L2-normalized."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_separator = (codes < 128) & ((codes < ord("a")) | (codes > ord("z")))
    codes = np.where(is_separator, np.uint32(32), codes)[
        np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    ]

    ngram_hashes = []
    rolling_hash = np.ones(len(codes) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        rolling_hash = (rolling_hash[:-1] ^ codes[offset:]) * np.uint32(0x9E3779B1)
        ngram_hashes.append(rolling_hash)
    buckets, counts = np.unique(
        np.concatenate(ngram_hashes) >> 32 - _BUCKET_BITS, return_counts=True
    )

    features = np.empty(len(buckets), _NGRAM_DTYPE)
    features["bucket"], features["weight"] = buckets, np.sqrt(counts / counts.sum())
    return features


def _train_bit_classifiers(
    examples: Sequence[tuple[int, np.ndarray]], codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit all bit classifiers with AdaGrad and return the decoding weights and classifier weights.

    Decoding weights are per-bit accuracies, normalized per language. They are measured in the
    first epoch, on each example before it is trained on.
    """
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    squared_grad_sum = np.full((len(weights), 1), 0.01, np.float32)
    correct_counts = np.ones(codewords.shape)
    for epoch in range(_EPOCHS if codewords.size else 0):
        for language, features in examples:
            buckets = features["bucket"]
            bits = codewords[language]
            signed_margins = bits * (features["weight"] @ weights[buckets])
            correct_counts[language] += (epoch == 0) & (signed_margins > 0)
            error = bits * np.exp(-np.logaddexp(0, signed_margins))
            values = features["weight"][:, None]
            squared_grad_sum[buckets] += values**2 * np.mean(error**2)
            weights[buckets] += (
                values / np.sqrt(squared_grad_sum[buckets]) * (_LEARNING_RATE * error)
            )
    return correct_counts / correct_counts.sum(axis=1, keepdims=True), weights
