"""Train a PII span classifier on the labelers' votes over a corpus, and apply it.

Training counts the feature vectors of all candidates in one aggregation. Inference is a column
expression, so neither step shuffles document text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from playledger.functions.columns import ColumnOrName
from playledger.llm.columns import sanitize_utf8, let, prefix_scan
from playledger.llm.pii.label_model import estimate_reliabilities, fit_classifier
from playledger.llm.pii.labelers import (
    FEATURES,
    KINDS,
    LABELERS,
    candidates,
    features,
    is_certain,
)
from playledger.llm.pii.spans import mask

THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the logistic classifier trained from them."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    bias: float

    def score(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights = lit([self.weights[name] for name in FEATURES])
        terms = zip_with(features(span), weights, lambda value, weight: value * weight)
        margin = aggregate(terms, lit(self.bias), lambda acc, term: acc + term)
        return 1 / (1 + exp(-margin))

    def spans(self, text: ColumnOrName, threshold: float = THRESHOLD) -> Column:
        """Return the PII spans (`start`, `end`, `kind`, `score`), ordered by start and kind.

        Validated emails, IP addresses, card numbers and phone numbers are always kept with score
        1, even if they overlap. Other candidates must meet the threshold and are dropped if an
        earlier span contains them. Null text has no spans, and invalid UTF-8 is read as U+FFFD.
        """

        def score_span(span: Column) -> Column:
            return struct(
                span["start"].alias("start"),
                array_position(lit(list(KINDS)), span["kind"]).alias("precedence"),
                span["end"].alias("end"),
                span["kind"].alias("kind"),
                when(is_certain(span), 1.0).otherwise(self.score(span)).alias("score"),
            )

        def drop_nested(spans: Column, max_ends: Column) -> Column:
            def should_keep(span: Column, idx: Column) -> Column:
                return (
                    is_certain(span)
                    | (idx == 0)
                    | (span["end"] > get(max_ends, idx - 1))
                )

            return transform(
                F.filter(spans, should_keep), lambda span: span.dropFields("precedence")
            )

        scored_spans = transform(let(sanitize_utf8(text), candidates), score_span)
        return let(
            sort_array(F.filter(scored_spans, lambda span: span["score"] >= threshold)),
            lambda spans: let(
                prefix_scan(spans["end"], greatest),
                lambda ends: drop_nested(spans, ends),
            ),
        )


def fit_span_model(docs: DataFrame, text: ColumnOrName = "text") -> SpanModel:
    """Fit a model on every candidate span in the corpus, including those in duplicate rows.

    Each labeler votes one way or abstains, so at most 2^7 x 8 x 2^5 distinct feature vectors are
    collected to the driver. With no candidates, the model falls back to a weighted vote.
    """
    features_col = explode(
        transform(let(sanitize_utf8(text), candidates), features)
    ).alias("features")
    count_rows = sorted(docs.select(features_col).groupBy("features").count().collect())
    feature_matrix = np.array([row[0] for row in count_rows], float).reshape(
        -1, len(FEATURES)
    )
    counts = np.array([row[1] for row in count_rows], float)

    reliability = estimate_reliabilities(feature_matrix[:, : len(LABELERS)], counts)
    weights, bias = fit_classifier(feature_matrix, counts, reliability)
    return SpanModel(
        dict(zip(LABELERS, reliability.tolist())),
        dict(zip(FEATURES, weights.tolist())),
        bias,
    )


def detect_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    threshold: float = THRESHOLD,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add `spans` (see `SpanModel.spans`) to every row, fitting a model unless one is given.

    Identical texts get identical spans, regardless of the other columns.
    """
    model = model or fit_span_model(docs, text)
    # Wrap in a generator so that Catalyst cannot inline the expression and re-evaluate it per use.
    return docs.withColumn("spans", explode(array(model.spans(text, threshold))))


def mask_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Null text stays null."""
    model = model or fit_span_model(docs, text)
    masked = let(model.spans(text, threshold), lambda spans: mask(col(text), spans))
    return docs.withColumn(text, explode(array(masked)))
