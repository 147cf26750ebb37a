"""Tests for PII detection and masking. All names, numbers, addresses and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from playledger.llm.pii.detector import (
    detect_personal_data,
    fit_span_model,
    mask_personal_data,
)
from playledger.llm.pii.label_model import estimate_reliabilities, fit_classifier
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, to_sorted_tuples


def digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def luhn_checksum(value):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1]))
        % 10
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and luhn_checksum(v) == 0,
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}

MASKING_CASES = {
    "Write to ann@example.com or +1 (202) 555-0143.": "Write to [EMAIL] or [PHONE].",
    "🙂 4111 1111 1111 1111\ufeff🙂 from 10.0.0.1": "🙂 [CARD]\ufeff🙂 from [IP]",
    "a.10.0.0.1@example.com!": "[EMAIL]!",
    "Ask Dr. Maria Exampleton today.": "Ask Dr. [NAME] today.",
    "Please call 202-555-0143 soon.": "Please call [NUMBER] soon.",
    'token = "0a1b2c3d4e5f60718293a4b5"': 'token = "[SECRET]"',
    "They live at 12 Sample Street now.": "They live at [ADDRESS] now.",
}
NON_PII_TEXTS = [
    None,
    "",
    generate_text(1),
    "Licensed under the General Public License, version 3.",
    "See commit 0a1b2c3d4e5f60718293a4b5 of 2024-01-15, or order 5550143999.",
    "New York has 8000000 people and 999.1.1.1 is no address.",
]


def find_reference_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(documents(spark, enumerate([*MASKING_CASES, *NON_PII_TEXTS])))


def test_validated_formats_match_reference_patterns(spark, model):
    rng = random.Random(0)
    parts = [*"a@.+- (1é🙂\n", "@b.c", ".25", ".300", "10.0.0.1"]
    parts += ["4111111111111111", "+12025550143"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]
    detected_df = detect_personal_data(
        add_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    assert not re.search("Python|Arrow", get_physical_plan(detected_df))
    for row in records(detected_df):
        spans = [(s["kind"], s["start"], s["end"]) for s in row["spans"]]
        assert [s for s in spans if s[0] in REFERENCE_PATTERNS] == find_reference_spans(
            row["text"]
        )


def test_masking_replaces_only_pii(spark, model):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "x@" + "-" * 100_000,
    ]
    unchanged_texts = [
        *NON_PII_TEXTS,
        *long_runs,
        *(row[1] for row in make_edge_case_rows()),
    ]
    cases = MASKING_CASES | {
        "a@b.c " * 20_000: "[EMAIL] " * 20_000,
        "x@y" + ".z" * 50_000: "[EMAIL]",
    }
    docs_df = add_conflicting_columns(
        documents(spark, enumerate([*cases, *unchanged_texts]))
    )
    masked_df = mask_personal_data(docs_df, model)
    assert masked_df.columns == docs_df.columns
    assert to_sorted_tuples(masked_df, "doc_id", "text") == list(
        enumerate([*cases.values(), *unchanged_texts])
    )


def test_label_model_recovers_reliabilities_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.6, 0.55, 0.55])
    num_samples = 20_000
    labels = rng.choice([-1, 1], num_samples)
    votes = labels[:, None] * np.where(
        rng.random((num_samples, 5)) < true_reliabilities, 1, -1
    )
    votes *= rng.random((num_samples, 5)) < 0.8
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    reliabilities = estimate_reliabilities(vote_patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.03)
    weights, bias = fit_classifier(vote_patterns, counts, reliabilities)
    majority_accuracy = np.mean((votes.sum(axis=1) > 0) == (labels > 0))
    assert (
        np.mean((votes @ weights + bias > 0) == (labels > 0)) > majority_accuracy + 0.05
    )
