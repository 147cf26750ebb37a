"""Tests for the language and quality classifiers. The languages and junk texts are synthetic."""

import random

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    identify_languages,
)
from playledger.llm.pu_quality import fit_features, fit_quality_model, score_quality
from playledger.llm.tables import read_dataset
from playledger.llm.training import balanced_sample
from playledger.sources.readers import inline_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


def generate_synthetic_text(language, seed, num_words=40):
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=2))
        for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = (
        [(f"text {n}", "common") for n in range(2_000)]
        + [("one", "rare")] * 5
        + [("x", None)]
    )
    examples_df = inline_table(spark, rows, "text string, label string")
    sample = to_sorted_tuples(balanced_sample(examples_df, 100), "text", "label")
    assert 30 < len(sample) <= 100 and sample.count(("one", "rare")) == 1
    assert sample == to_sorted_tuples(
        balanced_sample(examples_df.repartition(3), 100), "text", "label"
    )


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_corrects_bit_errors(languages):
    codebook = build_codebook(languages)
    min_distance = min(
        np.sum(a != b) for i, a in enumerate(codebook) for b in codebook[:i]
    )
    model = LanguageModel(
        range(languages), codebook, np.full(codebook.shape, 1 / codebook.shape[1]), None
    )
    assert min_distance >= 4
    for language, codeword in enumerate(codebook):
        corrupted = np.where(
            np.arange(len(codeword)) < (min_distance - 1) // 2, -codeword, codeword
        )
        assert model.chances(3.0 * corrupted).argmax() == language


def test_identifies_languages_in_monolingual_mixed_and_edge_case_text(spark):
    languages = [f"l{i}" for i in range(9)]
    rows = [
        (generate_synthetic_text(lang, seed), lang)
        for lang in languages
        for seed in range(25)
    ]
    rows += [(None, "l0"), ("12 34", "digits"), ("unlabelled", None)]
    model = fit_language_model(
        add_conflicting_columns(inline_table(spark, rows, "text string, lang string"))
    )
    assert model.languages == languages

    def predict(rows):
        return records(
            identify_languages(
                add_conflicting_columns(documents(spark, rows)), model, 0.8
            )
        )

    monolingual = predict(
        [(i, generate_synthetic_text(lang, 99)) for i, lang in enumerate(languages)]
    )
    assert [(row["lang_pred"], row["ambiguous"]) for row in monolingual] == [
        (lang, False) for lang in languages
    ]
    even_mix, mostly_l2, *edge_cases = predict(
        [
            (
                0,
                f"{generate_synthetic_text('l1', 99)} {generate_synthetic_text('l2', 99)}",
            ),
            (
                0,
                f"{generate_synthetic_text('l1', 99, 500)} {generate_synthetic_text('l2', 99, 20_000)}",
            ),
            (0, "12 ... ²"),
            *make_edge_case_rows(),
        ]
    )
    assert even_mix["ambiguous"] and {even_mix["lang_pred"], even_mix["runner_up"]} == {
        "l1",
        "l2",
    }
    assert mostly_l2["lang_pred"] == "l2"
    assert [row["lang_pred"] == "und" for row in edge_cases] == [True] * 4 + [False] * 7
    assert all(0 <= row["score"] <= 1 for row in edge_cases)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    labels_df = read_dataset(spark, sample_dir, "documents")
    rows = to_sorted_tuples(
        predictions_df.join(labels_df, "doc_id"), "lang", "lang_pred"
    )
    assert (
        len(rows) > 200
        and np.mean([lang == predicted for lang, predicted in rows]) > 0.98
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_pu_learning_recovers_class_prior_and_decision_boundary(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4_000) < prior
    unlabelled = rng.normal(size=(4_000, 3)) + np.outer(~is_positive, [6, 0, -4])
    model = fit_features(rng.normal(size=(1_500, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert np.mean((model.chances(unlabelled) >= 0.5) == is_positive) > 0.97


def test_quality_model_learns_to_detect_junk_from_unlabelled_text(spark):
    def generate_junk(seed):
        return (
            generate_text(seed).replace(" ", "### ")
            if seed % 2
            else generate_text(seed, 5).upper() * 12
        )

    trusted_df = documents(
        spark, [(1, None), *((n, generate_text(n)) for n in range(1_500))]
    )
    unlabelled_df = documents(
        spark,
        [
            (n, generate_text(n) if n % 5 else generate_junk(n))
            for n in range(2_000, 5_000)
        ],
    )
    model = fit_quality_model(add_conflicting_columns(trusted_df), unlabelled_df)
    assert model.prior == pytest.approx(0.8, abs=0.07)

    rows = [
        (0, generate_junk(9_000)),
        (0, generate_junk(9_001)),
        *make_edge_case_rows(),
    ]
    scored = records(
        score_quality(add_conflicting_columns(documents(spark, rows)), model)
    )
    assert [row["predicted"] for row in scored[:5] + scored[6:10]] == [0] * 5 + [1] * 4
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).where("held_out")
    labels_df = read_dataset(spark, sample_dir, "labels")
    rows = to_sorted_tuples(
        predictions_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [predicted == label for quality, predicted in rows if quality == label]
            )
            > 0.9
        )
