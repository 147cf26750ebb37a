"""Tests for invalid UTF-8 in crawled text. The corrupted texts and addresses are synthetic."""

import pytest
from pyspark.sql.functions import unhex

from playledger.llm.language import fit_language_model, identify_languages
from playledger.llm.pii.detector import mask_personal_data
from playledger.llm.pu_quality import fit_quality_model, score_quality
from playledger.llm.text_density import extract_main_text
from tests.llm.support import documents, generate_text
from tests.support import to_sorted_tuples


def make_docs_from_bytes(spark, *texts):
    hex_df = documents(spark, enumerate(text.hex() for text in texts))
    return hex_df.withColumn("text", unhex("text").cast("string"))


@pytest.fixture
def broken_and_repaired(spark):
    invalid_utf8 = b"caf\xe9 \xff " + generate_text(0).encode()
    return make_docs_from_bytes(
        spark, invalid_utf8, invalid_utf8.decode(errors="replace").encode()
    )


def test_text_extraction_handles_invalid_utf8(spark):
    pages_df = make_docs_from_bytes(
        spark, b"<article><p>Caf\xe9 au lait.</p></article>"
    )
    assert to_sorted_tuples(extract_main_text(pages_df, "text"), "text") == [
        ("Caf\ufffd au lait.",)
    ]


def test_language_model_fits_and_predicts_on_invalid_utf8(broken_and_repaired):
    model = fit_language_model(broken_and_repaired)
    assert (
        to_sorted_tuples(identify_languages(broken_and_repaired, model), "lang_pred")
        == [("en",)] * 2
    )


def test_invalid_and_repaired_text_have_equal_quality_scores(broken_and_repaired):
    model = fit_quality_model(broken_and_repaired, broken_and_repaired)
    invalid_score, repaired_score = to_sorted_tuples(
        score_quality(broken_and_repaired, model), "score"
    )
    assert invalid_score == repaired_score


def test_masking_preserves_text_around_invalid_bytes(spark):
    docs_df = make_docs_from_bytes(
        spark, b"caf\xe9 \xf0 of ann@example.com is open late"
    )
    expected = "caf\ufffd \ufffd of [EMAIL] is open late"
    assert to_sorted_tuples(mask_personal_data(docs_df), "text") == [(expected,)]
