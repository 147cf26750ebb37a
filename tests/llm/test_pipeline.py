"""Tests for the corpus pipeline. The email address is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playledger.cli import public_functions
from playledger.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schemas = {
        "documents": documents(spark, []).toArrow().schema,
        "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
        "pages": pa.schema({"page_id": "int64", "url": "string", "html": "string"}),
        "embeddings": pa.schema(
            {"vec_id": "int64", "embedding": pa.list_(pa.float32())}
        ),
    }
    for name, schema in schemas.items():
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = [(n, generate_text(n, 300), "abc"[n % 3]) for n in range(30)]
    rows += [(40, "too short", "a"), (41, rows[1][1], "b")]
    rows.append((42, f"{generate_text(42)} ann@example.com", "c"))
    docs_df = documents(spark, rows)
    stage_outputs = []
    for name, apply_stage in corpus_pipeline.STAGES:
        apply_stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(records(docs_df))
    filtered, deduplicated, masked, mixed, pieces = stage_outputs

    assert all(tuple(output[0]) == DOCUMENT_COLUMNS for output in stage_outputs[:-1])
    assert {row["doc_id"] for row in filtered} == {*range(30), 41, 42}
    assert {row["doc_id"] for row in deduplicated} == {*range(30), 42}
    expected_texts = {
        n: text.replace("ann@example.com", "[EMAIL]") for n, text, _ in rows
    }
    assert all(
        (r["text"], r["n_chars"]) == (expected_texts[r["doc_id"]], len(r["text"]))
        for r in masked
    )
    for weight, source in enumerate("abc", 1):
        num_words = sum(
            len(row["text"].split()) for row in mixed if row["source"] == source
        )
        assert num_words == pytest.approx(9_060 * weight / 6, abs=150)
    packed_counts = Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
    assert packed_counts == Counter(row["doc_id"] for row in mixed)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = records(dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)))
    assert 8 in {row["doc_id"] for row in result}
    assert name == "packing" or tuple(result[0]) == DOCUMENT_COLUMNS


@pytest.mark.parametrize(
    "query", [*public_functions("llm.queries").values(), corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
