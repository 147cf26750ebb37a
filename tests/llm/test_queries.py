"""Compare each query with a reference implementation on the full sample corpus."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playledger.llm import queries
from playledger.llm.duckdb_sql import HOST_QUALITY_RULES
from tests.llm.support import records
from tests.llm.test_packing import get_reference_token_ids, get_tokenizer_path
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from tests.llm.test_simhash import compute_reference_simhash, find_reference_components
from tests.support import assert_results_equal, to_sorted_tuples


@pytest.fixture(scope="module")
def docs(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def test_quality_rules(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(HOST_QUALITY_RULES).to_arrow_table()
    assert_results_equal(queries.host_quality_rules(spark, sample_dir), expected)


def test_simhash_groups(spark, sample_dir, docs):
    fingerprints = {
        doc_id: compute_reference_simhash(row["text"])
        for doc_id, row in sorted(docs.items())
    }
    components = find_reference_components(set(fingerprints.values()))
    assert to_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == [
        (
            doc_id,
            f"{bits % 2**64:016x}",
            next(i for i in fingerprints if fingerprints[i] in components[bits]),
        )
        for doc_id, bits in fingerprints.items()
    ]


def test_personal_data_spans(spark, sample_dir, docs):
    actual = records(queries.personal_data_spans(spark, sample_dir))
    assert len(actual) == len(docs)
    for row in actual:
        text = docs[row["doc_id"]]["text"]
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9]", text) or row["spans"] == ""


def test_source_mix(spark, sample_dir, docs):
    mix_pdf = (
        queries.source_mix(spark, sample_dir).toArrow().to_pandas().set_index("doc_id")
    )
    assert mix_pdf["size"].to_dict() == {
        doc_id: len(row["text"].split()) for doc_id, row in docs.items()
    }
    assert mix_pdf.taken.between(0, 3 * mix_pdf["size"]).all()
    weights = np.resize([1, 2, 3], mix_pdf.source.nunique())
    for weight, (_, source_pdf) in zip(weights, mix_pdf.groupby("source")):
        target = mix_pdf["size"].sum() * weight / weights.sum()
        assert source_pdf.target.tolist() == pytest.approx([target] * len(source_pdf))
        assert set(source_pdf.source_size) == {source_pdf["size"].sum()}
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2 + 1


def test_packed_pieces(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    ids_by_doc = {
        doc_id: get_reference_token_ids(tokenizer, row["text"])
        for doc_id, row in docs.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, num_tokens, sequence_id, _ in to_sorted_tuples(
        queries.packed_pieces(spark, sample_dir)
    ):
        assert (start, num_tokens) == (doc_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_lengths[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        max(sequence_lengths.values())
        == 4_096
        > 4_096 * len(sequence_lengths) - sequence_lengths.total()
    )


def test_embedding_neighbours(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vec_ids, embeddings = table["vec_id"].to_numpy(), np.array(
        table["embedding"].to_pylist()
    )
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    expected = {
        (vec_ids[query_index], neighbour_id)
        for query_index in np.flatnonzero(vec_ids % 50 == 0)
        for neighbour_id in vec_ids[
            np.argsort(-embeddings @ embeddings[query_index])[1:6]
        ]
    }
    actual = set(
        to_sorted_tuples(
            queries.embedding_neighbours(spark, large_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )
