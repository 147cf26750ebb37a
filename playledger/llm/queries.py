"""Queries that run each training-data operator on its full dataset in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from playledger.llm import language, mixing, packing, pu_quality, simhash, vector_search
from playledger.llm.columns import word_count
from playledger.llm.host_rules import evaluate_documents
from playledger.llm.joins import lookup_join
from playledger.llm.pii.detector import detect_personal_data
from playledger.llm.pii.labelers import FORMAT_PATTERNS, is_certain
from playledger.llm.pii.spans import format_spans
from playledger.llm.tables import read_dataset
from playledger.llm.text_density import extract_main_text
from playledger.llm.tokens import load_default_encoder
from playledger.llm.training import fold
from playledger.operators.lookup import broadcast_if_small
from playledger.sources.scratch import stage


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_dataset(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of training."""
    docs = read_dataset(spark, data_dir, "documents").withColumn(
        "held_out", fold("doc_id", 4) == 2
    )
    model = language.fit_language_model(docs.where(~col("held_out")))
    texts = docs.select("doc_id", "held_out", "text")
    return language.identify_languages(texts, model).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a positive-unlabelled model, with a third held out of training."""
    docs = read_dataset(spark, data_dir, "documents").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text"
    )
    train_df = docs.where(~col("held_out"))
    positive_ids = (
        read_dataset(spark, data_dir, "labels")
        .where(col("quality") == 1)
        .select("doc_id")
    )
    positive_df = train_df.join(broadcast_if_small(positive_ids), "doc_id", "left_semi")
    model = pu_quality.fit_quality_model(positive_df, train_df)
    return pu_quality.score_quality(docs, model).drop("text")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and rule results for every document.

    `kept` flags documents that pass the rules and whose host is not blocked. `base_failed` flags
    documents that are too short or too repetitive.
    """
    evaluated = evaluate_documents(read_dataset(spark, data_dir, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_blocked"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_dataset(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind and a hash of the `is_certain` spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return detect_personal_data(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, FORMAT_PATTERNS),
        sha2(format_spans(F.filter("spans", is_certain)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words sampled per document, using round-robin source weights 1, 2, 3."""
    docs = read_dataset(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = mixing.compute_capped_targets(
        mixing.assign_round_robin_weights(doc_sizes, "source", "size")
    )
    mixed = mixing.plan_mix(
        doc_sizes, targets, array("source"), "size", seed=seed
    ).apply(doc_sizes)
    n_copies = size("serves")
    targets_by_source = targets.withColumnRenamed("source", "key")
    return lookup_join(mixed, col("source"), targets_by_source, "own").select(
        *("doc_id", "size", "own.source_size", "own.target"),
        (col("size") * n_copies).alias("taken"),
        n_copies.alias("copies"),
        "source",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    docs = read_dataset(spark, data_dir, "documents")
    sequences = packing.pack_documents(docs, load_default_encoder(tokenizer_dir))
    return packing.list_pieces(sequences).drop("ids")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `query_every`."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return vector_search.nearest_neighbours(
        vector_search.build_index(vectors), queries, k
    )
