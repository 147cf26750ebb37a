"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result
is checkpointed to shared storage so that a downstream failure does not trigger recomputation.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, length

from playledger.llm.columns import word_count
from playledger.llm.host_rules import drop_rejected
from playledger.llm.mixing import (
    compute_capped_targets,
    plan_mix,
    assign_round_robin_weights,
)
from playledger.llm.packing import list_pieces, pack_documents
from playledger.llm.pii.detector import mask_personal_data
from playledger.llm.simhash import drop_near_duplicates
from playledger.llm.tables import DOCUMENT_COLUMNS, read_dataset
from playledger.llm.tokens import load_default_encoder
from playledger.session import build_session
from playledger.sources.scratch import new_scratch_path, stage, work_sets


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have null text, or come from a blocked source."""
    return drop_rejected(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    masked_df = mask_personal_data(docs.select(*DOCUMENT_COLUMNS))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each zero to three times.

    Sources, including null, are assigned weights 1, 2 and 3 in round-robin order. The total word
    budget equals the input word count.
    """
    sizes_df = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = compute_capped_targets(
        assign_round_robin_weights(sizes_df, "source", "size")
    )
    mix_plan = plan_mix(sizes_df, targets, array("source"), "size")
    mixed_df = mix_plan.apply(docs.select(*DOCUMENT_COLUMNS))
    return mixed_df.withColumn("serves", explode("serves")).drop("serves")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the sequence segments with their IDs."""
    return list_pieces(pack_documents(docs, load_default_encoder()))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_pii),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_dataset(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        with work_sets():
            apply_stage(spark, docs, sf_dir).write.parquet(
                f"{scratch_dir}/{stage_name}"
            )
        docs = spark.read.parquet(f"{scratch_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
