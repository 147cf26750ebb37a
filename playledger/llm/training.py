"""Sample training data for a text classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from playledger.functions.columns import ColumnOrName, as_column
from playledger.sources.scratch import stage

_HASH_RANGE = 2**53


def fold(key: ColumnOrName, num_folds: int) -> Column:
    """Assign a fold from 0 to `num_folds - 1`: the CRC-32 of the key string, modulo `num_folds`."""
    return crc32(as_column(key).cast("string").cast("binary")) % num_folds


def balanced_sample(examples: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to `max_rows` distinct (`text`, `label`) rows, roughly balanced across labels.

    Rare labels keep all their rows, and rows with nulls are dropped. Sampling uses a hash of the
    text, so duplicates count once and the result does not depend on partitioning. The added
    `priority` column gives a reproducible random order. The text column is scanned only once.
    """
    examples = examples.select("text", "label").where(isnotnull("label"))
    label_counts = examples.groupBy("label").count().collect()
    if not label_counts:
        return examples.withColumn("priority", lit(0.0))
    downsample_factors = map_from_arrays(
        lit([label for label, _ in label_counts]),
        lit(
            [max(1.0, size * len(label_counts) / max_rows) for _, size in label_counts]
        ),
    )
    uniform_hash = pmod(xxhash64(lit(seed), "text"), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = examples.withColumn(
        "priority", uniform_hash * downsample_factors[col("label")]
    )
    sampled = stage(sampled.where(isnotnull("text") & (col("priority") < 1)).distinct())

    # Sampling meets max_rows only in expectation; the exact cutoff needs just the priority column.
    ranked = sampled.select("priority").orderBy("priority").limit(max_rows + 1)
    count, max_priority = ranked.agg(F.count("*"), F.max("priority")).first()
    return sampled.where(col("priority") < (max_priority if count > max_rows else 1))
