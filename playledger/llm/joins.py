"""Join per-group results back to the rows of a corpus, handling skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from playledger.functions.columns import sum_or_zero
from playledger.sources.scratch import stage

# Table size is measured as JSON, which approximates in-memory size and counts long keys in full.
MAX_BROADCAST_BYTES = 64 << 20

_HOT_KEYS = 4_096


def lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add the matching `lookup_df` row as the struct column `name`, using a null-safe left join.

    `lookup_df` must be staged and have one row per `key`, with `n_rows` giving the number of rows
    that share it. A small lookup table is broadcast. Otherwise only its hot keys are broadcast,
    and the remaining keys, each covering at most 1/4,096 of the rows, use a shuffle join.
    """
    entries_df = lookup_df.select(struct("*").alias(name))
    join_condition = key.eqNullSafe(col(name)["key"])
    (size_bytes,) = entries_df.agg(sum_or_zero(octet_length(to_json(name)))).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(entries_df), join_condition, "left")

    hot_keys_df = broadcast(
        stage(entries_df.orderBy(col(name)["n_rows"].desc()).limit(_HOT_KEYS))
    )
    non_skewed_df = df.join(hot_keys_df, join_condition, "left_anti").join(
        entries_df, join_condition, "left"
    )
    return df.join(hot_keys_df, join_condition).union(non_skewed_df)
