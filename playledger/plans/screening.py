"""Validate feed records and conform the valid ones to the target table's schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from playledger.functions.bands import first_match
from playledger.functions.times import round_to_second, shift_time
from playledger.operators.rows import first_per_key, last_per_key
from playledger.quality.constraints import applicable_limits, required_columns
from playledger.sources.schemas import SESSIONS, TIMESTAMP_NTZ, FeedSpec, TableSpec

# Rejection reasons. A row is assigned the first one that applies.
MISSING_VALUE = "missing_value"
OVER_LIMIT = "over_limit"
UNKNOWN_PARENT = "unknown_parent"


def screen(
    df: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Validate rows against `spec`, adding `reason` and `faulty_column` (null for valid rows)."""
    cols_with_defaults = {
        column.name for column in spec.columns if column.default is not None
    }
    checks = [
        (col(name).isNull(), MISSING_VALUE, name)
        for name in required_columns(df, spec)
        if name not in cols_with_defaults
    ]
    checks += [
        (limit.broken, OVER_LIMIT, limit.column)
        for limit in applicable_limits(df, spec)
    ]
    joined = df
    for parent in spec.parents:
        match_col = f"_in_{parent.name}"
        parent_keys = parents[parent].select(parent.key, lit(True).alias(match_col))
        joined = joined.join(parent_keys, parent.key, "left")
        checks.append(
            (isnotnull(parent.key) & isnull(match_col), UNKNOWN_PARENT, parent.key)
        )
    return joined.select(
        *df.columns,
        first_match((failed, reason) for failed, reason, _ in checks).alias("reason"),
        first_match((failed, column) for failed, _, column in checks).alias(
            "faulty_column"
        ),
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the distinct records that failed validation."""
    return validated.where(col("reason").isNotNull()).distinct()


def deduplicate_valid_records(validated: DataFrame, feed: FeedSpec) -> DataFrame:
    """Keep the first or last valid record per key, depending on the feed.

    An invalid record never supersedes a valid one.
    """
    valid = validated.where(col("reason").isNull()).drop("reason", "faulty_column")
    deduplicate = first_per_key if feed.first_delivery_wins else last_per_key
    return deduplicate(valid, [feed.table.key], ["feed_id"])


def to_table_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Normalise valid records and conform them to the table schema, dropping extra columns."""
    return spec.conform(normalise_values(valid, spec))


def normalise_values(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast valid records to the declared types, round timestamps to seconds and fill defaults."""
    input_cols = [column for column in spec.columns if column.name in valid.columns]
    normalised = valid.withColumns(
        {c.name: col(c.name).cast(c.type) for c in input_cols}
        | {
            c.name: round_to_second(c.name)
            for c in input_cols
            if c.type == TIMESTAMP_NTZ
        }
        | {
            c.name: coalesce(c.name, lit(c.default))
            for c in input_cols
            if c.default is not None
        }
    )
    if spec == SESSIONS and "session_end" not in valid.columns:
        session_end = shift_time(
            "session_start", "second", col("session_duration_seconds")
        )
        normalised = normalised.withColumn("session_end", session_end)
    return normalised
