"""Joins between a large and a small table that avoid shuffling the large one where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    unix_date,
    width_bucket,
)
from pyspark.sql.types import DateType

from playledger.sources.scratch import stage

# Roughly 100 MB for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

# A batch's keys are pushed down as up to this many ranges. Nearly adjacent ranges are merged.
_KEY_RANGES = 64
_NEGLIGIBLE_GAP = 1 / 1_024


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `MAX_BROADCAST_ROWS` rows.

    Intended for derived DataFrames, whose size Spark overestimates. Triggers a count unless the
    row count is passed as `size`.
    """
    size = df.count() if size is None else size
    return broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def skew_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `left` with `right`, staying parallel when either side has a skewed key.

    The right side is reduced to its distinct keys. These are staged, because Spark can split a
    skewed join only if neither side comes directly from an aggregation on the join key.
    """
    return left.join(stage(right.select(*keys).distinct()), list(keys), "left_anti")


def matching_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `existing` whose keys appear in `batch`, which is read multiple times.

    The first key must be an integer or a date. The batch's ranges of that key are pushed down as a
    predicate, so the Parquet scan skips the rows between them.
    """
    first_key = col(keys[0])
    is_date = batch.schema[keys[0]].dataType == DateType()
    numeric_key = unix_date(first_key) if is_date else first_key
    batch_size, min_key, max_key = batch.agg(
        count("*"), F.min(numeric_key), F.max(numeric_key)
    ).first()
    if min_key is None:
        return existing.limit(0)

    # Use many narrow ranges: a few old outlier keys would make a single range span the table.
    bucket = width_bucket(
        numeric_key.cast("double"), lit(min_key), lit(max_key), _KEY_RANGES
    )
    bucket_bounds = (
        batch.where(first_key.isNotNull())
        .groupBy(bucket)
        .agg(F.min(numeric_key), F.max(numeric_key))
    )
    ranges = []
    for start, end in sorted(row[1:] for row in bucket_bounds.collect()):
        if (
            ranges
            and start - ranges[-1][1] <= 1 + (max_key - min_key) * _NEGLIGIBLE_GAP
        ):
            start = ranges.pop()[0]
        ranges.append((start, end))
    literal = "date_from_unix_date({})" if is_date else "{}L"
    range_filter = expr(
        _build_range_predicate(
            f"`{keys[0]}` >= {literal} AND `{keys[0]}` <= {literal}", ranges
        )
    )

    batch_keys = broadcast_if_small(batch.select(*keys).distinct(), batch_size)
    return existing.where(range_filter).join(batch_keys, list(keys), "left_semi")


def filter_new_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose keys are not in `existing`."""
    new_rows = batch.join(matching_rows(existing, batch, keys), list(keys), "left_anti")
    return new_rows.select(*batch.columns)


def find_existing_ids(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch ids already in `existing`. New ids fall outside the stored files' ranges."""
    return matching_rows(existing.select(key), batch, [key])


def _build_range_predicate(template: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate matching any of the sorted ranges, nested to limit comparisons."""
    bounds_check = template.format(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    if not mid:
        return bounds_check
    return f"{bounds_check} AND ({_build_range_predicate(template, ranges[:mid])} OR {_build_range_predicate(template, ranges[mid:])})"
