"""As-of (point-in-time) join: match each row to the version of its key valid at its timestamp."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lead, lit, struct

from playledger.operators.lookup import MAX_BROADCAST_ROWS
from playledger.operators.ordered import nearest, group_and_sort
from playledger.operators.rows import union_by_name

# The broadcast join checks every version of a row's key, so it requires few versions per key.
MAX_VERSIONS_TO_TRY = 16

_POSITION = ("_time", "_is_row", "_id")


class TimeKey(NamedTuple):
    """The columns that order rows chronologically: a timestamp and a tiebreaker id."""

    time: str
    id: str


def as_of_join(
    df: DataFrame,
    as_of: TimeKey,
    versions: DataFrame,
    valid_from: TimeKey,
    key: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest version at or before its timestamp.

    Adds all version columns except the join key and timestamp. A key may have one version with a
    null timestamp, which is treated as its initial version. No rows are dropped or duplicated.

    `versions` is counted first, so it should be stored or staged. A small table is broadcast to
    avoid shuffling `df`. Otherwise both sides are unioned and sorted, which scales linearly even
    for a key with many rows and versions; `like` then substitutes for `df`, as in `group_and_sort`.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, valid_from.time)
    ]
    num_versions, max_per_key = (
        versions.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not num_versions or (
        num_versions <= MAX_BROADCAST_ROWS and max_per_key <= MAX_VERSIONS_TO_TRY
    ):
        joined = _broadcast_as_of_join(df, as_of, versions, valid_from, key, value_cols)
    else:
        joined = _union_as_of_join(
            df, as_of, versions, valid_from, key, value_cols, like
        )
    return joined.select(*df.columns, "_version.*")


def _broadcast_as_of_join(
    df: DataFrame,
    as_of: TimeKey,
    versions: DataFrame,
    valid_from: TimeKey,
    key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    intervals = versions.select(
        col(key).alias("_key"),
        col(valid_from.time).alias("_from"),
        lead(valid_from.time)
        .over(Window.partitionBy(key).orderBy(*valid_from))
        .alias("_until"),
        struct(*value_cols).alias("_version"),
    )
    time = col(as_of.time)
    start = col("_from")
    end = col("_until")
    in_interval = (start.isNull() | (start <= time)) & (end.isNull() | (time < end))
    return df.join(
        broadcast(intervals), (col(key) == col("_key")) & in_interval, "left"
    )


def _union_as_of_join(
    df: DataFrame,
    as_of: TimeKey,
    versions: DataFrame,
    valid_from: TimeKey,
    key: str,
    value_cols: Sequence[str],
    like: DataFrame | None,
) -> DataFrame:
    def add_sort_keys(frame: DataFrame, time_key: TimeKey, is_row: bool) -> DataFrame:
        """Add sort keys that order versions before rows with the same timestamp."""
        sort_keys = (col(time_key.time), lit(is_row), col(time_key.id))
        return frame.withColumns(dict(zip(_POSITION, sort_keys)))

    version = struct(*value_cols).alias("_new")
    changes = add_sort_keys(versions, valid_from, False).select(
        key, *_POSITION, version
    )
    unioned = union_by_name([add_sort_keys(df, as_of, True), changes])
    unioned_like = (
        None
        if like is None
        else union_by_name([add_sort_keys(like, as_of, True), changes])
    )
    forward_filled = group_and_sort(unioned, [key], _POSITION, unioned_like).earlier(
        _version=nearest("_new")
    )
    return forward_filled.rows.where("_is_row")
