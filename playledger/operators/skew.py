"""Detect groups that are too large for one task and compute their split points.

A hot key can account for a large share of a table, such as the guest account among users or a
looping device among sessions. A window over such a key would run in a single task. A small sample
identifies the oversized groups and provides points that divide each into roughly equal splits, in
sort order. The points cover the full sort key, so rows sharing a timestamp are split as well.

The sample only affects partitioning. Any choice of split points gives the same results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from playledger.sources.scratch import stage

SPLIT_COLUMN = "_piece"

# Groups below about this many rows are not split. The session setting overrides the default.
MIN_SPLIT_ROWS_SETTING = "spark.playledger.minPieceRows"
_MIN_SPLIT_ROWS = 75_000

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 65_536
_SAMPLES_PER_SPLIT = 16


@dataclass(frozen=True)
class SplitPoints:
    """Split boundaries for oversized groups: at most `2 * _MAX_SPLITS`, regardless of input size.

    `points` are JSON records of the key and sort columns, in ascending order.
    """

    keys: Sequence[str]
    point_type: StructType
    points: Sequence[str]
    group_hashes: frozenset[int]

    def covers(self) -> Column:
        """Return a predicate for the rows that belong to an oversized group."""
        return _group_hash(self.keys).isin(*self.group_hashes)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `SPLIT_COLUMN`: the number of points at or before a row; null for unsplit groups."""
        at_or_after = lit(True)
        for name in reversed(self.point_type.names):
            value = col(name)
            boundary = col("_point")[name]
            at_or_after = when(value.eqNullSafe(boundary), at_or_after).otherwise(
                boundary.isNull() | (value > boundary)
            )
        next_index = col(SPLIT_COLUMN) * 2 + when(
            isnotnull("_point") & at_or_after, 1
        ).otherwise(0)

        # Binary search that resolves one bit per projection, so it stays within codegen.
        df = df.withColumn(SPLIT_COLUMN, when(self.covers(), 0))
        for bit in reversed(range(len(self.points).bit_length())):
            midpoints = self._literal(self.points[2**bit - 1 :: 2 ** (bit + 1)])
            df = df.withColumn("_point", get(midpoints, SPLIT_COLUMN)).withColumn(
                SPLIT_COLUMN, next_index
            )
        return df.drop("_point")

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return the group key and split index on either side of each split point."""
        points = posexplode(self._literal(self.points)).alias("below", "point")
        return (
            spark.range(0, 1, 1, 1)
            .select(points)
            .select(
                *(col("point")[key].alias(key) for key in self.keys),
                explode(array("below", col("below") + 1)).alias(SPLIT_COLUMN),
            )
        )

    def _literal(self, points: Sequence[str]) -> Column:
        json_array = lit(f"[{','.join(points)}]")
        return from_json(json_array, ArrayType(self.point_type), {"mode": "FAILFAST"})


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SplitPoints | None:
    """Return split points for the oversized groups in `df`, or None if there are none.

    Scans `keys` and `order` once, without a shuffle. The initial sample is dense enough for the
    minimum split size, and is downsampled if its row count shows that splits must be larger.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_splits = min(_SPLITS_PER_PARTITION * num_partitions, _MAX_SPLITS)
    min_split_rows = int(conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS)))
    sort_keys_df = df.select(*keys, *order)
    initial_sample = stage(
        sort_keys_df.sample(min(1.0, _SAMPLES_PER_SPLIT / min_split_rows), seed=0)
    )
    sample_count = initial_sample.count()
    if sample_count <= _SAMPLES_PER_SPLIT:
        return None

    sample_rows = (
        initial_sample.sample(
            min(1.0, _SAMPLES_PER_SPLIT * max_splits / sample_count), seed=1
        )
        .orderBy(*keys, *order)
        .limit(2 * _SAMPLES_PER_SPLIT * max_splits)
        .select(_group_hash(keys).alias("group"), to_json(struct("*")).alias("point"))
        .collect()
    )
    boundary_rows = [
        row
        for _, group_rows in groupby(sample_rows, key=lambda row: row.group)
        for row in list(group_rows)[_SAMPLES_PER_SPLIT::_SAMPLES_PER_SPLIT]
    ]
    if not boundary_rows:
        return None
    group_hashes, points = zip(*boundary_rows)
    return SplitPoints(keys, sort_keys_df.schema, points, frozenset(group_hashes))


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)
