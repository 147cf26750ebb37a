"""Copies of the fact tables laid out for lookups by key and time range.

Parquet has no secondary indexes, so each access path is a copy with its own sort order. It is
partitioned by week and hash bucket of the key, and a lookup reads only the partitions it needs.
Each partition is sorted by key and time, so Parquet statistics skip most of the remaining rows.
"""

import math
import zlib
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, crc32, lit

from playledger.functions.times import day_of, period_start, timestamp_literal
from playledger.operators.rows import union_by_name
from playledger.session import run_concurrently
from playledger.sources.readers import read_table
from playledger.sources.schemas import EVENTS, PLAN_HISTORY, SESSIONS, TableSpec
from playledger.sources.tables import Table

ROWS_PER_BUCKET = 2_000_000_000


@dataclass(frozen=True)
class AccessPath:
    """A layout of `table` optimized for lookups by `key` and `time` range."""

    table: TableSpec
    key: str
    time: str


ACCESS_PATHS = {
    "sessions_by_user": AccessPath(SESSIONS, "user_id", "session_start"),
    "history_by_user": AccessPath(PLAN_HISTORY, "user_id", "change_time"),
    "events_by_user": AccessPath(EVENTS, "user_id", "event_time"),
    "events_by_session": AccessPath(EVENTS, "session_id", "event_time"),
    "events_by_type": AccessPath(EVENTS, "event_type", "event_time"),
}


@dataclass(frozen=True)
class AccessPathStore:
    """The table copies for all `ACCESS_PATHS`, stored under `location`."""

    spark: SparkSession
    location: str

    def write(self, data_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
        """Write all access paths from a data folder or warehouse, overwriting existing copies."""

        def write_path(name: str) -> None:
            path = ACCESS_PATHS[name]
            source_df = read_table(self.spark, data_dir, path.table)
            num_buckets = max(1, math.ceil(source_df.count() / rows_per_bucket))
            bucket = crc32(col(path.key).cast("string")) % num_buckets
            partition = concat_ws(
                "_", period_start(path.time, "week"), bucket, lit(num_buckets)
            )
            # Range partitioning on the full sort key spreads a skewed key across tasks and files.
            sort_columns = ["part", path.key, path.time, path.table.key]
            # Spark pushes date filters down to Parquet statistics, but not timestamp_ntz filters.
            layout_df = source_df.withColumns(
                {"day": day_of(path.time), "part": partition}
            )
            clustered_df = layout_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
            self._table(name).replace(clustered_df, split_by="part")

        run_concurrently(self.spark, write_path, ACCESS_PATHS)

    def lookup(
        self, name: str, key: int | str, start: datetime, end: datetime
    ) -> DataFrame:
        """Return the rows for one key from `start` (inclusive) to `end` (exclusive)."""
        path = ACCESS_PATHS[name]
        table = self._table(name)

        def partition_matches(partition: str) -> bool:
            week, bucket, num_buckets = partition.split("_")
            in_range = (
                start.date() - timedelta(days=6)
                <= date.fromisoformat(week)
                <= end.date()
            )
            return in_range and zlib.crc32(str(key).encode()) % int(num_buckets) == int(
                bucket
            )

        time_col = col(path.time)
        return (
            table.read(only=set(filter(partition_matches, table.parts())))
            .where(
                (col(path.key) == key) & col("day").between(start.date(), end.date())
            )
            .where(
                (time_col >= timestamp_literal(start))
                & (time_col < timestamp_literal(end))
            )
            .drop("day")
        )

    def scan(self, name: str) -> DataFrame:
        """Return all rows of one access path."""
        return self._table(name).read().drop("day")

    def daily_summary(self) -> DataFrame:
        """Return the row count, distinct key count and time range per access path and day."""
        return union_by_name(
            self._table(name)
            .read()
            .groupBy(lit(name).alias("access_path"), "day")
            .agg(
                count("*").alias("row_count"),
                count_distinct(path.key).alias("key_count"),
                F.min(path.time).alias("first_time"),
                F.max(path.time).alias("last_time"),
            )
            for name, path in ACCESS_PATHS.items()
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")
