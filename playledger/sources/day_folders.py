"""Partition data by day so that reports scan only the days they need.

Spark does not push `timestamp_ntz` predicates down to Parquet statistics, so a timestamp filter
alone skips no data, regardless of how the files are sorted.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from playledger.functions.times import day_of
from playledger.sources.files import Folder

DayFilter = Callable[[date], bool]

_DAY_COLUMN = "day"


def write_by_day(df: DataFrame, time_col: str, path: str) -> None:
    """Write a new day-partitioned dataset. Large partitions are split across tasks and files."""
    df.withColumn(_DAY_COLUMN, day_of(time_col)).hint(
        "rebalance", _DAY_COLUMN
    ).write.parquet(path, None, _DAY_COLUMN)
    if not _list_day_partitions(df.sparkSession, path):
        # Write an empty Parquet file so that the schema can still be read.
        df.limit(0).write.parquet(path, "append")


def layout_agnostic_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for both unpartitioned and day-partitioned directories."""
    return spark.read.option("recursiveFileLookup", True)


def prune_day_partitions(
    spark: SparkSession, paths: Iterable[str], day_filter: DayFilter
) -> list[str]:
    """Return the partition paths that match `day_filter`. Unpartitioned paths are kept as is."""

    def should_scan(day: str) -> bool:
        try:
            partition_date = date.fromisoformat(day)
        except ValueError:
            return True
        return day_filter(partition_date)

    selected_paths = []
    for path in paths:
        days = _list_day_partitions(spark, path)
        selected_paths += (
            [f"{path}/{_DAY_COLUMN}={day}" for day in days if should_scan(day)]
            if days
            else [path]
        )
    return selected_paths


def _list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    names = Folder(spark, path).names()
    return [
        name.removeprefix(f"{_DAY_COLUMN}=")
        for name in names
        if name.startswith(f"{_DAY_COLUMN}=")
    ]
