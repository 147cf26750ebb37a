"""Data profiling summaries for manual review after a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, lit, row_number, when

from playledger.operators.rows import top_n
from playledger.operators.summaries import share_of_total
from playledger.sources.schemas import EVENTS, SESSIONS, USERS, TableSpec
from playledger.vocabulary import ALL_VALUES

# Low-cardinality categorical columns for each table.
CATEGORY_COLUMNS = {
    USERS: ("age_group", "region", "current_plan"),
    SESSIONS: ("device_type",),
    EVENTS: ("event_type",),
}


def catalog_profile(films: DataFrame) -> DataFrame:
    """Return one row with the film count and the min/max duration and release year."""
    return films.agg(
        count("*").alias("movie_count"),
        F.min("duration_minutes").alias("min_duration"),
        F.max("duration_minutes").alias("max_duration"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
    )


def frequency_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts, shares and ranks for the given string columns in a single scan."""
    rank_window = Window.partitionBy("column_name").orderBy(desc("row_count"), "label")
    return (
        rows.unpivot([], list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_of_total("row_count", "column_name"))
        .withColumn("label_rank", row_number().over(rank_window))
    )


def table_summary(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the total row count (labeled "*") and value frequencies for categorical columns."""
    row_count = count("*")
    total = rows.agg(
        lit(ALL_VALUES).alias("column_name"),
        lit(ALL_VALUES).alias("label"),
        row_count.alias("row_count"),
        when(row_count > 0, 1.0).alias("share"),
        lit(1).alias("label_rank"),
    )
    if spec not in CATEGORY_COLUMNS:
        return total
    return total.unionByName(frequency_table(rows, CATEGORY_COLUMNS[spec]))


def first_rows(rows: DataFrame, spec: TableSpec, n: int = 10) -> DataFrame:
    """Return the first `n` rows by primary key, with `row_position` as the first column."""
    return top_n(rows, [spec.key], n, "row_position").select(
        "row_position", *rows.columns
    )


def key_usage(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the table's ID range. New IDs start after the high-water mark."""
    return rows.agg(
        lit(spec.key).alias("key_column"),
        count("*").alias("row_count"),
        F.min(spec.key).alias("lowest_id"),
        coalesce(F.max(spec.key), lit(0)).alias("high_water_mark"),
    )
