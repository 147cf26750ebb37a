"""Common report aggregations: shares, running totals, segments, calendars and survival curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lead,
    lit,
    product,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from playledger.functions.columns import ColumnOrName, sum_or_zero
from playledger.functions.times import Grain, add_periods, day_of, periods_between
from playledger.operators.ordered import group_and_sort, total
from playledger.operators.rows import union_by_name
from playledger.sources.scratch import stage
from playledger.vocabulary import UNKNOWN

OVERALL = "all"

TASKS_PER_MERGE = 256


def grand_total(column: ColumnOrName, *within: str) -> Column:
    """Sum `column` over all rows or the row's `within` group. For summaries, not fact tables."""
    return F.sum(column).over(Window.partitionBy(*within))


def share_of_total(column: str, *within: str) -> Column:
    """Return `column` as a fraction of its `grand_total`, or null if the total is 0."""
    return try_divide(column, grand_total(column, *within))


def running_total(column: ColumnOrName, order: ColumnOrName, *within: str) -> Column:
    """Return the inclusive cumulative sum. For summaries; use `group_and_sort` on fact tables."""
    window = Window.partitionBy(*within).orderBy(order)
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by `keys`, defaulting to 0.

    This combines several sets of counts in one shuffle instead of a chain of joins.
    """
    unioned = union_by_name(dfs)
    measures = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def sketch_merge_salt() -> Column:
    """Return an extra grouping key for merging sketches in a two-stage aggregation.

    Every task builds a sketch per key, and a single reducer would have to merge them all. With
    this salt, each reducer merges the sketches of a few hundred tasks, and a second aggregation
    merges the results.
    """
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def explode_segments(dimensions: Mapping[str, str]) -> Column:
    """Explode a row into `dimension` and `segment` pairs: one overall and one per dimension.

    `dimensions` maps each dimension's name to its column. Nulls map to the "unknown" segment.
    """
    labels = {OVERALL: lit(OVERALL)}
    labels |= {
        name: coalesce(column, lit(UNKNOWN)) for name, column in dimensions.items()
    }
    return inline(
        array(
            *(
                struct(lit(name).alias("dimension"), label.alias("segment"))
                for name, label in labels.items()
            )
        )
    )


def count_by_segment(
    df: DataFrame, dimensions: Mapping[str, str], conditions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Count the rows matching each condition, per segment. Always includes the overall row."""
    counts = df.groupBy(*dimensions.values()).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    overall = df.sparkSession.range(0, 1, 1, 1).select(explode_segments({}))
    return sum_by_key(
        ["dimension", "segment"],
        counts.select(explode_segments(dimensions), *conditions),
        overall,
    )


def date_span(df: DataFrame, time_col: str) -> tuple[Column, Column]:
    """Return the earliest and latest dates in `time_col` as scalar subqueries."""
    return (
        df.select(day_of(F.min(time_col))).scalar(),
        df.select(day_of(F.max(time_col))).scalar(),
    )


def fill_calendar(counts: DataFrame, date_col: str, grain: Grain = "day") -> DataFrame:
    """Zero-fill the missing periods between the first and last dates of a summary."""
    next_date = lead(date_col).over(Window.orderBy(date_col))
    span = coalesce(periods_between(date_col, next_date, grain), lit(1))
    with_spans = counts.withColumn("_span", span)
    is_original = col("_offset") == 0
    return with_spans.withColumn(
        "_offset", explode(sequence(lit(0), col("_span") - 1))
    ).select(
        add_periods(date_col, "_offset", grain).alias(date_col),
        *(
            when(is_original, col(c)).otherwise(0).alias(c)
            for c in counts.columns
            if c != date_col
        ),
    )


def survival_curve(
    subjects: DataFrame, duration_col: str, event_col: str, survival_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate, as `survival_col`, at each observed duration.

    Subjects whose boolean `event_col` is false are right-censored. Durations should be coarse,
    such as days.
    """
    counts = subjects.groupBy(duration_col).agg(
        count_if(event_col).alias(event_col),
        count_if(~col(event_col)).alias("censored"),
    )
    at_risk = running_total(col(event_col) + col("censored"), desc(duration_col))
    survival_prob = product(1 - col(event_col) / col("at_risk")).over(
        Window.orderBy(duration_col)
    )
    return counts.select(
        duration_col, at_risk.alias("at_risk"), event_col, "censored"
    ).withColumn(survival_col, survival_prob)


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the `count`, `mean`, `max` and exact percentiles of an integer column per key.

    Percentiles use the nearest-rank method. They are computed from a cumulative histogram, so a
    key's values are never collected in one place.
    """
    histogram = stage(
        df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative_histogram = (
        group_and_sort(histogram, keys, [value_col])
        .earlier(below=total("count"))
        .later(above=total("count"))
    )
    cumulative_count = coalesce("below", lit(0)) + col("count")
    total_count = cumulative_count + coalesce("above", lit(0))
    return cumulative_histogram.rows.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum(col(value_col).cast("double") * col("count")) / F.sum("count")).alias(
            "mean"
        ),
        *(
            F.min(
                when(cumulative_count * 100 >= total_count * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
        F.max(value_col).alias("max"),
    )
