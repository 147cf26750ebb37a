"""Approximate metrics from bounded-size summaries, for when exact counts are too expensive.

Distinct users are stored as theta sketches. Unlike Spark's HyperLogLog sketches, they give the
same estimate regardless of row order, and they support intersection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from playledger.engagement.activity import explode_grains
from playledger.engagement.plays import filter_title_events, with_device, with_genre
from playledger.functions.times import day_of
from playledger.operators.summaries import (
    sketch_merge_salt,
    explode_segments,
    value_distribution,
)
from playledger.sources.scratch import stage
from playledger.vocabulary import ALL_VALUES, PLAY_START, UNKNOWN

# A sketch retains 2^14 hashes (at most 128 KB). Counts are exact up to that many users, and have
# a standard error of 0.8 percent above that.
_LOG_SKETCH_SIZE = 14


def daily_user_sketches(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate an `events` count and a `users` theta sketch per day and device."""
    event_counts = events.groupBy(
        "session_id", "user_id", day_of("event_time").alias("day")
    ).count()
    return (
        with_device(event_counts, sessions)
        .fillna(UNKNOWN, "device_type")
        .groupBy("day", "device_type", sketch_merge_salt())
        .agg(F.sum("count").alias("events"), _sketch_users())
        .groupBy("day", "device_type")
        .agg(F.sum("events").alias("events"), _merge_users())
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches by day, week and month, per device and across all devices."""
    device_groups = array_distinct(array("device_type", lit(ALL_VALUES)))
    return (
        sketches.select("*", explode_grains("day"))
        .withColumn("device_type", explode(device_groups))
        .groupBy("grain", "period_start", "device_type")
        .agg(
            F.sum("events").alias("events"),
            theta_sketch_estimate(_merge_users()).alias("estimated_users"),
        )
    )


def watch_time_quantiles(
    plays: DataFrame,
    films: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of watch time per play, overall and by genre.

    Uses a histogram. Watch times are whole seconds with low cardinality, so the histogram is
    exact and no larger than a quantile sketch.
    """
    watch_times = with_genre(plays, films).select(
        explode_segments({"genre": "genre"}), "watch_seconds"
    )
    columns = {str(percentile): percentile for percentile in percentiles}
    return (
        value_distribution(
            watch_times, ["dimension", "segment"], "watch_seconds", columns
        )
        .unpivot(
            ["dimension", "segment", "count"],
            list(columns),
            "percentile",
            "watch_seconds",
        )
        .select(
            "dimension",
            "segment",
            col("percentile").cast("int"),
            col("count").alias("plays"),
            "watch_seconds",
        )
    )


def genre_audience_overlap(events: DataFrame, films: DataFrame) -> DataFrame:
    """For each genre pair, estimate how many users started a film in either genre and in both.

    The event log is scanned once to build a sketch per genre. Only the sketches are compared.
    """
    genre_sketches = stage(
        filter_title_events(events, PLAY_START)
        .join(films, "content_id")
        .groupBy("genre", sketch_merge_salt())
        .agg(_sketch_users())
        .groupBy("genre")
        .agg(_merge_users())
        .withColumn("place", row_number().over(Window.orderBy("genre")))
    )
    left = genre_sketches.toDF("genre_a", "users_a", "place")
    right = (
        genre_sketches.where(col("place") > 1)
        .withColumn("place", explode(sequence(lit(1), col("place") - 1)))
        .toDF("genre_b", "users_b", "place")
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return left.join(right, "place").select(
        "genre_a",
        "genre_b",
        union_size.alias("estimated_either"),
        least(intersection_size, union_size).alias("estimated_both"),
    )


def _sketch_users() -> Column:
    return theta_sketch_agg("user_id", _LOG_SKETCH_SIZE).alias("users")


def _merge_users() -> Column:
    return theta_union_agg("users", _LOG_SKETCH_SIZE).alias("users")
