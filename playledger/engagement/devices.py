"""Session and engagement metrics by device."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    floor,
    hour,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from playledger.functions.bands import bucket_label
from playledger.functions.columns import sum_or_zero
from playledger.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    start_of_day,
    seconds_between,
    shift_time,
)
from playledger.operators.ordered import nearest, group_and_sort
from playledger.operators.summaries import (
    sum_by_key,
    grand_total,
    running_total,
    share_of_total,
)

# Inclusive upper bound, in seconds, of each session length band.
LENGTH_BANDS = ((0, "empty"), (299, "short"), (1799, "medium"), (6899, "long"))
OVERFLOW_LENGTH_BAND = "overlong"

_HOURS_PER_WEEK = 7 * 24


def device_breakdown(sessions: DataFrame) -> DataFrame:
    """Compute session count, distinct users and share of all sessions per device."""
    return (
        sessions.groupBy("device_type")
        .agg(count("*").alias("sessions"), count_distinct("user_id").alias("users"))
        .withColumn("total_sessions", grand_total("sessions"))
        .withColumn("session_share", col("sessions") / col("total_sessions"))
    )


def device_engagement(
    sessions: DataFrame, events: DataFrame, plays: DataFrame
) -> DataFrame:
    """Aggregate session length, events, plays and watch time per device.

    Sessions with no events are included.
    """
    session_stats_df = sum_by_key(
        ["session_id"],
        events.select("session_id", lit(1).alias("events")),
        plays.select(
            "session_id",
            lit(1).alias("plays"),
            col("completed").cast("int").alias("completed_plays"),
            "watch_seconds",
        ),
    )
    return (
        sessions.join(session_stats_df, "session_id", "left")
        .groupBy("device_type")
        .agg(
            count("*").alias("sessions"),
            (F.sum("session_duration_seconds") / count("*")).alias(
                "mean_session_seconds"
            ),
            sum_or_zero("events").alias("events"),
            (sum_or_zero("events") / count("*")).alias("events_per_session"),
            *(
                sum_or_zero(c).alias(c)
                for c in ("plays", "completed_plays", "watch_seconds")
            ),
            try_divide(F.sum("completed_plays"), F.sum("plays")).alias(
                "completion_rate"
            ),
        )
    )


def session_length_bands(sessions: DataFrame) -> DataFrame:
    """Compute each device's distribution of reported session durations over `LENGTH_BANDS`."""
    band = bucket_label("session_duration_seconds", LENGTH_BANDS, OVERFLOW_LENGTH_BAND)
    return (
        sessions.groupBy("device_type", band.alias("band"))
        .agg(
            count("*").alias("sessions"),
            F.sum("session_duration_seconds").alias("total_seconds"),
        )
        .withColumn("device_share", share_of_total("sessions", "device_type"))
    )


def usage_hour_grid(sessions: DataFrame) -> DataFrame:
    """Count session starts by device, weekday (1 is Monday) and hour, zero-filling empty slots."""
    hour_of_week = weekday("session_start") * 24 + hour("session_start")
    usage_df = sessions.groupBy("device_type", hour_of_week.alias("slot")).agg(
        count("*").alias("sessions"), count_distinct("user_id").alias("users")
    )
    all_slots = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    grid_df = sessions.select("device_type").distinct().withColumn("slot", all_slots)
    return sum_by_key(["device_type", "slot"], grid_df, usage_df).select(
        "device_type",
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday"),
        (col("slot") % 24).alias("start_hour"),
        "sessions",
        "users",
        share_of_total("sessions", "device_type").alias("device_share"),
    )


def device_switching(sessions: DataFrame) -> DataFrame:
    """Aggregate device transitions between each user's consecutive sessions."""
    transitions_df = (
        group_and_sort(sessions, ["user_id"], ["session_start", "session_id"])
        .earlier(
            from_device=nearest("device_type"), previous_start=nearest("session_start")
        )
        .rows.where(col("from_device").isNotNull())
    )
    return (
        transitions_df.groupBy("from_device", col("device_type").alias("to_device"))
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg(seconds_between("previous_start", "session_start")).alias(
                "mean_gap_seconds"
            ),
        )
        .select(
            "from_device",
            "to_device",
            "moves",
            "users",
            share_of_total("moves", "from_device").alias("share"),
            "mean_gap_seconds",
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute peak concurrency, time of peak and total session time per device and day.

    Uses a sweep line over session starts and ends. These are pre-aggregated to a net delta per
    second, so each day has at most 86,400 steps regardless of session count. Days are processed in
    parallel starting from zero, then offset by the number of sessions open at the start of the day.
    """
    daily_df = _compute_daily_concurrency_deltas(
        sessions.where(col("session_end") > col("session_start"))
    )
    next_change_day = lead("day").over(Window.partitionBy("device_type").orderBy("day"))
    daily_df = daily_df.withColumns(
        {
            "closing": running_total("net", "day", "device_type"),
            "following": next_change_day,
        }
    )
    # Forward-fill sessions still open at midnight across subsequent days with no starts or ends.
    fill_end_day = when(col("closing") > 0, date_sub("following", 1)).otherwise(
        col("day")
    )
    filled_df = daily_df.withColumn("covered", explode(sequence("day", fill_end_day)))
    has_deltas = col("covered") == col("day")

    def zero_if_gap_day(col_name: str) -> Column:
        return when(has_deltas, col(col_name)).otherwise(0)

    opening_count = col("closing") - zero_if_gap_day("net")
    return filled_df.select(
        "device_type",
        col("covered").alias("day"),
        (opening_count + zero_if_gap_day("peak")).alias("peak_sessions"),
        shift_time(
            start_of_day("covered"), "second", zero_if_gap_day("peak_second")
        ).alias("peak_time"),
        (opening_count * SECONDS_PER_DAY + zero_if_gap_day("area")).alias(
            "open_seconds"
        ),
    ).where(col("peak_sessions") > 0)


def _compute_daily_concurrency_deltas(sessions: DataFrame) -> DataFrame:
    """Compute concurrency changes per device and day, relative to the start-of-day count."""
    endpoints_df = sessions.unpivot(
        "device_type", ["session_start", "session_end"], "edge", "time"
    )
    deltas_df = (
        endpoints_df.groupBy("device_type", "time")
        .agg(F.sum(when(col("edge") == "session_start", 1).otherwise(-1)).alias("step"))
        .withColumn("day", day_of("time"))
        .withColumn("second", seconds_between(start_of_day("day"), "time"))
        .withColumn("level", running_total("step", "second", "device_type", "day"))
    )
    peak = F.max(struct("level", (-col("second")).alias("earliness")))
    # Concurrency stays at the start-of-day count until the first delta.
    peaks_at_midnight = (F.min("second") > 0) & (peak["level"] <= 0)
    return deltas_df.groupBy("device_type", "day").agg(
        F.sum("step").alias("net"),
        F.sum(col("step") * (SECONDS_PER_DAY - col("second"))).alias("area"),
        when(peaks_at_midnight, 0).otherwise(peak["level"]).alias("peak"),
        when(peaks_at_midnight, 0).otherwise(-peak["earliness"]).alias("peak_second"),
    )
