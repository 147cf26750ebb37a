"""Conversion funnels by session, title and user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
)

from playledger.functions.bands import first_match
from playledger.functions.columns import is_event
from playledger.functions.times import SECONDS_PER_DAY, seconds_between
from playledger.operators.rows import first_per_key
from playledger.operators.sequences import furthest_step, step_column_name, step_times
from playledger.operators.summaries import value_distribution
from playledger.vocabulary import (
    APP_OPEN,
    BROWSE,
    CONTENT_VIEW,
    ALL_VALUES,
    PLAY_COMPLETE,
    PLAY_START,
    SEARCH,
    SUBSCRIPTION_UPGRADE,
    UNKNOWN,
)

# Event types, name and session count column for each step of the session funnel.
SESSION_STEPS = (
    (APP_OPEN,),
    (BROWSE, SEARCH),
    (CONTENT_VIEW,),
    (PLAY_START,),
    (PLAY_COMPLETE,),
)
STEP_NAMES = ("open", "discover", "view", "start", "complete")
STEP_COUNT_COLUMNS = ("opened", "discovered", "viewed", "started", "completed")

TITLE_STEPS = ((CONTENT_VIEW,), (PLAY_START,), (PLAY_COMPLETE,))
UPGRADE_STEPS = (*TITLE_STEPS, (SUBSCRIPTION_UPGRADE,))


def session_steps(events: DataFrame) -> DataFrame:
    """Return when each session reached each of `SESSION_STEPS`, possibly on different titles."""
    return step_times(events, ["session_id"], SESSION_STEPS)


def funnel_dropoff(events: DataFrame) -> DataFrame:
    """Return each funnel step's session count and drop-off from the previous step."""
    steps = range(1, len(SESSION_STEPS) + 1)
    counts = session_steps(events).agg(
        array(*(count(step_column_name(step)) for step in steps)).alias("counts")
    )
    previous_count = get("counts", col("index") - 1)
    dropped = previous_count - col("sessions")
    return counts.select(
        "counts", posexplode("counts").alias("index", "sessions")
    ).select(
        (col("index") + 1).alias("step"),
        get(lit(list(STEP_NAMES)), "index").alias("step_name"),
        "sessions",
        dropped.alias("dropped"),
        try_divide(dropped, previous_count).alias("dropoff_rate"),
        try_divide("sessions", get("counts", 0)).alias("rate_from_top"),
    )


def funnel_by_segment(
    events: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate the funnel of `sessions` by device and region, with subtotals and a grand total."""
    segment_counts = (
        sessions.join(users, "user_id", "left")
        .join(session_steps(events), "session_id", "left")
        .groupBy("device_type", coalesce("region", lit(UNKNOWN)).alias("region"))
        .agg(count("*").alias("sessions"), *_step_counts(STEP_COUNT_COLUMNS))
    )
    levels = enumerate(("device_region", "device", "region", "total"))
    level = first_match(
        (F.grouping_id() == grouping_id, name) for grouping_id, name in levels
    )
    count_columns = ("sessions", *STEP_COUNT_COLUMNS)
    return (
        segment_counts.cube("device_type", "region")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in count_columns))
        .fillna(ALL_VALUES, ["device_type", "region"])
        .select(
            "level",
            "device_type",
            "region",
            *count_columns,
            try_divide("completed", "opened").alias("rate_from_top"),
        )
    )


def funnel_by_discovery(events: DataFrame) -> DataFrame:
    """Aggregate the session funnel by first discovery action (browse or search)."""
    order_by = ["event_time", "event_id"]
    actions = events.where(is_event(BROWSE, SEARCH)).select(
        "session_id", "event_type", *order_by
    )
    return (
        session_steps(events)
        .join(first_per_key(actions, ["session_id"], order_by), "session_id")
        .groupBy(col("event_type").alias("first_action"))
        .agg(count("*").alias("sessions"), *_step_counts(STEP_COUNT_COLUMNS))
        .withColumn("view_rate", try_divide("viewed", "discovered"))
        .withColumn("finish_rate", try_divide("completed", "discovered"))
    )


def funnel_step_delays(events: DataFrame) -> DataFrame:
    """Summarize the delay in seconds between consecutive steps of the session funnel."""
    steps = range(2, len(SESSION_STEPS) + 1)
    delays = (
        struct(
            lit(step).alias("step"),
            seconds_between(step_column_name(step - 1), step_column_name(step)).alias(
                "delay"
            ),
        )
        for step in steps
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    delay_stats = value_distribution(
        session_steps(events).select(inline(array(*delays))),
        ["step"],
        "delay",
        percentiles,
    )
    all_steps = events.sparkSession.range(steps.start, steps.stop, numPartitions=1)
    return (
        all_steps.select(col("id").cast("int").alias("step"))
        .join(delay_stats, "step", "left")
        .select(
            "step",
            coalesce("count", lit(0)).alias("sessions"),
            col("mean").alias("mean_seconds"),
            *percentiles,
            col("max").alias("max_seconds"),
        )
    )


def title_funnel(events: DataFrame, films: DataFrame) -> DataFrame:
    """Count the sessions that viewed, started and completed each film, in that order."""
    count_columns = ["viewed", "started", "completed"]
    title_events = events.where(col("content_id").isNotNull())
    counts = (
        step_times(title_events, ["session_id", "content_id"], TITLE_STEPS)
        .groupBy("content_id")
        .agg(*_step_counts(count_columns))
    )
    return (
        films.join(counts, "content_id", "left")
        .fillna(0, count_columns)
        .select(
            "content_id",
            "title",
            "genre",
            *count_columns,
            try_divide("started", "viewed").alias("start_rate"),
            try_divide("completed", "started").alias("finish_rate"),
        )
    )


def user_upgrade_funnel(events: DataFrame, within_days: int = 7) -> DataFrame:
    """Return the furthest view-to-upgrade step each user in `events` reached in `within_days`."""
    user_steps = step_times(
        events, ["user_id"], UPGRADE_STEPS, within_days * SECONDS_PER_DAY
    )
    all_users = events.select("user_id").distinct()
    progress = all_users.join(user_steps, "user_id", "left")
    return progress.select("user_id", *furthest_step(UPGRADE_STEPS))


def _step_counts(aliases: Sequence[str]) -> list[Column]:
    return [
        count(step_column_name(step)).alias(name)
        for step, name in enumerate(aliases, 1)
    ]
