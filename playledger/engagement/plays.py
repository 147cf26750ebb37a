"""Aggregate events into plays, the base unit of the engagement and ad metrics.

A play is one film in one session, regardless of restarts. Its timestamp and user come from its
first start event. Events report cumulative progress, so a play's progress is the maximum over its
start and completion rows, never their sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from playledger.functions.bands import first_match
from playledger.functions.columns import is_event, sum_or_zero
from playledger.functions.progress import percent_watched, watch_seconds
from playledger.operators.as_of import TimeKey
from playledger.operators.ordered import group_and_sort, running_min
from playledger.operators.summaries import count_by_segment
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import (
    AD_START,
    COMPLETION_PERCENT,
    MOBILE,
    PLAY_COMPLETE,
    PLAY_START,
    PREMIUM,
    TV,
)

# Completion threshold per audience segment, as (plan, device, percent). None is a wildcard,
# and the first matching rule applies.
SEGMENT_COMPLETION_THRESHOLDS = (
    (PREMIUM, TV, 55),
    (PREMIUM, None, 60),
    (None, TV, 65),
    (None, MOBILE, 75),
    (None, None, 70),
)


def filter_title_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null `content_id`."""
    return events.where(is_event(*event_types) & col("content_id").isNotNull())


def build_plays(events: DataFrame, threshold: int = COMPLETION_PERCENT) -> DataFrame:
    """Build one row per play, flagged `completed` if progress reaches `threshold` percent."""
    return _aggregate_plays(
        filter_title_events(events, PLAY_START, PLAY_COMPLETE), threshold
    )


def plays_with_ad_exposure(
    events: DataFrame, threshold: int = COMPLETION_PERCENT
) -> DataFrame:
    """Build plays with `ad_exposed`, true if an ad ran at or after the play's first start."""
    last_ad_time = F.max(when(is_event(AD_START), col("event_time")))
    ad_exposed = coalesce(last_ad_time >= F.min(_start_time()), lit(False)).alias(
        "ad_exposed"
    )
    return _aggregate_plays(
        filter_title_events(events, PLAY_START, PLAY_COMPLETE, AD_START),
        threshold,
        ad_exposed,
    )


def plays_with_ad_count(
    events: DataFrame, threshold: int = COMPLETION_PERCENT
) -> DataFrame:
    """Build plays with `ads`, the number of ads that ran at or after the play's first start."""
    play_events = filter_title_events(events, PLAY_START, PLAY_COMPLETE, AD_START)
    play_events = play_events.withColumn("is_ad", is_event(AD_START))
    sort_columns = ["event_time", "is_ad", "event_id"]
    with_first_start = group_and_sort(
        play_events, ["session_id", "content_id"], sort_columns
    ).earlier(started=running_min(_start_time()))
    ad_count = count_if(col("is_ad") & col("started").isNotNull()).alias("ads")
    return _aggregate_plays(with_first_start.rows, threshold, ad_count)


def play_aggregates() -> list[Column]:
    """Return the `plays`, `completed_plays` and `watch_seconds` aggregates for play rows."""
    return [
        count("*").alias("plays"),
        count_if("completed").alias("completed_plays"),
        sum_or_zero("watch_seconds").alias("watch_seconds"),
    ]


def with_plan(plays: DataFrame, events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Add the user's `plan` as of the play's start. `plays` must be derived from `events`."""
    start_key = TimeKey("play_time", "start_id")
    starts = filter_title_events(events, PLAY_START).select(
        "user_id", "event_time", "event_id"
    )
    return timeline.attach(
        plays, start_key, like=starts.toDF("user_id", *start_key)
    ).drop("plan_change_id")


def with_device(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the session's `device_type`; null for an unknown session."""
    return df.join(sessions.select("session_id", "device_type"), "session_id", "left")


def with_genre(df: DataFrame, films: DataFrame) -> DataFrame:
    """Add the film's `genre`; null for an unknown film."""
    return df.join(films.select("content_id", "genre"), "content_id", "left")


def play_facts(events: DataFrame, sessions: DataFrame, films: DataFrame) -> DataFrame:
    """Build the play fact table with progress, ad exposure, device and genre."""
    return with_genre(
        with_device(plays_with_ad_exposure(events), sessions), films
    ).select(
        "session_id",
        "content_id",
        "user_id",
        "play_time",
        "starts",
        "watch_seconds",
        "watch_percent",
        "completed",
        "ad_exposed",
        "device_type",
        "genre",
    )


def completion_rate(
    events: DataFrame,
    sessions: DataFrame,
    films: DataFrame,
    timeline: PlanTimeline,
    threshold: int = COMPLETION_PERCENT,
) -> DataFrame:
    """Compute the play completion rate, overall and by plan at play time, device and genre."""
    plays = with_plan(build_plays(events, threshold), events, timeline)
    counts = count_by_segment(
        with_genre(with_device(plays, sessions), films),
        {"plan": "plan", "device": "device_type", "genre": "genre"},
        {"plays": lit(True), "completed_plays": "completed"},
    )
    rate = col("completed_plays") / col("plays")
    return counts.where(col("plays") > 0).withColumn("completion_rate", rate)


def watch_depth_curve(
    plays: DataFrame, sessions: DataFrame, films: DataFrame
) -> DataFrame:
    """Compute the share of plays reaching each 10% milestone, overall and by device and genre.

    Plays with a null `watch_percent` are excluded.
    """
    milestones = range(10, 101, 10)
    plays_with_progress = plays.where(col("watch_percent").isNotNull())
    counts = count_by_segment(
        with_genre(with_device(plays_with_progress, sessions), films),
        {"device": "device_type", "genre": "genre"},
        {"plays": lit(True)}
        | {str(percent): col("watch_percent") >= percent for percent in milestones},
    )
    return (
        counts.where(col("plays") > 0)
        .unpivot(["dimension", "segment", "plays"], None, "percent_mark", "reached")
        .withColumn("percent_mark", col("percent_mark").cast("int"))
        .withColumn("reach_rate", col("reached") / col("plays"))
    )


def segment_rules() -> list[tuple[Column, int]]:
    """Convert `SEGMENT_COMPLETION_THRESHOLDS` to rules on `current_plan` and `device_type`."""

    def matches(column: str, value: str | None) -> Column:
        return lit(True) if value is None else col(column) == value

    return [
        (matches("current_plan", plan) & matches("device_type", device), percent)
        for plan, device, percent in SEGMENT_COMPLETION_THRESHOLDS
    ]


def starts_with_segment(
    events: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Inner join play starts to users and sessions to add `current_plan` and `device_type`."""
    return (
        events.where(is_event(PLAY_START))
        .join(users.select("user_id", "current_plan"), "user_id")
        .join(sessions.select("session_id", "device_type"), "session_id")
    )


def enriched_play_starts(
    events: DataFrame, users: DataFrame, sessions: DataFrame, films: DataFrame
) -> DataFrame:
    """Enrich play starts with current plan, device, film duration and segment threshold."""
    return (
        starts_with_segment(events, users, sessions)
        .join(films, "content_id")
        .select(
            "event_id",
            "user_id",
            "session_id",
            "content_id",
            col("event_time").alias("play_start_time"),
            "watch_time_seconds",
            "percent_watched",
            "current_plan",
            "device_type",
            "duration_minutes",
            first_match(segment_rules()).alias("threshold"),
        )
    )


def recompute_progress(events: DataFrame, films: DataFrame) -> DataFrame:
    """Recompute progress from catalog durations, flagging differences from the log as `changed`.

    The source of truth is watch time for start events and percentage for completion events.
    """
    is_start = is_event(PLAY_START)
    logged_seconds = col("watch_time_seconds")
    logged_percent = col("percent_watched")
    seconds = when(is_start, logged_seconds).otherwise(
        watch_seconds(logged_percent, "duration_minutes")
    )
    percent = when(~is_start, logged_percent).otherwise(
        percent_watched(logged_seconds, "duration_minutes")
    )
    is_unchanged = seconds.eqNullSafe(logged_seconds) & percent.eqNullSafe(
        logged_percent
    )
    return (
        events.where(is_event(PLAY_START, PLAY_COMPLETE))
        .join(films, "content_id")
        .select(
            "event_id",
            "event_type",
            "content_id",
            "duration_minutes",
            seconds.alias("watch_time_seconds"),
            percent.alias("percent_watched"),
            (~is_unchanged).alias("changed"),
        )
    )


def _start_time() -> Column:
    return when(is_event(PLAY_START), col("event_time"))


def _aggregate_plays(
    events: DataFrame, threshold: int, *extra_aggregates: Column
) -> DataFrame:
    def max_progress(column: str) -> Column:
        return F.max(when(is_event(PLAY_START, PLAY_COMPLETE), col(column)))

    first_start = F.min(
        when(is_event(PLAY_START), struct("event_time", "event_id", "user_id"))
    )
    plays = events.groupBy("session_id", "content_id").agg(
        first_start["user_id"].alias("user_id"),
        first_start["event_time"].alias("play_time"),
        first_start["event_id"].alias("start_id"),
        count_if(is_event(PLAY_START)).alias("starts"),
        max_progress("watch_time_seconds").alias("watch_seconds"),
        max_progress("percent_watched").alias("watch_percent"),
        coalesce(max_progress("percent_watched") >= threshold, lit(False)).alias(
            "completed"
        ),
        *extra_aggregates,
    )
    return plays.where(col("starts") > 0)
