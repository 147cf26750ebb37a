"""Entry points for the engagement reports. Each reads from a data directory or a warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.engagement import activity, ads, devices, estimates, plays, titles
from playledger.engagement.event_report import events_by_region
from playledger.engagement.plays import build_plays
from playledger.functions.times import Grain
from playledger.sources.readers import read_table, read_tables
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import new_scratch_path, stage
from playledger.sources.tables import Table
from playledger.subscriptions.lifecycle import reduce_to_daily_upgrades
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import (
    ADD_WATCHLIST,
    COMPLETION_PERCENT,
    CONTENT_VIEW,
    FREE,
    PLAY_START,
)


def play_facts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the play fact table, overwriting any table at `location`, and read it back."""
    table = Table(spark, location or new_scratch_path(spark, "plays"))
    table.replace(
        plays.play_facts(*read_tables(spark, data_dir, EVENTS, SESSIONS, CONTENT))
    )
    return table.read()


def enriched_play_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich play starts with current plan, device, film duration and segment threshold."""
    tables = read_tables(spark, data_dir, EVENTS, USERS, SESSIONS, CONTENT)
    return plays.enriched_play_starts(*tables)


def watch_progress_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute watch percentages and seconds from film durations, and flag mismatches."""
    return plays.recompute_progress(*read_tables(spark, data_dir, EVENTS, CONTENT))


def completion_rate(
    spark: SparkSession, data_dir: str, threshold: int = COMPLETION_PERCENT
) -> DataFrame:
    """Compute the completion rate at `threshold` percent, overall and by plan, device and genre."""
    events, sessions, films = read_tables(spark, data_dir, EVENTS, SESSIONS, CONTENT)
    timeline = _load_plan_timeline(spark, data_dir, events)
    return plays.completion_rate(events, sessions, films, timeline, threshold)


def watch_depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure viewer drop-off as the share of plays reaching each 10% milestone."""
    events, sessions, films = read_tables(spark, data_dir, EVENTS, SESSIONS, CONTENT)
    return plays.watch_depth_curve(build_plays(events), sessions, films)


def ad_exposure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of Free plan plays that were shown an ad, overall and by device."""
    events, sessions = read_tables(spark, data_dir, EVENTS, SESSIONS)
    return ads.ad_exposure_rate(
        events, sessions, _load_plan_timeline(spark, data_dir, events)
    )


def ad_load_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate of Free plan plays by ad count."""
    events = read_table(spark, data_dir, EVENTS)
    return ads.ad_load_vs_completion(
        events, _load_plan_timeline(spark, data_dir, events)
    )


def monetization_metrics(
    spark: SparkSession, data_dir: str, grain: Grain = "day"
) -> DataFrame:
    """Compute Free plan ad volume and reach, and first upgrades, per day, week or month."""
    events = read_table(spark, data_dir, EVENTS)
    daily_upgrades = stage(reduce_to_daily_upgrades(events))
    free_viewing = ads.aggregate_daily_free_viewing(
        events, _load_plan_timeline(spark, data_dir, daily_upgrades)
    )
    return ads.monetization_metrics(free_viewing, daily_upgrades, grain)


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, sessions, plays and watch time per day, week and month."""
    events = read_table(spark, data_dir, EVENTS)
    return activity.engagement_kpis(events, build_plays(events))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, and stickiness."""
    return activity.rolling_active_users(read_table(spark, data_dir, EVENTS))


def weekly_user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return activity.weekly_user_lifecycle(read_table(spark, data_dir, EVENTS))


def cohort_retention(
    spark: SparkSession, data_dir: str, grain: Grain = "week"
) -> DataFrame:
    """Compute retention rates for daily, weekly or monthly signup cohorts."""
    return activity.cohort_retention(
        *read_tables(spark, data_dir, USERS, EVENTS), grain
    )


def viewing_around_upgrade(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    shared_accounts: Sequence[int] = (),
) -> DataFrame:
    """Summarize viewing in the weeks before and after each user's first upgrade."""
    events, users = read_tables(spark, data_dir, EVENTS, USERS)
    plays_df = build_plays(events)
    return activity.viewing_around_upgrade(
        events, plays_df, users, weeks, shared_accounts
    )


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one engagement record per user."""
    users, sessions, events, films = read_tables(
        spark, data_dir, USERS, SESSIONS, EVENTS, CONTENT
    )
    return activity.user_engagement_profile(
        users, sessions, events, build_plays(events), films
    )


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session count, user count and session share per device."""
    return devices.device_breakdown(read_table(spark, data_dir, SESSIONS))


def device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session length, activity, watch time and completion per device."""
    sessions, events = read_tables(spark, data_dir, SESSIONS, EVENTS)
    return devices.device_engagement(sessions, events, build_plays(events))


def session_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by device and session length bucket."""
    return devices.session_length_bands(read_table(spark, data_dir, SESSIONS))


def usage_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts for every combination of device, weekday and hour."""
    return devices.usage_hour_grid(read_table(spark, data_dir, SESSIONS))


def device_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device transitions between each user's consecutive sessions."""
    return devices.device_switching(read_table(spark, data_dir, SESSIONS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day and device."""
    return devices.peak_concurrent_sessions(read_table(spark, data_dir, SESSIONS))


def genre_running_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative genre weights from play start counts."""
    return titles.genre_running_share(*read_tables(spark, data_dir, CONTENT, EVENTS))


def weekly_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most watched films per genre and week, with their previous week's rank."""
    return titles.weekly_top_titles(*read_tables(spark, data_dir, EVENTS, CONTENT))


def co_watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ten most similar films by audience overlap."""
    return titles.co_watched_titles(read_table(spark, data_dir, EVENTS))


def related_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into connected components by audience overlap."""
    return titles.related_title_groups(read_table(spark, data_dir, EVENTS))


def approx_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a sketch per day and device, then estimate active users from the stored sketches."""
    sketch_table = Table(spark, location or new_scratch_path(spark, "user-sketches"))
    sketch_table.replace(
        estimates.daily_user_sketches(*read_tables(spark, data_dir, EVENTS, SESSIONS))
    )
    return estimates.estimate_active_users(sketch_table.read())


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of watch time per play, overall and by genre."""
    events, films = read_tables(spark, data_dir, EVENTS, CONTENT)
    return estimates.watch_time_quantiles(build_plays(events), films)


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each genre pair."""
    return estimates.genre_audience_overlap(
        *read_tables(spark, data_dir, EVENTS, CONTENT)
    )


def parameterized_event_report(
    spark: SparkSession,
    data_dir: str,
    event_types: Sequence[str] = (CONTENT_VIEW, PLAY_START, ADD_WATCHLIST),
    plan: str = FREE,
    after: datetime = datetime(2025, 2, 1),
    until: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Count events, users and titles by region for the given event types, plan and time range."""
    events = read_table(
        spark, data_dir, EVENTS, lambda day: after.date() <= day <= until.date()
    )
    users = read_table(spark, data_dir, USERS)
    return events_by_region(events, users, event_types, plan, after, until)


def _load_plan_timeline(
    spark: SparkSession, data_dir: str, events: DataFrame
) -> PlanTimeline:
    return PlanTimeline(*read_tables(spark, data_dir, USERS, PLAN_HISTORY), events)
