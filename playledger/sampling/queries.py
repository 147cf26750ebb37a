"""Assignment, sampling and masking queries that run on a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playledger.engagement.plays import (
    segment_rules,
    starts_with_segment,
    filter_title_events,
)
from playledger.functions.draws import DEFAULT_SEED
from playledger.operators.sampling import (
    assign_from_table,
    bernoulli_sample,
    jitter_time,
    stratified_sample,
    uniform_assign,
    weighted_assign,
)
from playledger.sampling import experiments, imputation
from playledger.sources.readers import read_table, read_tables
from playledger.sources.schemas import CONTENT, EVENTS, FILM_FEED, SESSIONS, USERS
from playledger.vocabulary import PLAY_START


def weighted_user_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each user a featured genre using fixed weights."""
    users = read_table(spark, data_dir, USERS).select("user_id")
    weights = experiments.FEATURED_GENRE_WEIGHTS
    return weighted_assign(users, "featured_genre", "user_id", weights, "genre", seed)


def featured_title_assignment(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each user a featured film, weighted by the film's number of play starts."""
    users, events, films = read_tables(spark, data_dir, USERS, EVENTS, CONTENT)
    starts_by_title = filter_title_events(events, PLAY_START).groupBy("content_id")
    start_counts = starts_by_title.agg(count("*").alias("weight"))
    weights = start_counts.join(films, "content_id", "left_semi")
    user_ids = users.select("user_id")
    return assign_from_table(user_ids, "user_id", weights, "content_id", "title", seed)


def uniform_session_groups(
    spark: SparkSession, data_dir: str, groups: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign sessions to groups of approximately equal size."""
    sessions = read_table(spark, data_dir, SESSIONS).select("session_id", "user_id")
    return uniform_assign(sessions, "group_number", "session_id", groups, "group", seed)


def session_holdout_sample(
    spark: SparkSession, data_dir: str, percent: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample sessions and return all of their events."""
    events = read_table(spark, data_dir, EVENTS)
    return bernoulli_sample(events, "session_id", percent, "holdout", seed)


def stratified_play_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a weighted sample of play starts, stratified by plan and device."""
    starts = starts_with_segment(
        *read_tables(spark, data_dir, EVENTS, USERS, SESSIONS)
    ).select(
        "event_id", "user_id", "session_id", "content_id", "current_plan", "device_type"
    )
    return stratified_sample(starts, "event_id", segment_rules(), "stratum", seed)


def mask_event_times(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shift event timestamps, preserving the intervals within each user's session.

    Anyone who knows the seed can reverse the shift, so use a private seed for shared data.
    """
    events = read_table(spark, data_dir, EVENTS).select(
        "event_id",
        "user_id",
        "session_id",
        "event_type",
        col("event_time").alias("masked_time"),
    )
    shifted_df = jitter_time(
        events, "masked_time", "user_id", "day", -179, "days", seed
    )
    return jitter_time(
        shifted_df, "masked_time", "session_id", "second", 119, "seconds", seed
    )


def impute_watch_time(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return play starts with missing watch times imputed."""
    return imputation.impute_watch_time(read_table(spark, data_dir, EVENTS), seed)


def fill_catalog_gaps(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fill missing titles, release years and durations in the catalog feed with placeholders."""
    return imputation.fill_catalog_gaps(read_table(spark, data_dir, FILM_FEED), seed)


def experiment_readout(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare engagement and upgrades between two experiment arms, with standard errors."""
    return experiments.experiment_readout(
        *read_tables(spark, data_dir, USERS, EVENTS), seed=seed
    )
