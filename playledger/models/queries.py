"""Train each model on a data directory or warehouse and return its predictions.

Training features use only data from before `cutoff`. Pass a new `location` to keep the saved model.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.engagement.plays import build_plays
from playledger.functions.times import day_of
from playledger.models import ad_policy, segments, user_outcomes
from playledger.models.completion import CompletionModel
from playledger.models.recommendations import Recommender, seen_films
from playledger.sources.readers import read_table, read_tables
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import new_scratch_path, stage
from playledger.subscriptions.timeline import PlanTimeline

DEFAULT_CUTOFF = date(2025, 3, 10)


def upgrade_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Predict the four-week upgrade probability of each user who has not yet upgraded."""
    events, users = read_tables(spark, data_dir, EVENTS, USERS)
    model, scores = user_outcomes.upgrade_propensity(events, users, cutoff)
    model.save(location or new_scratch_path(spark, "upgrade-model"))
    return scores


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Predict the probability that each recently active user is inactive for the next four weeks."""
    events, users = read_tables(spark, data_dir, EVENTS, USERS)
    model, scores = user_outcomes.churn_risk(events, users, cutoff)
    model.save(location or new_scratch_path(spark, "churn-model"))
    return scores


def play_completion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    location: str | None = None,
) -> DataFrame:
    """Predict the completion probability, at start time, of each play on or after the cutoff."""
    events, sessions, films = read_tables(spark, data_dir, EVENTS, SESSIONS, CONTENT)
    training_plays = build_plays(events.where(day_of("event_time") < cutoff))
    model = CompletionModel.fit(training_plays, sessions, films)
    model.save(location or new_scratch_path(spark, "completion-model"))
    return model.score(
        build_plays(events).where(day_of("play_time") >= cutoff), sessions, films
    )


def title_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unseen films to each user who started a film before the cutoff."""
    events, films = read_tables(spark, data_dir, EVENTS, CONTENT)
    interactions = stage(seen_films(events.where(day_of("event_time") < cutoff), films))
    return Recommender.fit(interactions, films).recommend(interactions)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four behavioural segments by their action shares."""
    return segments.viewer_segments(read_table(spark, data_dir, EVENTS))


def ad_load_policy(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    prices: Mapping[str, float] | None = None,
    highest_load: int = ad_policy.MAX_AD_LOAD,
) -> DataFrame:
    """Estimate the outcomes of each ad load per segment of Free viewers and recommend a load.

    `prices` can override the value of `completed_play`, `retained_user` and `upgrade`, in ad
    impressions.
    """
    events, sessions, users, plan_history = read_tables(
        spark, data_dir, EVENTS, SESSIONS, USERS, PLAN_HISTORY
    )
    timeline = PlanTimeline(users, plan_history, events)
    outcome_values = ad_policy.OutcomeValues(**(prices or {}))
    return ad_policy.ad_load_policy(
        events, sessions, timeline, cutoff, outcome_values, highest_load
    )
