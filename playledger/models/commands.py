"""Score new data with a saved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.engagement.plays import build_plays
from playledger.functions.times import day_of
from playledger.models.completion import CompletionModel
from playledger.models.logistic import ProbabilityModel
from playledger.models.user_outcomes import user_snapshot
from playledger.sources.readers import read_tables
from playledger.sources.schemas import CONTENT, EVENTS, SESSIONS, USERS


def score_users(
    spark: SparkSession, data_dir: str, model: str, as_of: date
) -> DataFrame:
    """Apply a saved churn or upgrade model to every user with an event before the given date."""
    snapshot = user_snapshot(*read_tables(spark, data_dir, EVENTS, USERS), as_of)
    return ProbabilityModel.load(model).score(snapshot).select("user_id", "score")


def score_plays(
    spark: SparkSession, data_dir: str, model: str, since: date
) -> DataFrame:
    """Apply a saved completion model to plays that started on or after the given date."""
    events, sessions, films = read_tables(spark, data_dir, EVENTS, SESSIONS, CONTENT)
    plays = build_plays(events).where(day_of("play_time") >= since)
    return CompletionModel.load(spark, model).score(plays, sessions, films)
