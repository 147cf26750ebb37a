"""Watchlist intent metrics: add rates, play rates and the unplayed backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from playledger.engagement.plays import filter_title_events, with_genre
from playledger.functions.columns import is_event
from playledger.functions.times import day_of
from playledger.operators.numbering import add_row_numbers
from playledger.operators.summaries import count_by_segment, date_span
from playledger.vocabulary import ADD_WATCHLIST, CONTENT_VIEW, PLAY_START


def watchlist_intent(events: DataFrame, films: DataFrame) -> DataFrame:
    """Compute view-to-add and add-to-play conversion rates, overall and by genre."""
    user_titles = _aggregate_user_titles(
        filter_title_events(events, CONTENT_VIEW, ADD_WATCHLIST, PLAY_START)
    )
    is_viewed = col("viewed")
    is_added = col("adds") > 0
    counts = count_by_segment(
        with_genre(user_titles.where(is_viewed | is_added), films),
        {"genre": "genre"},
        {
            "viewed_pairs": is_viewed,
            "viewed_added_pairs": is_viewed & is_added,
            "added_pairs": is_added,
            "played_pairs": "played_since",
        },
    )
    return counts.select(
        "dimension",
        "segment",
        "viewed_pairs",
        "viewed_added_pairs",
        try_divide("viewed_added_pairs", "viewed_pairs").alias("add_rate"),
        "added_pairs",
        "played_pairs",
        try_divide("played_pairs", "added_pairs").alias("play_rate"),
    )


def watchlist_backlog(events: DataFrame, films: DataFrame) -> DataFrame:
    """Return the titles each user added and has not played since, ranked oldest first."""
    user_titles = _aggregate_user_titles(
        filter_title_events(events, ADD_WATCHLIST, PLAY_START)
    )
    backlog = add_row_numbers(
        user_titles.where((col("adds") > 0) & ~col("played_since")),
        "list_position",
        order=["first_added", "content_id"],
        within=["user_id"],
        like=filter_title_events(events, ADD_WATCHLIST).withColumnRenamed(
            "event_time", "first_added"
        ),
    )
    _, last_day = date_span(events, "event_time")
    return backlog.join(films, "content_id", "left").select(
        "user_id",
        "content_id",
        "title",
        "first_added",
        "adds",
        datediff(last_day, day_of("first_added")).alias("days_waiting"),
        col("list_position").cast("int"),
    )


def _aggregate_user_titles(events: DataFrame) -> DataFrame:
    first_added = F.min(when(is_event(ADD_WATCHLIST), col("event_time")))
    last_played = F.max(when(is_event(PLAY_START), col("event_time")))
    return events.groupBy("user_id", "content_id").agg(
        bool_or(is_event(CONTENT_VIEW)).alias("viewed"),
        count_if(is_event(ADD_WATCHLIST)).alias("adds"),
        first_added.alias("first_added"),
        coalesce(last_played >= first_added, lit(False)).alias("played_since"),
    )
