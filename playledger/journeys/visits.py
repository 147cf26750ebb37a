"""Sessionize events into visits by inactivity gap, independently of device-reported sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playledger.functions.times import seconds_between
from playledger.operators.ordered import nearest, group_and_sort, total

INACTIVITY_GAP_SECONDS = 1_800


def reconstruct_visits(
    events: DataFrame, pause_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit, splitting each user's events at gaps longer than `pause_seconds`.

    Multiple `logged_sessions` in a visit suggest a device that splits sessions, or a shared
    account. A shared account may never be idle, so visits are also aggregated incrementally.
    """
    gap_seconds = seconds_between("previous_time", "event_time")
    is_new_visit = gap_seconds > pause_seconds
    visit_index = coalesce("cuts", lit(0)) + when(is_new_visit, 1).otherwise(0)
    sort_key = struct("event_time", "event_id")
    user_events = events.select(
        "user_id", "event_time", "event_id", "event_type", "session_id"
    )
    return (
        group_and_sort(user_events, ["user_id"], ["event_time", "event_id"])
        .staged()
        .earlier(previous_time=nearest("event_time"))
        .earlier(cuts=total(when(is_new_visit, 1)))
        .rows.groupBy("user_id", (visit_index + 1).alias("visit_number"))
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            min_by("event_type", sort_key).alias("entry_type"),
            max_by("event_type", sort_key).alias("exit_type"),
            count("*").alias("events"),
            count_distinct("session_id").alias("logged_sessions"),
            F.max(when(is_new_visit, gap_seconds)).alias("seconds_away"),
        )
    )
