"""Ad hoc event report, parameterized by event type, plan and time range."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playledger.functions.columns import is_event
from playledger.functions.times import timestamp_literal


def events_by_region(
    events: DataFrame,
    users: DataFrame,
    event_types: Sequence[str],
    plan: str,
    after: datetime,
    until: datetime,
) -> DataFrame:
    """Aggregate events in (`after`, `until`] by region and type for active users now on `plan`.

    Parameters become literals in the query plan, never SQL text, so there is no injection risk.
    """
    event_time = col("event_time")
    filtered_events = events.where(
        is_event(*event_types)
        & (event_time > timestamp_literal(after))
        & (event_time <= timestamp_literal(until))
    )
    return (
        filtered_events.join(
            users.where((col("current_plan") == plan) & col("is_active")), "user_id"
        )
        .groupBy("region", "event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count_distinct("content_id").alias("titles"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
    )
