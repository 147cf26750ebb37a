"""Audits for issues that constraints miss: inconsistent times, invalid sequences and late data."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from playledger.functions.bands import bucket_label, first_match
from playledger.functions.columns import is_event
from playledger.functions.times import day_of, seconds_between
from playledger.operators.ordered import running_max, nearest, group_and_sort
from playledger.operators.rows import union_by_name
from playledger.operators.summaries import sum_by_key, share_of_total
from playledger.vocabulary import (
    AD_START,
    ADD_WATCHLIST,
    APP_OPEN,
    BROWSE,
    CONTENT_VIEW,
    PLAY_COMPLETE,
    PLAY_START,
    SEARCH,
    SUBSCRIPTION_UPGRADE,
    UNKNOWN,
)

# Each event type must be preceded by one of its parent types in the same session.
SESSION_PARENTS = {
    BROWSE: (APP_OPEN,),
    SEARCH: (APP_OPEN,),
    CONTENT_VIEW: (BROWSE, SEARCH),
    SUBSCRIPTION_UPGRADE: (PLAY_COMPLETE,),
}

# Like SESSION_PARENTS, but the parent event must also have the same content_id.
TITLE_PARENTS = {
    ADD_WATCHLIST: (CONTENT_VIEW,),
    PLAY_START: (CONTENT_VIEW,),
    AD_START: (PLAY_START,),
    PLAY_COMPLETE: (PLAY_START,),
}

# The nullable column each known event type must populate. Parents are listed before children.
PAYLOAD_COLUMNS = {
    APP_OPEN: None,
    BROWSE: None,
    SEARCH: "search_query",
    CONTENT_VIEW: "content_id",
    ADD_WATCHLIST: "content_id",
    PLAY_START: "content_id",
    AD_START: "content_id",
    PLAY_COMPLETE: "content_id",
    SUBSCRIPTION_UPGRADE: None,
}

# Inclusive upper bound on the delay for each lateness band.
LATENESS_BANDS = (
    (timedelta(microseconds=-1), "ahead"),
    (timedelta(minutes=1), "minute"),
    (timedelta(hours=1), "hour"),
    (timedelta(days=1), "day"),
    (timedelta(days=3), "three_days"),
)
OVERFLOW_LATENESS_BAND = "older"


def session_timeline_audit(
    sessions: DataFrame, events: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per failed session or event check, with the gap in seconds if applicable."""
    enriched_sessions = (
        group_and_sort(sessions, ["user_id"], ["session_start", "session_id"])
        .earlier(busy_until=running_max("session_end"))
        .rows.join(users, "user_id", "left")
    )
    duration = seconds_between("session_start", "session_end")
    session_gaps = {
        "ends_before_start": -duration,
        "duration_mismatch": F.abs(col("session_duration_seconds") - duration),
        "before_signup": seconds_between("session_start", "signup_datetime"),
        "overlaps_earlier": seconds_between("session_start", "busy_until"),
    }
    event_gaps = {
        "event_before_session": seconds_between("event_time", "session_start"),
        "event_after_session": seconds_between("session_end", "event_time"),
    }
    enriched_events = events.join(
        sessions.withColumnRenamed("user_id", "owner"), "session_id"
    )
    event_conditions = {"event_user_mismatch": col("user_id") != col("owner")}
    return union_by_name(
        [
            _failed_checks(enriched_sessions, "session_id", session_gaps, {}),
            _failed_checks(enriched_events, "event_id", event_gaps, event_conditions),
        ]
    )


def plan_history_audit(history: DataFrame, users: DataFrame) -> DataFrame:
    """Check plan changes against each user's history and profile, returning one row per failure."""
    changes = (
        group_and_sort(history, ["user_id"], ["change_time", "plan_change_id"])
        .staged()
        .earlier(held=nearest("to_plan"), held_since=nearest("change_time"))
        .later(next_change=nearest("plan_change_id"))
        .rows.join(users, "user_id", "left")
    )
    is_latest = col("next_change").isNull()
    conditions = {
        "broken_chain": col("from_plan") != col("held"),
        "recorded_twice": col("to_plan") == col("held"),
        "same_second": col("change_time") == col("held_since"),
        "before_signup": col("change_time") < col("signup_datetime"),
        "not_current_plan": is_latest & (col("to_plan") != col("current_plan")),
    }
    failures = array(*(when(condition, name) for name, condition in conditions.items()))
    results = changes.select(
        explode(failures).alias("check_name"), "plan_change_id", "user_id"
    )
    return results.where(col("check_name").isNotNull())


def event_grammar_audit(events: DataFrame) -> DataFrame:
    """Count orphan events, missing payloads and duplicates per event type."""
    is_missing_payload = first_match(
        (
            (is_event(event_type), col(column).isNull())
            for event_type, column in PAYLOAD_COLUMNS.items()
            if column
        ),
        False,
    )
    event_counts = events.groupBy(
        *(name for name in events.columns if name != "event_id")
    ).count()
    audit_counts = event_counts.select(
        "event_type",
        col("count").alias("events"),
        when(is_missing_payload, col("count")).alias("without_payload"),
        (col("count") - 1).alias("double_fired"),
        # An event with a null content_id cannot match a parent on content_id.
        when(is_missing_payload & is_event(*TITLE_PARENTS), col("count")).alias(
            "without_parent"
        ),
    )
    content_events = events.where(col("content_id").isNotNull())
    return sum_by_key(
        ["event_type"],
        audit_counts,
        _find_orphan_events(events, ["session_id"], SESSION_PARENTS),
        _find_orphan_events(
            content_events, ["session_id", "content_id"], TITLE_PARENTS
        ),
    ).select(
        "event_type",
        is_event(*PAYLOAD_COLUMNS).alias("is_known"),
        "events",
        "without_parent",
        "without_payload",
        "double_fired",
    )


def feed_lateness_report(event_feed: DataFrame) -> DataFrame:
    """Count deliveries and redeliveries by received date and lateness band."""
    delay = col("received_at") - col("event_time")
    lateness = when(delay.isNull(), UNKNOWN).otherwise(
        bucket_label(delay, LATENESS_BANDS, OVERFLOW_LATENESS_BAND)
    )
    group_keys = ["received_day", "lateness"]
    labeled_feed = event_feed.select(
        "feed_id",
        "event_id",
        day_of("received_at").alias(group_keys[0]),
        lateness.alias(group_keys[1]),
    )
    # Count every delivery with an event ID as a redelivery, then subtract the first for each ID.
    deliveries = labeled_feed.distinct().select(
        *group_keys,
        lit(1).alias("deliveries"),
        col("event_id").isNotNull().cast("int").alias("redeliveries"),
    )
    first_deliveries = (
        labeled_feed.where(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(min_by(struct(*group_keys), "feed_id").alias("first"))
        .select("first.*", lit(-1).alias("redeliveries"))
    )
    return sum_by_key(group_keys, deliveries, first_deliveries).select(
        *group_keys,
        "deliveries",
        share_of_total("deliveries", "received_day").alias("share"),
        "redeliveries",
    )


def _failed_checks(
    df: DataFrame,
    id_column: str,
    gaps: Mapping[str, Column],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one failure row per positive gap or true condition. Conditions report a null gap."""
    checks = [(name, gap > 0, gap) for name, gap in gaps.items()]
    checks += [(name, failed, lit(None)) for name, failed in conditions.items()]
    results = (
        struct(
            when(failed, name).alias("check_name"),
            gap.cast("long").alias("gap_seconds"),
        )
        for name, failed, gap in checks
    )
    return (
        df.select(col(id_column).alias("row_id"), inline(array(*results)))
        .where(col("check_name").isNotNull())
        .select("check_name", "row_id", "gap_seconds")
    )


def _find_orphan_events(
    events: DataFrame, keys: Sequence[str], parents: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per event with no parent at or before its time in the same `keys` group."""
    flag_columns = {
        parent_types: f"seen_{'_'.join(parent_types)}"
        for parent_types in parents.values()
    }
    relevant_types = {
        *parents,
        *(event_type for parent_types in flag_columns for event_type in parent_types),
    }
    depth = first_match(
        (is_event(event_type), i) for i, event_type in enumerate(PAYLOAD_COLUMNS)
    )
    relevant_events = events.where(is_event(*sorted(relevant_types))).withColumn(
        "depth", depth
    )
    flagged = group_and_sort(
        relevant_events, keys, ["event_time", "depth", "event_id"]
    ).earlier(
        **{
            name: running_max(is_event(*parent_types))
            for parent_types, name in flag_columns.items()
        }
    )
    is_orphan = first_match(
        (is_event(event_type), ~coalesce(flag_columns[parent_types], lit(False)))
        for event_type, parent_types in parents.items()
    )
    return flagged.rows.where(is_orphan).select(
        "event_type", lit(1).alias("without_parent")
    )
