"""Upgrade conversion rates, subscriber growth, attribution and survival curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from playledger.functions.columns import is_event
from playledger.functions.times import Grain, day_of, period_start, seconds_between
from playledger.operators.ordered import group_and_sort, running_min
from playledger.operators.rows import union_by_name
from playledger.operators.summaries import (
    sum_by_key,
    count_by_segment,
    date_span,
    fill_calendar,
    running_total,
    survival_curve,
)
from playledger.subscriptions.lifecycle import first_upgrades
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import (
    AD_START,
    FREE,
    PLAY_COMPLETE,
    PREMIUM,
    SUBSCRIPTION_UPGRADE,
)


def upgrade_conversion(events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Compute the upgrade rate of active users who started on Free: overall, by age and by region.

    Also report the rate for *completers*, users who completed a film while on Free.
    """
    completions = events.where(is_event(PLAY_COMPLETE)).select(
        "user_id", "event_time", "event_id"
    )
    flag_dfs = [
        events.select("user_id", is_event(SUBSCRIPTION_UPGRADE).alias("upgraded")),
        timeline.attach(completions).select(
            "user_id", (col("plan") == FREE).alias("completer")
        ),
    ]
    active_users = (
        union_by_name(flag_dfs)
        .groupBy("user_id")
        .agg(
            bool_or("upgraded").alias("upgraded"),
            bool_or("completer").alias("completer"),
        )
    )
    counts = count_by_segment(
        _get_initially_free_users(timeline).join(active_users, "user_id"),
        {"age_group": "age_group", "region": "region"},
        {
            "eligible_users": lit(True),
            "upgraded_users": "upgraded",
            "completers": "completer",
            "upgraded_completers": col("completer") & col("upgraded"),
        },
    )
    return counts.select(
        "dimension",
        "segment",
        "eligible_users",
        "upgraded_users",
        try_divide("upgraded_users", "eligible_users").alias("conversion_rate"),
        "completers",
        "upgraded_completers",
        try_divide("upgraded_completers", "completers").alias("completer_rate"),
    )


def subscription_growth(timeline: PlanTimeline, grain: Grain = "day") -> DataFrame:
    """Count Premium entries, exits and end-of-period subscribers per day, week or month."""
    premium_intervals = timeline.intervals().where(col("plan") == PREMIUM)
    transitions = (
        premium_intervals.unpivot([], ["valid_from", "valid_to"], "edge", "time")
        .where(col("time").isNotNull())
        .select(
            period_start("time", grain).alias(grain),
            (col("edge") == "valid_from").cast("int").alias("entries"),
            (col("edge") == "valid_to").cast("int").alias("exits"),
        )
    )
    signups = timeline.users.select(period_start("signup_datetime", grain).alias(grain))
    return (
        fill_calendar(sum_by_key([grain], transitions, signups), grain, grain)
        .withColumn("net_change", col("entries") - col("exits"))
        .withColumn("premium_base", running_total("net_change", grain))
    )


def upgrade_attribution(events: DataFrame, films: DataFrame) -> DataFrame:
    """Attribute each user's first upgrade to the last film they completed at or before it."""
    relevant_events = events.where(
        is_event(PLAY_COMPLETE, AD_START, SUBSCRIPTION_UPGRADE)
    ).select(
        "user_id",
        "event_time",
        "event_id",
        "content_id",
        is_event(SUBSCRIPTION_UPGRADE).alias("is_upgrade"),
        is_event(PLAY_COMPLETE).alias("is_completion"),
    )
    upgrade_time = when(col("is_upgrade"), col("event_time"))
    completion = when(
        col("is_completion") & col("content_id").isNotNull(),
        struct("event_time", "event_id", "content_id"),
    )
    upgraded_users = (
        group_and_sort(
            relevant_events, ["user_id"], ["event_time", "is_upgrade", "event_id"]
        )
        .earlier(upgraded_at=running_min(upgrade_time))
        .rows.where(col("upgraded_at").isNull())
        .groupBy("user_id")
        .agg(
            F.min(upgrade_time).alias("upgrade_time"),
            F.max(completion).alias("last"),
            count_if("is_completion").alias("completions_before"),
            count_if(~col("is_completion") & ~col("is_upgrade")).alias("ads_before"),
        )
        .where(col("upgrade_time").isNotNull())
        .withColumn("content_id", col("last.content_id"))
    )
    return upgraded_users.join(films, "content_id", "left").select(
        "user_id",
        "upgrade_time",
        "content_id",
        "genre",
        seconds_between("last.event_time", "upgrade_time").alias(
            "seconds_since_completion"
        ),
        "completions_before",
        "ads_before",
    )


def time_to_upgrade_curve(events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of new Free users who have not yet upgraded.

    The cohort is users who signed up within the event log's date range. Users without an upgrade
    are censored on the log's last day.
    """
    first_day, last_day = date_span(events, "event_time")
    signup_day = day_of("signup_datetime")
    duration_days = datediff(coalesce(day_of("upgrade_time"), last_day), signup_day)
    observations = (
        _get_initially_free_users(timeline)
        .where(signup_day.between(first_day, last_day))
        .join(first_upgrades(events), "user_id", "left")
        .select(
            greatest(duration_days, lit(0)).alias("days_since_signup"),
            col("upgrade_time").isNotNull().alias("upgraded"),
        )
    )
    return survival_curve(observations, "days_since_signup", "upgraded", "still_free")


def premium_tenure_curve(events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of Premium subscriptions still active.

    Subscriptions that have not ended by the event log's last day are censored on that day.
    """
    intervals = timeline.intervals().where(col("plan") == PREMIUM)
    _, log_end = date_span(events, "event_time")
    intervals = intervals.withColumn("last_day", log_end)
    start_day = day_of("valid_from")
    end_day = day_of("valid_to")
    last_day = col("last_day")
    observations = intervals.where(start_day <= last_day).select(
        datediff(least(end_day, last_day), start_day).alias("days_on_premium"),
        coalesce(end_day <= last_day, lit(False)).alias("ended"),
    )
    return survival_curve(observations, "days_on_premium", "ended", "still_premium")


def _get_initially_free_users(timeline: PlanTimeline) -> DataFrame:
    initially_free = timeline.openings().where(col("opening_plan") == FREE)
    return timeline.users.join(initially_free, "user_id", "left_semi")
