"""Exact active user counts over time.

The event log is first deduplicated to one row per user and date. Even the most active account
then has at most one row per calendar day, so windows partitioned by user are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lit,
    median,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from playledger.engagement.plays import play_aggregates, with_genre
from playledger.functions.times import (
    GRAINS,
    Grain,
    day_of,
    period_start,
    periods_between,
)
from playledger.operators.summaries import (
    sum_by_key,
    date_span,
    fill_calendar,
    running_total,
)
from playledger.sources.scratch import stage
from playledger.subscriptions.lifecycle import first_upgrades

# Trailing window lengths for `rolling_active_users`, in days.
ROLLING_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def get_active_periods(events: DataFrame, key_col: str, grain: str) -> DataFrame:
    """Return one row per key and active `period`, with the key's `previous` active period."""
    active_df = events.select(
        key_col, period_start("event_time", grain).alias("period")
    ).distinct()
    period_window = Window.partitionBy(key_col).orderBy("period")
    return active_df.withColumn("previous", lag("period").over(period_window))


def explode_grains(date_col: str) -> Column:
    """Explode a date into (`grain`, `period_start`) rows for its day, week and month."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start(date_col, grain).alias("period_start"),
        )
        for grain in GRAINS
    )
    return inline(array(*periods))


def engagement_kpis(events: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute active users, active sessions, plays and watch time per day, week and month."""

    def count_active_keys(key_col: str, metric: str) -> DataFrame:
        # Count each key once per period, on its first active day in that period.
        daily_df = (
            get_active_periods(events, key_col, "day")
            .groupBy("period", "previous")
            .count()
        )
        return (
            daily_df.select(
                explode_grains("period"), "previous", col("count").alias(metric)
            )
            .where(col("previous").isNull() | (col("previous") < col("period_start")))
            .drop("previous")
        )

    daily_plays_df = plays.groupBy(day_of("play_time").alias("day")).agg(
        *play_aggregates()
    )
    return sum_by_key(
        ["grain", "period_start"],
        count_active_keys("user_id", "active_users"),
        count_active_keys("session_id", "active_sessions"),
        daily_plays_df.select(
            explode_grains("day"), "plays", "completed_plays", "watch_seconds"
        ),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day distinct users and stickiness for each calendar day.

    Each active day counts its user for the window length, excluding any overlap with the window
    of their previous active day. Each interval contributes a +1 and a -1 delta to a running total.
    """
    gaps_df = (
        get_active_periods(events, "user_id", "day")
        .groupBy("period", "previous")
        .count()
    )

    def build_delta(day: Column, metric: str, delta: Column) -> Column:
        fields = (
            (delta if name == metric else lit(0)).alias(name)
            for name in ROLLING_WINDOWS
        )
        return struct(day.alias("day"), *fields)

    deltas = []
    for metric, window_days in ROLLING_WINDOWS.items():
        interval_start = greatest("period", date_add("previous", window_days))
        deltas.append(build_delta(interval_start, metric, col("count")))
        deltas.append(
            build_delta(date_add("period", window_days), metric, -col("count"))
        )
    daily_df = fill_calendar(
        sum_by_key(["day"], gaps_df.select(inline(array(*deltas)))), "day"
    )
    totals_df = daily_df.withColumns(
        {name: running_total(name, "day") for name in ROLLING_WINDOWS}
    )
    return (
        totals_df.withColumn("still_to_come", running_total("daily_users", desc("day")))
        .where(col("still_to_come") > 0)
        .select(
            "day",
            *ROLLING_WINDOWS,
            try_divide("daily_users", "monthly_users").alias("stickiness"),
        )
    )


def weekly_user_lifecycle(events: DataFrame) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count lapsed users."""
    gap_days = datediff("period", "previous")
    weekly_df = (
        get_active_periods(events, "user_id", "week")
        .groupBy(col("period").alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(gap_days.isNull()).alias("new_users"),
            count_if(gap_days == 7).alias("retained_users"),
            count_if(gap_days > 7).alias("returning_users"),
        )
    )
    prev_week_users = lag("active_users", default=0).over(Window.orderBy("week_start"))
    return fill_calendar(weekly_df, "week_start", "week").withColumn(
        "lapsed_users", prev_week_users - col("retained_users")
    )


def cohort_retention(
    users: DataFrame, events: DataFrame, grain: Grain = "week"
) -> DataFrame:
    """Compute each signup cohort's retention rate per period, through the end of the event log."""
    cohort_col = f"cohort_{grain}"
    age_col = f"{grain}s_since"
    cohorts_df = users.select(
        "user_id", period_start("signup_datetime", grain).alias(cohort_col)
    )
    _, last_day = date_span(events, "event_time")
    grid_df = (
        cohorts_df.groupBy(cohort_col)
        .agg(count("*").alias("cohort_size"))
        .withColumn("last", period_start(last_day, grain))
        .withColumn("age", periods_between(cohort_col, "last", grain))
        .where(col("age") >= 0)
        .withColumn(age_col, explode(sequence(lit(0), "age")))
    )
    active_counts_df = (
        events.select("user_id", period_start("event_time", grain).alias("period"))
        .distinct()
        .join(cohorts_df, "user_id")
        .groupBy(
            cohort_col, periods_between(cohort_col, "period", grain).alias(age_col)
        )
        .count()
    )
    active_users = coalesce("count", lit(0))
    return grid_df.join(active_counts_df, [cohort_col, age_col], "left").select(
        cohort_col,
        age_col,
        "cohort_size",
        active_users.alias("active_users"),
        (active_users / col("cohort_size")).alias("retention_rate"),
    )


def viewing_around_upgrade(
    events: DataFrame,
    plays: DataFrame,
    users: DataFrame,
    weeks: int = 4,
    shared_accounts: Sequence[int] = (),
) -> DataFrame:
    """Compute weekly plays and watch time per user before and after their first upgrade.

    Week 1 begins the day after the upgrade and week -1 ends the day before it. The upgrade day is
    excluded, since an upgrade usually follows a play. A user is included in a week only if the
    event log covers the full week and they had signed up by its start.

    A single shared account can dominate the mean, as `largest_user_share` shows. For trends, use
    `relative_viewing`, which weights viewers equally by normalizing each user's weekly plays by
    their own weekly average. Shared accounts are excluded only if listed in `shared_accounts`.
    """
    users = users.where(~col("user_id").isin(*shared_accounts))
    first_day, last_day = date_span(events, "event_time")
    upgraders_df = stage(
        first_upgrades(events).join(
            users.select("user_id", "signup_datetime"), "user_id"
        )
    )
    upgrade_day = day_of("upgrade_time")
    week = col("week")
    week_start = date_add(upgrade_day, when(week > 0, 7 * week - 6).otherwise(7 * week))
    eligible_weeks_df = (
        upgraders_df.withColumn("week", explode(sequence(lit(-weeks), lit(weeks))))
        .where((week != 0) & (week_start >= day_of("signup_datetime")))
        .where((week_start >= first_day) & (date_add(week_start, 6) <= last_day))
    )
    offset = datediff("day", upgrade_day)
    weekly_viewing_df = (
        plays.groupBy("user_id", day_of("play_time").alias("day"))
        .agg(count("*").alias("plays"), F.sum("watch_seconds").alias("seconds"))
        .join(upgraders_df, "user_id")
        .groupBy(
            "user_id",
            (signum(offset) * ceil(F.abs(offset) / 7)).cast("int").alias("week"),
        )
        .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    )
    user_avg_plays = avg("plays").over(Window.partitionBy("user_id"))
    return (
        eligible_weeks_df.join(weekly_viewing_df, ["user_id", "week"], "left")
        .fillna(0, ["plays", "seconds"])
        .withColumn("relative", try_divide("plays", user_avg_plays))
        .groupBy("week")
        .agg(
            count("*").alias("users"),
            count_if(col("plays") > 0).alias("viewers"),
            avg("relative").alias("relative_viewing"),
            median("plays").alias("median_plays"),
            avg("plays").alias("plays_per_user"),
            avg("seconds").alias("watch_seconds_per_user"),
            try_divide(F.max("plays"), F.sum("plays")).alias("largest_user_share"),
        )
    )


def user_engagement_profile(
    users: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
    plays: DataFrame,
    films: DataFrame,
) -> DataFrame:
    """Return one row per user with sessions, active days, plays, main device and top genre."""

    def get_most_frequent(label_col: str, count_col: str) -> Column:
        sort_key = struct(-col(count_col), col(label_col))
        return F.min(when(col(label_col).isNotNull(), sort_key))[label_col]

    session_stats_df = (
        sessions.groupBy("user_id", "device_type")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("sessions"),
            get_most_frequent("device_type", "count").alias("main_device"),
        )
    )
    activity_stats_df = (
        events.groupBy("user_id", day_of("event_time"))
        .agg(F.max("event_time").alias("latest"))
        .groupBy("user_id")
        .agg(count("*").alias("active_days"), F.max("latest").alias("last_event_time"))
    )
    sum_cols = ["plays", "completed_plays", "watch_seconds"]
    viewing_stats_df = (
        with_genre(plays, films)
        .groupBy("user_id", "genre")
        .agg(*play_aggregates())
        .groupBy("user_id")
        .agg(
            *(F.sum(c).alias(c) for c in sum_cols),
            get_most_frequent("genre", "plays").alias("top_genre"),
        )
    )
    return (
        users.select("user_id")
        .join(session_stats_df, "user_id", "left")
        .join(activity_stats_df, "user_id", "left")
        .join(viewing_stats_df, "user_id", "left")
        .fillna(0, ["sessions", "active_days", *sum_cols])
    )
