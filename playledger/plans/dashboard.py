"""Build the tables for the executive dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, try_divide

from playledger.engagement.activity import engagement_kpis
from playledger.engagement.ads import (
    count_first_upgrades,
    aggregate_daily_free_viewing,
    monetization_metrics,
)
from playledger.engagement.devices import device_breakdown
from playledger.engagement.plays import build_plays, play_aggregates
from playledger.functions.columns import is_event
from playledger.functions.times import day_of
from playledger.operators.summaries import sum_by_key, fill_calendar, running_total
from playledger.plans.report_sets import ReportSet
from playledger.sources.readers import read_tables
from playledger.sources.schemas import EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import stage, work_sets
from playledger.subscriptions.conversion import subscription_growth
from playledger.subscriptions.lifecycle import reduce_to_daily_upgrades
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import AD_START, MOBILE, TV, WEB

DAILY_TABLE = "daily"

_DEVICE_COLUMNS = {"mobile_sessions": MOBILE, "web_sessions": WEB, "tv_sessions": TV}


def daily_overview(
    events: DataFrame,
    plays: DataFrame,
    daily_upgrades: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Return the top-level KPIs for every day in the event log's date range.

    `daily_upgrades` is the output of `reduce_to_daily_upgrades`, or the full event log.
    """
    activity = events.groupBy(day_of("event_time").alias("day")).agg(
        count_distinct("user_id").alias("active_users"),
        count_if(is_event(AD_START)).alias("ads"),
    )
    play_metrics = plays.groupBy(day_of("play_time").alias("day")).agg(
        *play_aggregates()
    )
    upgrade_counts = count_first_upgrades(daily_upgrades)
    event_metrics = fill_calendar(
        sum_by_key(["day"], activity, play_metrics, upgrade_counts), "day"
    )

    session_counts = sessions.groupBy(day_of("session_start").alias("day")).agg(
        count("*").alias("sessions"),
        *(
            count_if(col("device_type") == d).alias(name)
            for name, d in _DEVICE_COLUMNS.items()
        ),
    )
    signups = users.select(
        day_of("signup_datetime").alias("day"), lit(1).alias("signups")
    )
    return (
        event_metrics.join(sum_by_key(["day"], session_counts, signups), "day", "left")
        .fillna(0)
        .select(
            "day",
            "active_users",
            "sessions",
            *_DEVICE_COLUMNS,
            "signups",
            "plays",
            "completed_plays",
            try_divide("completed_plays", "plays").alias("completion_rate"),
            "ads",
            "first_upgrades",
            running_total("first_upgrades", "day").alias("upgraded_to_date"),
        )
    )


def refresh_dashboard(spark: SparkSession, data_dir: str, output: str) -> ReportSet:
    """Atomically replace the daily table and the four dashboard feeds under `output`."""
    events, sessions, users, history = read_tables(
        spark, data_dir, EVENTS, SESSIONS, USERS, PLAN_HISTORY
    )
    report_set = ReportSet(spark, output)
    with work_sets():
        plays = stage(build_plays(events))
        daily_upgrades = stage(reduce_to_daily_upgrades(events))
        timeline = PlanTimeline(users, history, daily_upgrades)
        growth = subscription_growth(timeline)
        free_viewing = aggregate_daily_free_viewing(events, timeline)
        report_set.replace(
            {
                DAILY_TABLE: lambda: daily_overview(
                    events, plays, daily_upgrades, sessions, users
                ),
                "engagement_kpis": lambda: engagement_kpis(events, plays),
                "subscription_growth": lambda: growth,
                "device_breakdown": lambda: device_breakdown(sessions),
                "monetization_metrics": lambda: monetization_metrics(
                    free_viewing, daily_upgrades
                ),
            }
        )
    return report_set
