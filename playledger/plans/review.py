"""The weekly and monthly business review.

Churn and reach count distinct users rather than events, so daily values cannot be summed into
monthly ones. Each grain is computed from user-level data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from playledger.engagement.activity import cohort_retention
from playledger.engagement.ads import aggregate_daily_free_viewing, monetization_metrics
from playledger.engagement.plays import completion_rate
from playledger.functions.columns import is_event
from playledger.functions.times import Grain, day_of, period_start
from playledger.operators.rows import union_by_name
from playledger.operators.summaries import (
    sum_by_key,
    date_span,
    fill_calendar,
    running_total,
)
from playledger.plans.report_sets import ReportSet
from playledger.sources.readers import read_tables
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, SESSIONS, USERS
from playledger.sources.scratch import stage, work_sets
from playledger.subscriptions.conversion import subscription_growth
from playledger.subscriptions.lifecycle import reduce_to_daily_upgrades
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import AD_START, COMPLETION_PERCENT, FREE, PREMIUM

REVIEW_TABLE = "review"
REVIEW_GRAINS = ("week", "month")


def churn_and_reach(
    events: DataFrame, timeline: PlanTimeline, grains: Sequence[Grain]
) -> DataFrame:
    """Compute subscriber gains, losses and Free user ad reach for each grain and period in the log.

    A subscriber counts as gained or lost if their plan differs between the start and end of the
    period, so one who churns and resubscribes within the period counts as neither.
    """
    premium_intervals = stage(timeline.intervals().where(col("plan") == PREMIUM))
    is_free = col("plan") == FREE
    free_ads = count_if(is_free & is_event(AD_START))
    user_days = stage(
        timeline.attach(
            events.select("user_id", "event_time", "event_id", "event_type")
        )
        .groupBy("user_id", day_of("event_time").alias("day"))
        .agg(bool_or(is_free).alias("free"), free_ads.alias("ads"))
    )
    return union_by_name(
        _churn_and_reach_for_grain(premium_intervals, user_days, grain)
        for grain in dict.fromkeys(grains)
    )


def publish_review(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    grains: Sequence[Grain] = REVIEW_GRAINS,
    threshold: int = COMPLETION_PERCENT,
) -> ReportSet:
    """Atomically overwrite the review and its supporting reports under `output_path`.

    The supporting reports are `completion_rate` at `threshold`, plus `subscription_growth`,
    `monetization_metrics` and `cohort_retention` with a `_by_<grain>` suffix.
    """
    events, sessions, films, users, history = read_tables(
        spark, data_dir, EVENTS, SESSIONS, CONTENT, USERS, PLAN_HISTORY
    )
    report_set = ReportSet(spark, output_path)
    with work_sets():
        daily_upgrades = stage(reduce_to_daily_upgrades(events))
        timeline = PlanTimeline(users, history, daily_upgrades)
        grain_builders = (
            partial(subscription_growth, timeline),
            partial(
                monetization_metrics,
                stage(aggregate_daily_free_viewing(events, timeline)),
                daily_upgrades,
            ),
            partial(cohort_retention, users, events),
        )
        review = churn_and_reach(events, timeline, grains)
        completion_builder = partial(
            completion_rate, events, sessions, films, timeline, threshold
        )
        reports = {REVIEW_TABLE: lambda: review, "completion_rate": completion_builder}
        reports |= {
            f"{f.func.__name__}_by_{g}": partial(f, g)
            for f in grain_builders
            for g in grains
        }
        report_set.replace(reports)
    return report_set


def _churn_and_reach_for_grain(
    premium_intervals: DataFrame, user_days: DataFrame, grain: Grain
) -> DataFrame:
    def truncate_to_period(time_col: str) -> Column:
        return period_start(time_col, grain).alias("period_start")

    def to_indicator(condition: Column, name: str) -> Column:
        return condition.cast("int").alias(name)

    user_net_change = F.sum(when(col("edge") == "valid_from", 1).otherwise(-1))
    transitions = (
        premium_intervals.unpivot("user_id", ["valid_from", "valid_to"], "edge", "time")
        .where(isnotnull("time"))
        .groupBy(truncate_to_period("time"), "user_id")
        .agg(
            to_indicator(user_net_change > 0, "gained"),
            to_indicator(user_net_change < 0, "lost"),
        )
    )
    reach = user_days.groupBy(truncate_to_period("day"), "user_id").agg(
        to_indicator(bool_or("free"), "free_users"),
        F.sum("ads").alias("free_ads"),
        to_indicator(F.sum("ads") > 0, "free_users_reached"),
    )
    counts = sum_by_key(
        ["period_start"], transitions.drop("user_id"), reach.drop("user_id")
    )
    first_day, last_day = date_span(user_days, "day")
    net_adds = col("gained") - col("lost")
    opening_base = col("closing_base") - net_adds
    return (
        fill_calendar(counts, "period_start", grain)
        .withColumn("closing_base", running_total(net_adds, "period_start"))
        .where(col("period_start").between(period_start(first_day, grain), last_day))
        .select(
            *(
                lit(grain).alias("grain"),
                "period_start",
                opening_base.alias("opening_base"),
            ),
            *(
                "gained",
                "lost",
                "closing_base",
                try_divide("lost", opening_base).alias("churn_rate"),
            ),
            *("free_users", "free_ads", "free_users_reached"),
            try_divide("free_users_reached", "free_users").alias("ad_reach"),
        )
    )
