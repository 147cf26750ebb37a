"""Ad metrics for the Free plan, based on each user's plan at event time, not their current plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from playledger.engagement.plays import (
    plays_with_ad_count,
    plays_with_ad_exposure,
    with_device,
    with_plan,
)
from playledger.functions.columns import is_event
from playledger.functions.times import Grain, day_of, period_start
from playledger.operators.rows import first_per_key
from playledger.operators.summaries import sum_by_key, count_by_segment
from playledger.subscriptions.lifecycle import first_upgrades
from playledger.subscriptions.timeline import PlanTimeline
from playledger.vocabulary import AD_START, FREE, PLAY_START

# Plays with at least this many ads are grouped into a single ad load bucket.
AD_LOAD_CAP = 4


def ad_exposure_rate(
    events: DataFrame, sessions: DataFrame, timeline: PlanTimeline
) -> DataFrame:
    """Compute the share of Free plays with at least one ad, overall and by device."""
    plays = with_plan(plays_with_ad_exposure(events), events, timeline)
    counts_df = count_by_segment(
        with_device(plays.where(col("plan") == FREE), sessions),
        {"device": "device_type"},
        {"free_plays": lit(True), "exposed_plays": "ad_exposed"},
    )
    return counts_df.withColumn(
        "exposure_rate", try_divide("exposed_plays", "free_plays")
    )


def free_plays_with_ad_count(events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Return Free plays with their ad count in the `ads` column."""
    return with_plan(plays_with_ad_count(events), events, timeline).where(
        col("plan") == FREE
    )


def ad_load_vs_completion(events: DataFrame, timeline: PlanTimeline) -> DataFrame:
    """Compute the completion rate of Free plays by number of ads shown."""
    return (
        free_plays_with_ad_count(events, timeline)
        .groupBy(least("ads", lit(AD_LOAD_CAP)).cast("int").alias("ad_load"))
        .agg(count("*").alias("plays"), count_if("completed").alias("completed_plays"))
        .withColumn("completion_rate", col("completed_plays") / col("plays"))
    )


def count_first_upgrades(events: DataFrame, grain: Grain = "day") -> DataFrame:
    """Count users by the period of their earliest logged upgrade."""
    by_period = first_upgrades(events).groupBy(
        period_start("upgrade_time", grain).alias(grain)
    )
    return by_period.agg(count("*").alias("first_upgrades"))


def aggregate_daily_free_viewing(
    events: DataFrame, timeline: PlanTimeline
) -> DataFrame:
    """Count `free_ads` and `free_plays` per `day` and user in a single scan of the event log."""
    is_ad = is_event(AD_START)
    starts_df = events.where(is_ad | (is_event(PLAY_START) & isnotnull("content_id")))
    # Deduplicate each play to its first start. Each ad gets a unique key so all ads are kept.
    keyed_df = starts_df.withColumn("ad_id", when(is_ad, col("event_id")))
    keys = ["session_id", "content_id", "ad_id"]
    order_cols = ["event_time", "event_id"]
    deduped_df = first_per_key(
        keyed_df.select(*keys, *order_cols, "user_id"), keys, order_cols
    )
    return (
        timeline.attach(deduped_df, like=starts_df)
        .where(col("plan") == FREE)
        .groupBy(day_of("event_time").alias("day"), "user_id")
        .agg(
            count("ad_id").alias("free_ads"),
            count_if(isnull("ad_id")).alias("free_plays"),
        )
    )


def monetization_metrics(
    viewing: DataFrame, calendar: DataFrame, grain: Grain = "day"
) -> DataFrame:
    """Compute Free ad impressions, reach, Free plays and first upgrades per period with events.

    `viewing` is the output of `aggregate_daily_free_viewing` for the event log. `calendar` is
    either the event log itself or the output of `reduce_to_daily_upgrades` for it.
    """
    ad_count = F.sum("free_ads")
    user_metrics_df = (
        viewing.groupBy(period_start("day", grain).alias(grain), "user_id")
        .agg(
            ad_count.alias("free_ads"),
            (ad_count > 0).cast("int").alias("free_users_reached"),
            F.sum("free_plays").alias("free_plays"),
        )
        .drop("user_id")
    )
    periods_df = calendar.select(period_start("event_time", grain).alias(grain))
    return sum_by_key(
        [grain], periods_df, user_metrics_df, count_first_upgrades(calendar, grain)
    ).select(
        grain,
        "free_ads",
        "free_users_reached",
        "free_plays",
        try_divide("free_ads", "free_plays").alias("ads_per_free_play"),
        "first_upgrades",
    )
