"""Transformations that upgrade users from Free to Premium and keep the related tables consistent.

An upgrade is recorded as an event, as a plan history row and in `users.current_plan`. These
functions only compute rows; `plans.upgrades` writes them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playledger.functions.columns import ColumnOrName, as_column, is_event
from playledger.functions.draws import DEFAULT_SEED, random_int_between
from playledger.functions.times import (
    day_of,
    round_to_second,
    shift_time,
    timestamp_literal,
)
from playledger.operators.lookup import skew_safe_anti_join
from playledger.operators.numbering import (
    assign_next_ids,
    high_water_mark,
    add_row_numbers,
)
from playledger.operators.rows import last_per_key, union_by_name, update_from
from playledger.operators.sampling import is_sampled
from playledger.sources.scratch import stage
from playledger.vocabulary import (
    ENGAGEMENT_UPGRADE,
    FREE,
    PLAY_COMPLETE,
    PREMIUM,
    RECOVERED_FROM_LOG,
    SUBSCRIPTION_UPGRADE,
)

# Percentage of Free completions that trigger an upgrade, and the (min, max) delay in seconds.
UPGRADE_PERCENT = 5
UPGRADE_DELAY = (300, 899)


def filter_events_by_plan(events: DataFrame, users: DataFrame, plan: str) -> DataFrame:
    """Return the events of users whose current plan is `plan`.

    Aggregate before this join, not after it: an aggregation that can reuse the join's partitioning
    prevents Spark from splitting skewed partitions.
    """
    plan_users = users.where(col("current_plan") == plan)
    return events.join(plan_users, "user_id", "left_semi").select(*events.columns)


def first_upgrades(events: DataFrame) -> DataFrame:
    """Return the time of each user's earliest upgrade event as `upgrade_time`."""
    upgrades = events.where(is_event(SUBSCRIPTION_UPGRADE))
    return upgrades.groupBy("user_id").agg(F.min("event_time").alias("upgrade_time"))


def reduce_to_daily_upgrades(events: DataFrame) -> DataFrame:
    """Pre-aggregate the event log, preserving its dates and the result of `first_upgrades`.

    For each day, keep each user's earliest upgrade and a single row for all non-upgrade events.
    """
    is_upgrade = is_event(SUBSCRIPTION_UPGRADE)
    group_keys = (
        when(is_upgrade, col(name)).alias(name) for name in ("user_id", "event_type")
    )
    by_day = events.groupBy(day_of("event_time").alias("day"), *group_keys)
    return by_day.agg(F.min("event_time").alias("event_time")).drop("day")


def extract_upgrade_run_events(
    events: DataFrame, percent: int = UPGRADE_PERCENT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Extract the events that an upgrade run needs in a single scan of the log.

    Keep the sampled completions, the upgrades, and one row with the maximum ID of all other events.
    """
    is_relevant = _is_sampled_completion(percent, seed) | is_event(SUBSCRIPTION_UPGRADE)
    columns = ("user_id", "session_id", "event_time", "event_type")
    group_keys = (when(is_relevant, col(name)).alias(name) for name in columns)
    by_event = events.groupBy(when(is_relevant, col("event_id")), *group_keys)
    return by_event.agg(F.max("event_id").alias("event_id")).select(
        "event_id", *columns
    )


def upgrade_candidates(
    events: DataFrame,
    users: DataFrame,
    percent: int = UPGRADE_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the completions of Free users to select upgrade candidates.

    Return one row per user, session and `anchor_time`, with the resulting `upgrade_time`.
    Completions are sampled independently, so a user can be selected more than once.
    """
    delay = random_int_between(F.min("event_id"), "delay", *UPGRADE_DELAY, seed)
    candidates = (
        events.where(_is_sampled_completion(percent, seed))
        .withColumnRenamed("event_time", "anchor_time")
        .groupBy("user_id", "session_id", "anchor_time")
        .agg(shift_time("anchor_time", "second", delay).alias("upgrade_time"))
    )
    return filter_events_by_plan(candidates, users, FREE)


def number_candidates(candidates: DataFrame) -> DataFrame:
    """Add a 1-based `number` column, used to assign event and history IDs in the same order."""
    return add_row_numbers(
        stage(candidates), "number", ["user_id", "anchor_time", "session_id"]
    )


def upgrade_events(numbered_candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Build an upgrade event per candidate, with IDs continuing from the log's high-water mark."""
    return numbered_candidates.select(
        (col("number") + high_water_mark(events, "event_id")).alias("event_id"),
        "user_id",
        "session_id",
        col("upgrade_time").alias("event_time"),
        lit(SUBSCRIPTION_UPGRADE).alias("event_type"),
    )


def build_plan_changes(
    numbered_candidates: DataFrame, history: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a plan history row per candidate, timestamped with the run time."""
    change_id = col("number") + high_water_mark(history, "plan_change_id")
    changes = numbered_candidates.withColumn("plan_change_id", change_id)
    return _to_upgrade_history_rows(
        changes, round_to_second(timestamp_literal(run_time)), ENGAGEMENT_UPGRADE
    )


def apply_upgrades(users: DataFrame, upgraded: DataFrame) -> DataFrame:
    """Return `users` with `current_plan` set to Premium for every user in `upgraded`."""
    return update_from(users, upgraded, ["user_id"], {"current_plan": PREMIUM})


def upgrades_without_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the upgrade events of users who have no plan history."""
    return skew_safe_anti_join(
        events.where(is_event(SUBSCRIPTION_UPGRADE)), history, ["user_id"]
    )


def recovered_history(upgrades: DataFrame, history: DataFrame) -> DataFrame:
    """Build a backfill history row per upgrade event, timestamped with the event time."""
    order_by = ["user_id", "event_time", "event_id"]
    changes = assign_next_ids(
        stage(upgrades.select(*order_by)), history, "plan_change_id", order_by
    )
    return _to_upgrade_history_rows(changes, "event_time", RECOVERED_FROM_LOG)


def get_latest_observed_plans(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's `plan` according to their latest history row or upgrade event.

    The `evidence` column identifies the source. History takes precedence when timestamps tie.
    """
    history_plans = history.select(
        "user_id",
        col("change_time").alias("evidence_time"),
        "plan_change_id",
        col("to_plan").alias("plan"),
        lit("history").alias("evidence"),
    )
    event_plans = events.where(is_event(SUBSCRIPTION_UPGRADE)).select(
        "user_id",
        col("event_time").alias("evidence_time"),
        lit(PREMIUM).alias("plan"),
        lit("event").alias("evidence"),
    )
    # Events have a null plan_change_id and nulls sort first, so ties resolve to the history row.
    order_by = ["evidence_time", "plan_change_id"]
    latest = last_per_key(
        union_by_name([history_plans, event_plans]), ["user_id"], order_by
    )
    return latest.drop("plan_change_id")


def _is_sampled_completion(percent: int, seed: int) -> Column:
    return is_event(PLAY_COMPLETE) & is_sampled("event_id", percent, "upgrade", seed)


def _to_upgrade_history_rows(
    changes: DataFrame, change_time: ColumnOrName, reason: str
) -> DataFrame:
    return changes.select(
        "plan_change_id",
        "user_id",
        as_column(change_time).alias("change_time"),
        lit(FREE).alias("from_plan"),
        lit(PREMIUM).alias("to_plan"),
        lit(reason).alias("change_reason"),
    )
