"""Entry points that run each subscription report on a data directory or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import Grain
from playledger.sources.readers import read_tables
from playledger.sources.schemas import CONTENT, EVENTS, PLAN_HISTORY, USERS
from playledger.subscriptions import conversion, lifecycle
from playledger.subscriptions.timeline import PlanTimeline


def plan_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's plan history as contiguous validity intervals."""
    return PlanTimeline(*read_tables(spark, data_dir, USERS, PLAN_HISTORY)).intervals()


def plan_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user's plan as of the event time, based on the plan history."""
    events, users, history = read_tables(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)
    return PlanTimeline(users, history).attach(
        events.select("event_id", "user_id", "event_time")
    )


def upgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upgrade job: return the completions it would select, without writing."""
    return lifecycle.upgrade_candidates(*read_tables(spark, data_dir, EVENTS, USERS))


def upgrades_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill: return the upgrade events of users who have no plan history."""
    events, history = read_tables(spark, data_dir, EVENTS, PLAN_HISTORY)
    unmatched_upgrades = lifecycle.upgrades_without_history(events, history)
    return unmatched_upgrades.select("event_id", "user_id", "session_id", "event_time")


def upgrade_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Free-to-Premium conversion rate overall, by age group and by region."""
    events, users, history = read_tables(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)
    return conversion.upgrade_conversion(events, PlanTimeline(users, history, events))


def subscription_growth(
    spark: SparkSession, data_dir: str, grain: Grain = "day"
) -> DataFrame:
    """Count Premium entries, exits and end-of-period subscribers per day, week or month."""
    timeline = PlanTimeline(*read_tables(spark, data_dir, USERS, PLAN_HISTORY, EVENTS))
    return conversion.subscription_growth(timeline, grain)


def upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first upgrade with the last completed film and the prior ad count."""
    return conversion.upgrade_attribution(
        *read_tables(spark, data_dir, EVENTS, CONTENT)
    )


def time_to_upgrade_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of new Free users still on Free, by days since signup."""
    events, users, history = read_tables(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)
    return conversion.time_to_upgrade_curve(
        events, PlanTimeline(users, history, events)
    )


def premium_tenure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of Premium subscriptions still active, by tenure in days."""
    events, users, history = read_tables(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)
    return conversion.premium_tenure_curve(events, PlanTimeline(users, history, events))
