"""Entry points that run each job once on a data directory and return its output.

The input directory is never modified. Jobs that alter tables work on a scratch copy, so these
functions are safe to use for a dry run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.draws import DEFAULT_SEED
from playledger.functions.times import Grain
from playledger.plans import (
    batch_insert,
    erasure,
    event_log,
    loading,
    nightly,
    review,
    upgrades,
)
from playledger.plans.access_paths import AccessPathStore
from playledger.plans.daily_activity import DailyActivity
from playledger.plans.dashboard import DAILY_TABLE, refresh_dashboard
from playledger.plans.full_run import build_warehouse
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import (
    EVENT_FEED,
    EVENTS,
    FILM_FEED,
    PLAN_HISTORY,
    SESSION_FEED,
    SESSIONS,
    TABLES,
    USER_FEED,
    USERS,
    FeedSpec,
    get_child_tables,
)
from playledger.sources.scratch import new_scratch_path
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions.lifecycle import UPGRADE_PERCENT
from playledger.vocabulary import COMPLETION_PERCENT


def warehouse_create_and_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and load the five tables, and return a profile of every stored column."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
    loading.create_and_load(warehouse, data_dir)
    return loading.describe_tables(warehouse)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a warehouse from the raw feeds and return the row count reconciliation."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
    return build_warehouse(warehouse, data_dir)


def warehouse_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four feeds into the stored tables and return each record's outcome."""
    return nightly.run_nightly(Warehouse.copy_of(spark, data_dir, *TABLES), data_dir)


def atomic_batch_insert(
    spark: SparkSession, data_dir: str, batch_size: int = batch_insert.BATCH_SIZE
) -> DataFrame:
    """Insert new films, users and sessions in atomic batches and return each row's outcome."""
    warehouse = Warehouse.copy_of(spark, data_dir, *EVENTS.parents)
    return batch_insert.insert_batches(warehouse, data_dir, batch_size)


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase inactive accounts and return each user's row counts before and after."""
    warehouse = Warehouse.copy_of(spark, data_dir, USERS, *get_child_tables(USERS))
    return erasure.erase_accounts(warehouse)


def film_catalog_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalog with the valid rows of the film feed and return it."""
    return _reload_table(spark, data_dir, FILM_FEED)


def user_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the users table with the valid rows of the account export and return it."""
    return _reload_table(spark, data_dir, USER_FEED)


def session_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the sessions table with the valid rows of the session feed and return it."""
    return _reload_table(spark, data_dir, SESSION_FEED)


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account export and return all users with the action taken on each."""
    warehouse = Warehouse.copy_of(spark, data_dir, USERS)
    return loading.upsert_users(
        warehouse, read_validated_table(spark, data_dir, USER_FEED)
    )


def event_log_append(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Append the tracker's event feed to the log and return each record's outcome."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, *EVENTS.parents)
    feed_df = read_validated_table(spark, data_dir, EVENT_FEED)
    return event_log.append_feed_events(warehouse, feed_df, strict=strict).drop(
        "id_clash"
    )


def event_log_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event log and return the logged, kept and removed counts by type."""
    return event_log.deduplicate_events(Warehouse.copy_of(spark, data_dir, EVENTS))


def event_log_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the log with one `app_open` per session and contiguous ids."""
    return event_log.rebuild_log(Warehouse.copy_of(spark, data_dir, SESSIONS, EVENTS))


def derive_completion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the completion events that the tracker failed to log."""
    return event_log.append_missing_completions(
        Warehouse.copy_of(spark, data_dir, EVENTS)
    )


def subscription_upgrade_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 4, 7, 3),
    percent: int = UPGRADE_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the upgrade lifecycle and return each candidate's event, history row and plan."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, USERS, PLAN_HISTORY)
    return upgrades.run_upgrades(warehouse, run_time, percent, seed)


def plan_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing plan history rows from the upgrade events and return the full history."""
    warehouse = Warehouse.copy_of(spark, data_dir, EVENTS, PLAN_HISTORY)
    upgrades.backfill_plan_history(warehouse)
    return warehouse.read(PLAN_HISTORY)


def current_plan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each user's plan from the history and event log, returning the old and new values."""
    warehouse = Warehouse.copy_of(spark, data_dir, USERS, PLAN_HISTORY, EVENTS)
    return upgrades.repair_current_plans(warehouse)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the dashboard tables and return the daily table."""
    tables = refresh_dashboard(
        spark, data_dir, location or new_scratch_path(spark, "dashboard")
    )
    return tables.read(DAILY_TABLE)


def business_review(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    grains: Sequence[Grain] = review.REVIEW_GRAINS,
    threshold: int = COMPLETION_PERCENT,
) -> DataFrame:
    """Publish the weekly and monthly review and return its churn and ad reach metrics."""
    output_path = location or new_scratch_path(spark, "review")
    report_set = review.publish_review(spark, data_dir, output_path, grains, threshold)
    return report_set.read(review.REVIEW_TABLE)


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the daily activity table from the event feed and return it, building it if absent."""
    activity = DailyActivity(
        spark, location or new_scratch_path(spark, "daily-activity")
    )
    if not activity.table.exists():
        activity.build(data_dir)
    activity.refresh(read_validated_table(spark, data_dir, EVENT_FEED))
    return activity.table.read()


def access_path_layout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the five lookup copies and return a daily summary of each."""
    store = AccessPathStore(spark, location or new_scratch_path(spark, "access-paths"))
    store.write(data_dir)
    return store.daily_summary()


def _reload_table(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    spec = feed.table
    warehouse = Warehouse.copy_of(
        spark, data_dir, *spec.parents, spec, *get_child_tables(spec)
    )
    loading.reload_table(warehouse, feed, read_validated_table(spark, data_dir, feed))
    return warehouse.read(spec)
