"""Command-line entry points for the jobs that modify an existing warehouse.

Each returns a short summary of its results.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.draws import DEFAULT_SEED
from playledger.plans import (
    batch_insert,
    erasure,
    event_log,
    loading,
    nightly,
    upgrades,
)
from playledger.sources.readers import inline_table, read_validated_table
from playledger.sources.schemas import (
    EVENT_FEED,
    FEEDS,
    PLAN_HISTORY,
    TABLES,
    USER_FEED,
)
from playledger.sources.scratch import work_sets
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions.lifecycle import UPGRADE_PERCENT


def reload_table(
    spark: SparkSession,
    warehouse: str,
    table: Literal["content", "users", "sessions"],
    feed_dir: str,
    load: str | None = None,
) -> DataFrame:
    """Overwrite a table with the valid rows of its feed."""
    feed = next(feed for feed in FEEDS if feed.table.name == table)
    target = Warehouse(spark, warehouse)
    loading.reload_table(
        target, feed, read_validated_table(spark, feed_dir, feed), load
    )
    return target.report(f"{table}_summary").read()


def insert_rows(
    spark: SparkSession,
    warehouse: str,
    table: Literal["content", "users", "sessions", "plan_history", "events"],
    parquet: str,
    replace: bool = False,
) -> DataFrame:
    """Insert all rows from a Parquet path into a table, or none if any violates a constraint."""
    spec = next(spec for spec in TABLES if spec.name == table)
    source_df = spark.read.parquet(parquet)
    loading.insert_rows(Warehouse(spark, warehouse), spec, source_df, replace)
    return source_df.groupBy().count()


def insert_batches(
    spark: SparkSession,
    warehouse: str,
    feed_dir: str,
    batch_size: int = batch_insert.BATCH_SIZE,
) -> DataFrame:
    """Insert new films, users and sessions from the feeds in atomic batches."""
    report_df = batch_insert.insert_batches(
        Warehouse(spark, warehouse), feed_dir, batch_size
    )
    return report_df.groupBy("table_name", "inserted", "problem").count()


def run_nightly(spark: SparkSession, warehouse: str, feed_dir: str) -> DataFrame:
    """Merge all four feeds into the warehouse, and count their records by outcome."""
    outcomes_df = nightly.run_nightly(Warehouse(spark, warehouse), feed_dir)
    return outcomes_df.groupBy("table_name", "outcome").count()


def erase_accounts(
    spark: SparkSession,
    warehouse: str,
    user_ids: Sequence[int] = (),
    inactive: bool = False,
) -> DataFrame:
    """Erase the listed accounts, or all inactive ones, with their sessions, events and history."""
    if bool(user_ids) == inactive:
        raise ValueError(
            "name the accounts to erase, or ask for all inactive ones, but not both"
        )
    accounts_df = (
        None if inactive else inline_table(spark, zip(user_ids), "user_id long")
    )
    report_df = erasure.erase_accounts(Warehouse(spark, warehouse), accounts_df)
    return report_df.groupBy("table_name").agg(
        F.sum("rows_removed").alias("rows_removed")
    )


def merge_users(
    spark: SparkSession, warehouse: str, feed_dir: str, load: str | None = None
) -> DataFrame:
    """Upsert users from the account export."""
    feed_df = read_validated_table(spark, feed_dir, USER_FEED)
    return (
        loading.upsert_users(Warehouse(spark, warehouse), feed_df, load)
        .groupBy("action")
        .count()
    )


def append_events(
    spark: SparkSession,
    warehouse: str,
    feed_dir: str,
    load: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the tracker's new, valid events to the log, and count outcomes and ID collisions."""
    feed_df = read_validated_table(spark, feed_dir, EVENT_FEED)
    outcomes_df = event_log.append_feed_events(
        Warehouse(spark, warehouse), feed_df, load, strict
    )
    return outcomes_df.groupBy("outcome", "id_clash").count()


def dedupe_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Remove duplicate events from the log."""
    return event_log.deduplicate_events(Warehouse(spark, warehouse))


def rebuild_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the log with one `app_open` event per session and contiguous IDs."""
    target = Warehouse(spark, warehouse)
    with work_sets():
        event_log.rebuild_log(target)
    return target.report("events_summary").read()


def add_completions(
    spark: SparkSession, warehouse: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append the completion events that the tracker failed to log."""
    return (
        event_log.append_missing_completions(Warehouse(spark, warehouse), seed)
        .groupBy()
        .count()
    )


def run_upgrades(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime | None = None,
    percent: int = UPGRADE_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upgrade a sample of the Free users who finished a film.

    The run time defaults to now. If the last run was interrupted, the same command resumes it.
    """
    upgrades_df = upgrades.run_upgrades(
        Warehouse(spark, warehouse), run_time, percent, seed
    )
    return upgrades_df.groupBy("change_time").count()


def backfill_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill missing plan history from the upgrade events."""
    target = Warehouse(spark, warehouse)
    upgrades.backfill_plan_history(target)
    return target.read(PLAN_HISTORY).groupBy("change_reason").count()


def repair_plans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Correct each user's current plan from the plan history and the event log."""
    repaired_df = upgrades.repair_current_plans(Warehouse(spark, warehouse))
    return repaired_df.groupBy("evidence", "changed").count()
