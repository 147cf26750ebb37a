"""End-to-end build from raw feeds to a warehouse that satisfies all its constraints."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playledger.operators.summaries import sum_by_key
from playledger.plans.loading import load_feed
from playledger.plans.stages import Run
from playledger.plans.upgrades import backfill_plan_history
from playledger.quality.constraints import integrity_report, raise_on_violations
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import FEEDS, PLAN_HISTORY, TABLES, USERS, FeedSpec
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions.lifecycle import apply_upgrades


def build_warehouse(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Load the four feeds into empty tables, derive the plan history and validate the result.

    An interrupted build resumes at its first unfinished stage. If the previous build finished,
    the warehouse is rebuilt from scratch. Returns a row count reconciliation for each table.
    """
    feeds = {
        feed: read_validated_table(warehouse.spark, data_dir, feed) for feed in FEEDS
    }
    (run,) = Run.due(warehouse, "build")

    def upgrade_users() -> None:
        upgraded = apply_upgrades(warehouse.read(USERS), warehouse.read(PLAN_HISTORY))
        warehouse.table(USERS).replace(upgraded)

    def verify_integrity() -> None:
        raise_on_violations(
            integrity_report({spec: warehouse.read(spec) for spec in TABLES})
        )

    stages = {
        "create": warehouse.create_tables,
        **{
            f.table.name: partial(load_feed, warehouse, f, feeds[f], run.name)
            for f in FEEDS
        },
        "plan_history": partial(backfill_plan_history, warehouse),
        "current_plans": upgrade_users,
        "verify": verify_integrity,
    }
    run.finish(stages)
    return _reconcile_row_counts(feeds, warehouse, run.name)


def _reconcile_row_counts(
    feeds: Mapping[FeedSpec, DataFrame], warehouse: Warehouse, run_name: str
) -> DataFrame:
    def count_rows(df: DataFrame, table: str, *aliases: str) -> DataFrame:
        return df.agg(
            lit(table).alias("table_name"), *(count("*").alias(a) for a in aliases)
        )

    counts = [
        count_rows(
            warehouse.read(PLAN_HISTORY), PLAN_HISTORY.name, "received", "loaded"
        )
    ]
    for feed, feed_df in feeds.items():
        counts += [
            count_rows(
                feed_df.select("feed_id").distinct(), feed.table.name, "received"
            ),
            count_rows(
                warehouse.quarantine(feed).read(only=[run_name]),
                feed.table.name,
                "rejected",
            ),
            count_rows(warehouse.read(feed.table), feed.table.name, "loaded"),
        ]
    superseded = col("received") - col("rejected") - col("loaded")
    return sum_by_key(["table_name"], *counts).select(
        "table_name", "received", "rejected", superseded.alias("superseded"), "loaded"
    )
