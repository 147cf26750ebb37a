"""Erase accounts from the warehouse, cascading the delete to all dependent rows."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from playledger.operators.lookup import broadcast_if_small
from playledger.operators.rows import union_by_name
from playledger.operators.summaries import sum_by_key
from playledger.plans.loading import compute_load_name
from playledger.plans.stages import Run
from playledger.quality.constraints import ConstraintViolation
from playledger.sources.schemas import EVENTS, PLAN_HISTORY, SESSIONS, USERS, TableSpec
from playledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ERASURE_REPORT = "erasure"

# Delete from child tables first, so an interruption between two writes leaves no orphaned rows.
_DELETE_ORDER = (EVENTS, PLAN_HISTORY, SESSIONS, USERS)


def erase_accounts(
    warehouse: Warehouse, accounts: DataFrame | None = None
) -> DataFrame:
    """Delete the given `user_id`s (default: inactive users) and report counts per table and user.

    The delete cascades to their sessions, including events that other users logged in them. The
    user and session IDs are persisted before the first write, and an interrupted run is resumed
    first, using its own persisted IDs.

    The rows are removed from the tables immediately. Their old data files, and any quarantined
    feed records, remain until the warehouse's retention policy removes them.
    """
    request = (
        "inactive"
        if accounts is None
        else compute_load_name(accounts.select("user_id"))
    )
    for run in Run.due(warehouse, "erasure", request=request):
        requested_df = (
            warehouse.read(USERS).where(~col("is_active"))
            if accounts is None
            else accounts
        )
        _run_erasure(run, requested_df if run.arguments["request"] == request else None)
    return warehouse.report(ERASURE_REPORT).read()


def _run_erasure(run: Run, accounts: DataFrame | None) -> None:
    """Run the erasure stages.

    `accounts` is None when resuming another request's interrupted run, which uses its own IDs.
    """
    warehouse = run.warehouse
    user_ids, session_ids, counts_before = map(
        run.work_set, ("accounts", "sessions", "rows_before")
    )

    def get_delete_keys(spec: TableSpec) -> list[DataFrame]:
        """Return the key sets that identify the rows to delete from a table."""
        key_tables = (user_ids, session_ids) if spec == EVENTS else (user_ids,)
        return [broadcast_if_small(key_table.read()) for key_table in key_tables]

    def count_rows_by_user(count_column: str) -> DataFrame:
        return union_by_name(
            warehouse.read(spec)
            .groupBy(lit(spec.dataset).alias("table_name"), "user_id")
            .agg(count("*").alias(count_column))
            for spec in _DELETE_ORDER
        )

    def snapshot_keys_and_counts() -> None:
        if accounts is None:
            logger.warning(
                "%s stopped before it erased anything; repeat its request", run.name
            )
        requested_df = warehouse.read(USERS).limit(0) if accounts is None else accounts
        user_ids.replace(requested_df.select(col("user_id").cast("long")).distinct())
        user_sessions_df = warehouse.read(SESSIONS).join(
            user_ids.read(), "user_id", "left_semi"
        )
        session_ids.replace(user_sessions_df.select("session_id"))
        counts_before.replace(count_rows_by_user("rows_before"))

    def delete_rows(spec: TableSpec) -> None:
        remaining_df = warehouse.read(spec)
        for keys_df in get_delete_keys(spec):
            remaining_df = remaining_df.join(keys_df, keys_df.columns, "left_anti")
        warehouse.table(spec).replace(remaining_df)

    def verify_erasure() -> None:
        orphan_count = union_by_name(
            warehouse.read(spec)
            .join(keys_df, keys_df.columns, "left_semi")
            .select("user_id")
            for spec in _DELETE_ORDER
            for keys_df in get_delete_keys(spec)
        ).count()
        if orphan_count:
            raise ConstraintViolation(
                f"{orphan_count} rows point to an erased user or session"
            )

    def write_report() -> None:
        counts_df = sum_by_key(
            ["table_name", "user_id"],
            counts_before.read(),
            count_rows_by_user("rows_after"),
        )
        flagged_df = counts_df.join(
            user_ids.read().withColumn("erased", lit(True)), "user_id", "left"
        )
        rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
        is_erased = isnotnull("erased").alias("erased")
        warehouse.report(ERASURE_REPORT).replace(
            flagged_df.select(
                "table_name",
                "user_id",
                is_erased,
                "rows_before",
                rows_removed,
                "rows_after",
            )
        )

    delete_stages = {spec.name: partial(delete_rows, spec) for spec in _DELETE_ORDER}
    stages = {
        "sets": snapshot_keys_and_counts,
        **delete_stages,
        "verify": verify_erasure,
        "report": write_report,
    }
    run.finish(stages, user_ids, session_ids, counts_before)
