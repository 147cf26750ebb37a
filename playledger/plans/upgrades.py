"""Jobs that keep upgrade events, plan history and users' current plans in sync."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from playledger.functions.draws import DEFAULT_SEED
from playledger.plans.stages import Run
from playledger.sources.schemas import EVENTS, PLAN_HISTORY, USERS, TableSpec
from playledger.sources.scratch import stage, work_sets
from playledger.sources.tables import Table
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions import lifecycle

logger = logging.getLogger(__name__)

UPGRADES_REPORT = "upgrades"


def run_upgrades(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    percent: int = lifecycle.UPGRADE_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upgrade a sample of Free users who completed a film and return the upgrade report.

    An interrupted run is resumed first with its original arguments, and its report is returned
    if `run_time` is omitted. Otherwise a new run starts, with `run_time` defaulting to now.
    Runs are idempotent: repeating a previous run's arguments returns its report without writing.
    """
    previous_runs = Run.history(warehouse, "upgrades")
    if previous_runs and not previous_runs[-1].is_finished():
        resumed_report = _run_upgrade(previous_runs[-1])
        if run_time is None:
            return resumed_report

    run_time = run_time or datetime.now().replace(microsecond=0)
    arguments = {"run_time": run_time.isoformat(), "percent": percent, "seed": seed}
    matching_runs = [run for run in previous_runs if run.arguments == arguments]
    (run,) = matching_runs or Run.due(warehouse, "upgrades", **arguments)
    return _run_upgrade(run)


def backfill_plan_history(warehouse: Warehouse) -> None:
    """Backfill one history row per upgrade event for users with no plan history."""
    _backfill_plan_history(warehouse.table(PLAN_HISTORY), warehouse.read(EVENTS))


def repair_current_plans(warehouse: Warehouse) -> DataFrame:
    """Set `current_plan` to each user's latest observed plan and return a before/after report."""
    original_users = warehouse.read(USERS)
    observed_plans = stage(
        lifecycle.get_latest_observed_plans(
            warehouse.read(PLAN_HISTORY), warehouse.read(EVENTS)
        )
    )
    users_with_plans = original_users.join(observed_plans, "user_id", "left")
    repaired_users = users_with_plans.withColumn(
        "current_plan", coalesce("plan", "current_plan")
    )
    warehouse.table(USERS).replace(repaired_users)
    return (
        users_with_plans.withColumnRenamed("current_plan", "previous_plan")
        .join(warehouse.read(USERS).select("user_id", "current_plan"), "user_id")
        .select(
            "user_id",
            "previous_plan",
            "current_plan",
            coalesce("evidence", lit("none")).alias("evidence"),
            "evidence_time",
            (col("previous_plan") != col("current_plan")).alias("changed"),
        )
    )


def _run_upgrade(run: Run) -> DataFrame:
    if not run.is_finished():
        with work_sets():
            _finish_upgrade(run)
    return run.warehouse.report(UPGRADES_REPORT).read(only=[run.name])


def _finish_upgrade(run: Run) -> None:
    """Run the remaining stages, persisting candidates first so later writes use the same set.

    Each attempt scans the event log once, so a retry sees IDs allocated by other jobs since the
    interruption.
    """
    warehouse = run.warehouse
    percent = run.arguments["percent"]
    seed = run.arguments["seed"]
    run_time = datetime.fromisoformat(run.arguments["run_time"])
    events, history, users = map(warehouse.table, (EVENTS, PLAN_HISTORY, USERS))
    candidates = run.work_set("candidates")
    report = warehouse.report(UPGRADES_REPORT)
    run_events = stage(
        lifecycle.extract_upgrade_run_events(events.read(), percent, seed)
    )

    def select_candidates() -> None:
        selected = lifecycle.upgrade_candidates(run_events, users.read(), percent, seed)
        candidates.replace(lifecycle.number_candidates(selected))
        logger.info("%s: %d candidates", run.name, candidates.read().count())

    def append_upgrade_events() -> None:
        events.append(lifecycle.upgrade_events(candidates.read(), run_events), run.name)

    def append_plan_changes() -> None:
        changes = lifecycle.build_plan_changes(
            candidates.read(), history.read(), run_time
        )
        history.append(changes, run.name)

    def update_users() -> None:
        users.replace(lifecycle.apply_upgrades(users.read(), candidates.read()))

    stages = {
        "candidates": select_candidates,
        "events": append_upgrade_events,
        "plan_history": append_plan_changes,
        "users": update_users,
        "backfill": lambda: _backfill_plan_history(history, run_events),
        "report": lambda: report.put(
            _read_upgrade_results(warehouse, run.name, candidates.read()), run.name
        ),
    }
    run.finish(stages, candidates)


def _backfill_plan_history(history: Table, events: DataFrame) -> None:
    existing_history = history.read()
    missing_upgrades = lifecycle.upgrades_without_history(events, existing_history)
    history.append(lifecycle.recovered_history(missing_upgrades, existing_history))


def _read_upgrade_results(
    warehouse: Warehouse, run_name: str, candidates: DataFrame
) -> DataFrame:
    """Join each candidate to its stored upgrade event, history row and current plan."""

    def read_run_output(spec: TableSpec) -> DataFrame:
        df = warehouse.table(spec).read(only=[run_name]).drop("user_id", "session_id")
        first_id = df.select(F.min(spec.key)).scalar()
        return df.withColumn("number", col(spec.key) - first_id + 1)

    return (
        candidates.join(read_run_output(EVENTS), "number")
        .join(read_run_output(PLAN_HISTORY), "number")
        .join(warehouse.read(USERS), "user_id")
        .select(
            "event_id",
            "user_id",
            "session_id",
            "anchor_time",
            "event_time",
            "plan_change_id",
            "change_time",
            "from_plan",
            "to_plan",
            "change_reason",
            "current_plan",
        )
    )
