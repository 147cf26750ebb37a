"""Nightly incremental load: merge all four feeds into a populated warehouse without deletes."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from playledger.functions.bands import first_match
from playledger.operators.lookup import matching_rows, skew_safe_anti_join
from playledger.operators.rows import union_by_name
from playledger.plans.event_log import is_id_collision
from playledger.plans.loading import compute_load_name
from playledger.plans.screening import (
    UNKNOWN_PARENT,
    screen,
    deduplicate_valid_records,
    normalise_values,
)
from playledger.plans.stages import Run
from playledger.quality.constraints import constraint_report, raise_on_violations
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import EVENTS, FEEDS, PLAN_HISTORY, USERS, FeedSpec
from playledger.sources.scratch import stage
from playledger.sources.warehouse import Warehouse
from playledger.subscriptions.lifecycle import (
    recovered_history,
    upgrades_without_history,
)

logger = logging.getLogger(__name__)

# Possible outcomes for a feed record, in addition to `UNKNOWN_PARENT`.
INVALID = "invalid"
SUPERSEDED = "superseded"
INSERTED = "inserted"
UNCHANGED = "unchanged"
CONFLICT = "conflict"
UPDATED = "updated"

DELIVERIES_REPORT = "nightly_deliveries"


def run_nightly(warehouse: Warehouse, feed_dir: str) -> DataFrame:
    """Merge the feeds, parent tables first, and return the `outcome` of every feed record.

    Films, users and sessions are upserted from their latest valid record. Events are append-only:
    the first record wins, and one that differs from the stored event is a conflict. Conflicting
    and invalid records are quarantined. The plan history is then backfilled for known users who
    have none, and key constraints are verified on all written rows.

    An interrupted run is resumed first, using its original feed directory.
    """
    for feed in FEEDS:
        read_validated_table(warehouse.spark, feed_dir, feed)
    for run in Run.due(warehouse, "nightly", feed_dir=feed_dir):
        stages = {feed.table.name: partial(_merge, run, feed) for feed in FEEDS}
        run.finish(
            stages
            | {
                "history": partial(_backfill_plan_history, run),
                "verify": partial(_verify_key_constraints, run),
            }
        )
    return _read_outcomes(run, *FEEDS)


def _merge(run: Run, feed: FeedSpec) -> None:
    """Merge one feed into its table.

    Outcomes are recorded once, before the table is modified, so a retry cannot change them.
    """
    warehouse, spec = run.warehouse, feed.table
    table = warehouse.table(spec)
    feed_df = read_validated_table(warehouse.spark, run.arguments["feed_dir"], feed)
    validated = stage(screen(feed_df.distinct(), spec, warehouse.parents_of(spec)))
    changes = stage(
        _detect_changes(
            stage(deduplicate_valid_records(validated, feed)), table.read(), feed
        )
    )

    outcome = first_match(
        [
            (col("reason") == UNKNOWN_PARENT, UNKNOWN_PARENT),
            (isnotnull("reason"), INVALID),
        ],
        coalesce("effect", lit(SUPERSEDED)),
    )
    effects = changes.drop(*spec.schema.names)
    classified = stage(
        validated.join(effects, "feed_id", "left").withColumn("outcome", outcome)
    )
    audit_rows = classified.select(
        lit(feed.dataset).alias("table_name"),
        "feed_id",
        col(spec.key).alias("key_value"),
        "outcome",
    )
    warehouse.report(DELIVERIES_REPORT).append(audit_rows, f"{run.name}-{feed.dataset}")

    reason = coalesce("reason", when(col("outcome") == CONFLICT, CONFLICT))
    rejected = (
        classified.withColumn("reason", reason)
        .where(isnotnull("reason"))
        .drop("effect")
    )
    warehouse.quarantine(feed).put(rejected, f"nightly-{compute_load_name(feed_df)}")
    counts = dict(rejected.groupBy("outcome").count().collect())
    logger.info(
        "%s: quarantined from %s: %s", run.name, feed.dataset, counts or "nothing"
    )

    upserts = changes.where(col("effect").isin(INSERTED, UPDATED))
    if feed.first_delivery_wins:
        table.append(upserts, run.name)
    elif not upserts.isEmpty():
        table.replace(
            union_by_name(
                [skew_safe_anti_join(table.read(), upserts, [spec.key]), upserts]
            )
        )


def _detect_changes(source: DataFrame, target: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the `source` records as table rows, with their `feed_id` and `effect` on `target`."""
    spec = feed.table
    record = struct(*spec.schema.names)
    existing = matching_rows(target, source, [spec.key]).select(
        spec.key, record.alias("stored")
    )
    joined = source.join(existing, spec.key, "left")
    if spec == USERS:
        joined = joined.withColumns(
            {
                "signup_datetime": coalesce(
                    "stored.signup_datetime", "signup_datetime"
                ),
                "is_active": coalesce("is_active", "stored.is_active"),
            }
        )
    effect = first_match(
        [(isnull("stored"), INSERTED), (col("stored") == record, UNCHANGED)],
        CONFLICT if feed.first_delivery_wins else UPDATED,
    )
    collision_cols = (
        [is_id_collision("stored").alias("id_clash")] if spec == EVENTS else []
    )
    joined = normalise_values(joined, spec)
    return joined.select(
        *spec.schema.names, "feed_id", effect.alias("effect"), *collision_cols
    )


def _backfill_plan_history(run: Run) -> None:
    history = run.warehouse.table(PLAN_HISTORY)
    missing_upgrades = upgrades_without_history(
        run.warehouse.read(EVENTS), history.read()
    )
    known_user_upgrades = missing_upgrades.join(
        run.warehouse.read(USERS), "user_id", "left_semi"
    )
    history.append(recovered_history(known_user_upgrades, history.read()), run.name)


def _verify_key_constraints(run: Run) -> None:
    """Check only the rows this run wrote. With no deletes, only they can introduce violations."""
    warehouse = run.warehouse
    written = {PLAN_HISTORY: warehouse.table(PLAN_HISTORY).read(only=[run.name])}
    for feed in FEEDS:
        spec = feed.table
        keys = _read_outcomes(run, feed).where(col("outcome").isin(INSERTED, UPDATED))
        keys = keys.select(col("key_value").alias(spec.key))
        written[spec] = stage(matching_rows(warehouse.read(spec), keys, [spec.key]))
    raise_on_violations(
        union_by_name(
            constraint_report(df, s, warehouse.parents_of(s))
            for s, df in written.items()
        )
    )


def _read_outcomes(run: Run, *feeds: FeedSpec) -> DataFrame:
    parts = [f"{run.name}-{feed.dataset}" for feed in feeds]
    return run.warehouse.report(DELIVERIES_REPORT).read(only=parts)
