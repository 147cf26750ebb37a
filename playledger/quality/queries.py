"""Run quality checks on a data directory. Checks on stored tables also accept a warehouse path."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playledger.operators.rows import union_by_name
from playledger.quality import audits, constraints, inspection
from playledger.sources.readers import Spec, read_table, read_tables
from playledger.sources.schemas import (
    CONTENT,
    EVENT_FEED,
    EVENTS,
    FEEDS,
    PLAN_HISTORY,
    SESSION_FEED,
    SESSIONS,
    TABLES,
    USERS,
    FeedSpec,
    TableSpec,
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the feeds."""
    return _check_datasets(spark, data_dir, FEEDS, constraints.key_violations)


def required_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each feed column that is non-nullable in the warehouse."""
    return _check_datasets(spark, data_dir, FEEDS, constraints.null_counts)


def type_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the warehouse column's length or numeric range."""
    return _check_datasets(spark, data_dir, FEEDS, constraints.limit_violations)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in tables and feeds that reference missing users, sessions or films."""
    parents = {spec: read_table(spark, data_dir, spec) for spec in EVENTS.parents}

    def find_orphan_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
        return union_by_name(
            constraints.orphans(df, parents[parent], parent.key).select(
                lit(parent.key).alias("column_name"),
                "missing_id",
                lit(parent.dataset).alias("parent_table"),
                "row_count",
            )
            for parent in spec.parents
        )

    child_specs = (SESSIONS, PLAN_HISTORY, EVENTS, SESSION_FEED, EVENT_FEED)
    return _check_datasets(spark, data_dir, child_specs, find_orphan_keys)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every declared constraint on the five warehouse tables."""
    tables = read_tables(spark, data_dir, *TABLES)
    return constraints.integrity_report(dict(zip(TABLES, tables)))


def session_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions and events with inconsistent timestamps or user IDs."""
    return audits.session_timeline_audit(
        *read_tables(spark, data_dir, SESSIONS, EVENTS, USERS)
    )


def plan_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plan changes that conflict with the previous change, signup time or current plan."""
    return audits.plan_history_audit(*read_tables(spark, data_dir, PLAN_HISTORY, USERS))


def event_grammar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan events, missing payloads and duplicates per event type."""
    return audits.event_grammar_audit(read_table(spark, data_dir, EVENTS))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lateness and redelivery counts for the event feed."""
    return audits.feed_lateness_report(read_table(spark, data_dir, EVENT_FEED))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count and the min/max duration and release year."""
    return inspection.catalog_profile(read_table(spark, data_dir, CONTENT))


def load_inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and ranked value frequencies for its categorical columns."""
    return _check_datasets(spark, data_dir, TABLES, inspection.table_summary)


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten films, users and sessions by primary key."""
    return _check_datasets(
        spark, data_dir, (CONTENT, USERS, SESSIONS), inspection.first_rows
    )


def id_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's ID range. New IDs start after the high-water mark."""
    return _check_datasets(spark, data_dir, TABLES, inspection.key_usage)


def _check_datasets(
    spark: SparkSession,
    data_dir: str,
    specs: Iterable[Spec],
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    """Run `check` on each dataset and union the results. Feeds use their target table's spec."""
    return union_by_name(
        check(
            read_table(spark, data_dir, spec),
            spec.table if isinstance(spec, FeedSpec) else spec,
        ).select(lit(spec.dataset).alias("table_name"), "*")
        for spec in specs
    )
