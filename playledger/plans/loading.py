"""Load the warehouse from exports, and reload or upsert its tables from feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from playledger.functions.bands import first_match
from playledger.operators.lookup import find_existing_ids
from playledger.operators.rows import union_by_name
from playledger.plans.screening import (
    to_table_rows,
    rejected,
    screen,
    deduplicate_valid_records,
)
from playledger.quality.constraints import (
    ConstraintViolation,
    constraint_report,
    orphans,
    raise_on_violations,
)
from playledger.quality.inspection import catalog_profile, first_rows, table_summary
from playledger.session import run_concurrently
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import (
    CONTENT,
    TABLES,
    USER_FEED,
    USERS,
    FeedSpec,
    TableSpec,
    get_child_tables,
)
from playledger.sources.scratch import stage
from playledger.sources.warehouse import Warehouse


def compute_load_name(rows: DataFrame) -> str:
    """Compute a deterministic load name from the row count and a content hash.

    Rejected rows are stored under this name, so a rerun overwrites them and a different feed adds
    its own.
    """
    row_count, digest = rows.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"load-{row_count}-{int(digest or 0) % 2**64:016x}"


def create_and_load(warehouse: Warehouse, data_dir: str) -> None:
    """Recreate the five tables and load the exports from `data_dir`, parent tables first.

    All five schemas are validated before any table is dropped.
    """
    exports = [read_validated_table(warehouse.spark, data_dir, spec) for spec in TABLES]
    warehouse.create_tables()
    for spec, rows in zip(TABLES, exports):
        warehouse.table(spec).append(rows)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored column with its schema metadata, row count and null count."""

    def describe_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        columns = (
            struct(
                lit(spec.name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(field.metadata["primary_key"]).alias("is_key"),
                lit(not field.nullable).alias("is_required"),
                lit(field.metadata.get("max_length")).cast("int").alias("max_length"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_count"),
            )
            for position, field in enumerate(table.schema(), 1)
        )
        return (
            table.read().agg(array(*columns).alias("columns")).select(inline("columns"))
        )

    return union_by_name(map(describe_table, TABLES))


def insert_rows(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, replace: bool = False
) -> None:
    """Insert rows atomically: nothing is written if any row violates a constraint.

    Omitted columns get their default or null, and timestamps are rounded to the second. With
    `replace`, the table is overwritten.
    """
    table = warehouse.table(spec)
    rows = stage(spec.complete(rows))
    raise_on_violations(constraint_report(rows, spec, warehouse.parents_of(spec)))
    if replace:
        table.replace(to_table_rows(rows, spec))
    elif conflict_count := find_existing_ids(table.read(), rows, spec.key).count():
        raise ConstraintViolation(
            f"{conflict_count} rows have a {spec.key} that is in {spec.name} already"
        )
    else:
        table.append(to_table_rows(rows, spec))


def load_feed(
    warehouse: Warehouse, feed: FeedSpec, rows: DataFrame, load: str | None = None
) -> None:
    """Overwrite a table with its feed's deduplicated valid rows and quarantine invalid rows."""
    validated = _validate_and_quarantine(warehouse, feed, rows, load)
    warehouse.table(feed.table).replace(
        to_table_rows(deduplicate_valid_records(validated, feed), feed.table)
    )


def reload_table(
    warehouse: Warehouse, feed: FeedSpec, rows: DataFrame, load: str | None = None
) -> None:
    """Run `load_feed`, then write reports on the reloaded table and any orphaned child rows.

    The reports are `<table>_summary`, `<table>_preview` and `<table>_orphans`.
    """
    spec = feed.table
    load_feed(warehouse, feed, rows, load)
    loaded = warehouse.read(spec)
    orphaned = (
        orphans(warehouse.read(child), loaded, spec.key).withColumn(
            "table_name", lit(child.name)
        )
        for child in get_child_tables(spec)
    )
    summary = (
        catalog_profile(loaded) if spec == CONTENT else table_summary(loaded, spec)
    )
    reports = {
        "summary": summary,
        "preview": first_rows(loaded, spec),
        "orphans": union_by_name(orphaned),
    }
    write_reports(
        warehouse, {f"{spec.name}_{name}": rows for name, rows in reports.items()}
    )


def write_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> None:
    """Overwrite the given warehouse reports concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.report(name).replace(reports[name]),
        reports,
    )


def upsert_users(
    warehouse: Warehouse, user_feed: DataFrame, load: str | None = None
) -> DataFrame:
    """Upsert an account export into the users table and return each user with the `action` taken.

    Existing users keep their signup time, and their `is_active` if it is null in the export.
    """
    before = warehouse.read(USERS)
    updates = deduplicate_valid_records(
        _validate_and_quarantine(warehouse, USER_FEED, user_feed, load), USER_FEED
    )
    merge_exprs = {
        name: coalesce(f"new.{name}", f"old.{name}") for name in before.columns[1:]
    }
    merge_exprs["signup_datetime"] = coalesce(
        "old.signup_datetime", "new.signup_datetime"
    )
    merged = (
        before.alias("old")
        .join(updates.alias("new"), "user_id", "full")
        .select("user_id", *(expr.alias(name) for name, expr in merge_exprs.items()))
    )
    warehouse.table(USERS).replace(to_table_rows(merged, USERS))

    after = warehouse.read(USERS)
    record = struct(*after.columns)
    action = first_match(
        [(col("was").isNull(), "inserted"), (col("was") != record, "updated")],
        "unchanged",
    )
    compared = after.join(
        before.select("user_id", record.alias("was")), "user_id", "left"
    )
    return compared.select(*after.columns, action.alias("action"))


def _validate_and_quarantine(
    warehouse: Warehouse, feed: FeedSpec, rows: DataFrame, load: str | None
) -> DataFrame:
    """Validate a feed and quarantine its invalid rows. Returns all rows with validation results."""
    validated = screen(rows, feed.table, warehouse.parents_of(feed.table))
    if feed.table.parents:
        validated = stage(validated)
    warehouse.quarantine(feed).put(rejected(validated), load or compute_load_name(rows))
    return validated
