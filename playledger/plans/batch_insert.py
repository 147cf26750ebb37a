"""Insert new films, users and sessions in atomic batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, isnull, lit, when

from playledger.operators.lookup import find_existing_ids
from playledger.operators.rows import union_by_name
from playledger.plans.screening import to_table_rows, screen
from playledger.plans.stages import Run
from playledger.sources.readers import read_validated_table
from playledger.sources.schemas import FILM_FEED, SESSION_FEED, USER_FEED, FeedSpec
from playledger.sources.scratch import stage
from playledger.sources.warehouse import Warehouse

BATCH_SIZE = 20
DUPLICATE_KEY = "duplicate_key"
BATCHES_REPORT = "batch_inserts"

# The feeds in load order, each mapped to the columns that the warehouse derives for it.
_DERIVED_COLUMNS = {
    FILM_FEED: (),
    USER_FEED: ("is_active",),
    SESSION_FEED: ("session_end",),
}


def insert_batches(
    warehouse: Warehouse, feed_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Insert feed records with new keys and return the outcome of each.

    A `batch` is a range of `batch_size` feed IDs. One row with a `problem` rejects its whole
    batch, as one bad row fails an insert statement. Existing rows are never updated. The result
    includes the derived columns, read back from the warehouse. An interrupted run is resumed first.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")
    for feed in _DERIVED_COLUMNS:
        read_validated_table(warehouse.spark, feed_dir, feed)
    arguments = {"feed_dir": feed_dir, "batch_size": batch_size}
    for run in Run.due(warehouse, "insert", **arguments):
        run.finish(
            {
                feed.table.name: partial(_insert_feed, run, feed)
                for feed in _DERIVED_COLUMNS
            }
        )
    return union_by_name(_read_insert_results(run, feed) for feed in _DERIVED_COLUMNS)


def _insert_feed(run: Run, feed: FeedSpec) -> None:
    """Insert a feed's valid batches and record each row's outcome.

    Both writes are named after the run, so retries are idempotent.
    """
    warehouse = run.warehouse
    spec = feed.table
    batch_size = run.arguments["batch_size"]
    table = warehouse.table(spec)
    feed_df = read_validated_table(warehouse.spark, run.arguments["feed_dir"], feed)
    new_df = feed_df.distinct().join(
        find_existing_ids(table.read(), feed_df, spec.key), spec.key, "left_anti"
    )
    validated_df = stage(screen(new_df, spec, warehouse.parents_of(spec)))

    first_ids_df = stage(
        validated_df.groupBy(spec.key).agg(F.min("feed_id").alias("first_feed_id"))
    )
    reject_reason = coalesce(
        "reason", when(col("feed_id") > col("first_feed_id"), DUPLICATE_KEY)
    )
    batch_id = floor(col("feed_id").cast("decimal(20)") / batch_size).cast("long")
    batched_df = stage(
        validated_df.join(first_ids_df, spec.key, "left").withColumns(
            {"batch": batch_id, "problem": reject_reason}
        )
    )
    batch_status_df = batched_df.groupBy("batch").agg(
        (count("problem") == 0).alias("inserted")
    )
    outcomes_df = batched_df.join(batch_status_df, "batch")

    report_df = outcomes_df.select(
        *(
            lit(feed.dataset).alias("table_name"),
            "feed_id",
            col(spec.key).alias("key_value"),
        ),
        *("batch", "problem", "inserted"),
    )
    warehouse.report(BATCHES_REPORT).append(report_df, f"{run.name}-{feed.dataset}")
    # Also filter on `problem` so that Spark does not cast an invalid value before the join.
    table.append(
        to_table_rows(outcomes_df.where(isnull("problem") & col("inserted")), spec),
        run.name,
    )


def _read_insert_results(run: Run, feed: FeedSpec) -> DataFrame:
    report_df = run.warehouse.report(BATCHES_REPORT).read(
        only=[f"{run.name}-{feed.dataset}"]
    )
    inserted_df = run.warehouse.table(feed.table).read(only=[run.name])
    derived_df = inserted_df.select(
        col(feed.table.key).alias("stored_key"), *_DERIVED_COLUMNS[feed]
    )
    join_condition = col("inserted") & (col("key_value") == col("stored_key"))
    return report_df.join(derived_df, join_condition, "left").drop("stored_key")
