"""Activity per day and event type, refreshed incrementally for new and late-arriving events.

Distinct counts are not additive, so a day that receives events is fully recomputed. The table is
partitioned by day, and other partitions are left untouched. For a warehouse's event log, a refresh
reads only the affected days, plus any files from other days whose ID range overlaps the feed's.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from playledger.functions.times import day_of
from playledger.operators.lookup import matching_rows
from playledger.operators.rows import first_per_key, union_by_name
from playledger.sources.readers import resolve_dataset_paths
from playledger.sources.schemas import EVENTS
from playledger.sources.tables import Table

_REQUIRED_COLUMNS = ["event_id", "user_id", "session_id", "event_time", "event_type"]


class DailyActivity:
    """The daily aggregate `table`, stored under `location`.

    It tracks the event log snapshot it was built from and the events ingested since, so it does
    not matter whether a feed has also been appended to the warehouse in the meantime.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, f"{location}/daily")
        self._log = Table(spark, f"{location}/stored_events")
        self._added = Table(spark, f"{location}/added_events")

    def build(self, data_dir: str) -> None:
        """Build all daily partitions from the event log of a data folder or warehouse."""
        self._log.publish(
            EVENTS.schema, resolve_dataset_paths(self._log.spark, data_dir, EVENTS)
        )
        snapshot_df = self._log.read().select(*_REQUIRED_COLUMNS)
        self._added.create(snapshot_df.schema)
        self.table.replace(
            _aggregate_daily_activity(snapshot_df, self._added.read()), split_by="part"
        )

    def refresh(self, event_feed: DataFrame) -> None:
        """Ingest the feed's new events and recompute the affected days.

        New events are persisted first. Every day with persisted events that the table does not
        count yet is then recomputed, so a refresh also recovers from an interrupted one.
        """
        self._record_new(event_feed)
        added_df = self._added.read()
        ingested_counts = added_df.groupBy(day_of("event_time").alias("day")).count()
        aggregated_counts = (
            self.table.read().groupBy("day").agg(F.sum("added_events").alias("count"))
        )
        stale_days = {
            row.day
            for row in ingested_counts.join(
                aggregated_counts, ["day", "count"], "left_anti"
            ).collect()
        }

        is_stale = day_of("event_time").isin(*stale_days)
        snapshot_df = self._log.read(days=stale_days.__contains__)
        recomputed_df = _aggregate_daily_activity(
            snapshot_df.where(is_stale), added_df.where(is_stale)
        )
        self.table.replace_parts(recomputed_df, split_by="part")

    def _record_new(self, event_feed: DataFrame) -> None:
        non_null_df = event_feed.select("feed_id", *_REQUIRED_COLUMNS).dropna()
        existing_ids = union_by_name([self._log.read(), self._added.read()]).select(
            "event_id"
        )
        matched_ids = matching_rows(existing_ids, non_null_df, ["event_id"])
        deduplicated_df = first_per_key(non_null_df, ["event_id"], ["feed_id"])
        self._added.append(
            deduplicated_df.join(matched_ids, "event_id", "left_anti").select(
                *_REQUIRED_COLUMNS
            )
        )


def _aggregate_daily_activity(snapshot_df: DataFrame, added_df: DataFrame) -> DataFrame:
    return (
        union_by_name([snapshot_df, added_df.withColumn("is_added", lit(True))])
        .groupBy(day_of("event_time").alias("day"), "event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count_distinct("session_id").alias("sessions"),
            count("is_added").alias("added_events"),
        )
        .withColumn("part", col("day"))
        .repartition(snapshot_df.sparkSession.sparkContext.defaultParallelism, "part")
    )
