"""Append-only streaming ingestion of tracker events and the plan history derived from them.

Each stream deduplicates against its target table. Unlike a watermark, this catches duplicates
after any delay, and it makes batch replays idempotent.
"""

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.bands import first_match
from playledger.functions.columns import is_event
from playledger.operators.lookup import filter_new_rows
from playledger.operators.rows import first_per_key
from playledger.plans.screening import MISSING_VALUE
from playledger.quality.constraints import required_columns
from playledger.sources.schemas import EVENT_FEED, EVENTS, STRING
from playledger.sources.scratch import stage
from playledger.sources.tables import Table
from playledger.streaming.batches import (
    PAGE_ROWS,
    start_stream,
    list_streamed_parts,
    write_batch,
)
from playledger.subscriptions.lifecycle import recovered_history
from playledger.vocabulary import SUBSCRIPTION_UPGRADE

LATE = "late"
MAX_DELAY = timedelta(hours=72)

_SORTED_PART = "by-user"


class EventIngest:
    """Write deduplicated tracker events to `log` and rejected ones to `set_aside` with a reason.

    Lateness is measured per record as `received_at - event_time`. A device whose clock is years
    ahead therefore cannot make other records late, as it would by advancing an event-time
    watermark.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_delay: timedelta = MAX_DELAY
    ):
        self.log = Table(spark, f"{location}/log")
        self.set_aside = Table(spark, f"{location}/set_aside")
        self._checkpoint = f"{location}/checkpoint"
        self._max_delay = max_delay

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Records for the same event must arrive in `feed_id` order."""
        if not self.log.exists():
            self.set_aside.create(EVENT_FEED.schema.add("reason", STRING))
            self.log.create(EVENT_FEED.schema)
        return start_stream(stream_df, self.handle, self._checkpoint, every)

    def handle(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Validate, deduplicate and write one micro-batch."""
        rules = [
            (isnull(name), MISSING_VALUE) for name in required_columns(batch_df, EVENTS)
        ]
        rules.append((col("received_at") - col("event_time") > self._max_delay, LATE))
        reason = first_match(rules)
        rejected_df = (
            batch_df.where(reason.isNotNull()).distinct().withColumn("reason", reason)
        )
        valid_df = first_per_key(
            batch_df.where(reason.isNull()), ["event_id"], ["feed_id"]
        )
        _append_new_rows(self.set_aside, rejected_df, "feed_id")
        _append_new_rows(self.log, valid_df, "event_id")


class PlanHistoryRecorder:
    """Append upgrade events to `history`, deduplicated by user and timestamp.

    If the stream runs for more than one batch, the history is sorted by user once, so that later
    batches read only the Parquet pages for their own users.
    """

    def __init__(self, history: Table, checkpoint_dir: str):
        self.history = history
        self._checkpoint = checkpoint_dir
        self._last_part = None

    def follow(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        upgrades = events.where(is_event(SUBSCRIPTION_UPGRADE))
        upgrades = upgrades.select("user_id", "event_time", "event_id")
        return start_stream(upgrades, self.handle, self._checkpoint, every)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of upgrade events."""
        if batch_id:
            self._sort_other_parts()
        keys = ["user_id", "event_time"]
        history_df = self.history.read().withColumnRenamed("change_time", "event_time")
        new_df = stage(
            filter_new_rows(
                history_df, stage(first_per_key(batch_df, keys, ["event_id"])), keys
            )
        )
        if new_df.isEmpty():
            return
        # If this stream's last write is still the latest part, that part contains the maximum ID.
        latest = list(self.history.parts())[-1:]
        id_source_df = self.history.read(
            only=latest if latest == [self._last_part] else None
        )
        changes_df = recovered_history(new_df, id_source_df)
        self._last_part = write_batch(self.history, changes_df, uuid4().hex, "user_id")

    def recorded(self) -> DataFrame:
        """Return the history rows written by streaming jobs."""
        return self.history.read(only=list_streamed_parts(self.history))

    def _sort_other_parts(self) -> None:
        other_parts = self.history.parts().keys() - list_streamed_parts(self.history)
        if other_parts - {_SORTED_PART}:
            sorted_df = self.history.read(only=other_parts).orderBy(
                "user_id", "plan_change_id"
            )
            self.history.put(sorted_df, _SORTED_PART, other_parts, PAGE_ROWS)


def _append_new_rows(table: Table, df: DataFrame, key: str) -> None:
    if table.parts():
        df = filter_new_rows(table.read(), stage(df), [key])
    write_batch(table, df, uuid4().hex, key)
