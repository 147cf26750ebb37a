"""Incrementally maintained reports that stay exact with late or out-of-order data.

Events can arrive days or months late. A watermark would drop them, and a state store without one
would retain every session on the executors indefinitely, so state is stored in Parquet instead.
Each micro-batch is reduced to state rows and stored. Only the affected results are recomputed,
from the state rows with the same scope key. State is sorted by scope key and compacted in levels,
so a batch reads a few pages per affected key rather than the full history.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playledger.operators.lookup import matching_rows
from playledger.operators.rows import last_per_key, union_by_name
from playledger.sources.tables import Table
from playledger.streaming.batches import start_stream, write_batch


class StreamingReport(ABC):
    """Base class for a report stored under `location`. Subclasses define its schema and logic."""

    # The report's schema as a DDL string, and its key columns.
    schema: str
    keys: Sequence[str]
    # State rows with the same values in these columns are recomputed together. The first column
    # should be an integer or a date, so that Parquet data skipping applies.
    scope: Sequence[str]

    def __init__(self, spark: SparkSession, location: str):
        self._condensed = Table(spark, f"{location}/condensed")
        self._revisions = Table(spark, f"{location}/revisions")
        self._checkpoint = f"{location}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream, at a minimum selecting the required rows and columns."""

    @abstractmethod
    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the state rows to store."""

    @abstractmethod
    def restate(self, state_df: DataFrame) -> DataFrame:
        """Recompute the report rows for a set of scope keys from all their state rows so far."""

    def combine(self, state_df: DataFrame) -> DataFrame:
        """Compact state rows from multiple batches into fewer, equivalent rows."""
        return state_df

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query that keeps the report up to date."""
        if not self._revisions.exists():
            self._revisions.create(StructType.fromDDL(f"{self.schema}, batch_id long"))
        return start_stream(
            self.prepare(stream_df), self.handle, self._checkpoint, every
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Both writes are keyed by batch ID, so replays are idempotent."""
        batch_state_df = self.condense(batch_df)
        part = write_batch(
            self._condensed, batch_state_df, batch_id, self.scope[0], self.combine
        )
        state_df = self._condensed.read(only=[part])
        if prior_parts := self._condensed.parts().keys() - {part}:
            prior_df = matching_rows(
                self._condensed.read(only=prior_parts), state_df, self.scope
            )
            state_df = union_by_name([state_df, prior_df])
        self._revise(self.restate(state_df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest revision of each report row, as of the last completed batch."""
        return self._latest(self._revisions.read()).drop("batch_id")

    def _revise(self, df: DataFrame, batch_id: int) -> None:
        revisions_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        write_batch(
            self._revisions, revisions_df, batch_id, self.keys[0], compact=self._latest
        )

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        return last_per_key(revisions_df, self.keys, ["batch_id"])
