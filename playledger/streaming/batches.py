"""Shared helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from playledger.sources.scratch import work_sets
from playledger.sources.tables import Table

# This many parts at one level are compacted into one at the next, keeping the count logarithmic.
MAX_SMALL_PARTS = 6

# Lookups read whole Parquet pages, so streaming writes use small pages.
PAGE_ROWS = 1_000

_PREFIX = "streamed-"


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to `batch_handler`, resuming from `checkpoint_dir`.

    `every` is the trigger interval, such as "1 minute". If omitted, the query processes all
    available data and stops. After a failure, the last batch is replayed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with work_sets():
            batch_handler(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def write_batch(
    table: Table,
    df: DataFrame,
    batch: int | str,
    cluster_by: str,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> str:
    """Write a micro-batch as a table part and return the part's name.

    A replayed batch overwrites its previous attempt. Rows are sorted by `cluster_by`, the lookup
    key for later batches. `compact` is applied to earlier parts when they are merged.
    """
    part = f"{_PREFIX}0-{batch}"
    for level in count():
        level_parts = [
            n for n in table.parts() if n.startswith(f"{_PREFIX}{level}-") and n != part
        ]
        if len(level_parts) < MAX_SMALL_PARTS:
            break
        compacted_df = compact(table.read(only=level_parts))
        # The hash spreads a skewed key across multiple tasks.
        compacted_df = compacted_df.orderBy(cluster_by, xxhash64(*compacted_df.columns))
        table.put(compacted_df, f"{_PREFIX}{level + 1}-{batch}", level_parts, PAGE_ROWS)
    table.put(df.sortWithinPartitions(cluster_by), part, page_rows=PAGE_ROWS)
    return part


def list_streamed_parts(table: Table) -> list[str]:
    """Return the names of the table parts written by `write_batch`."""
    return [name for name in table.parts() if name.startswith(_PREFIX)]
