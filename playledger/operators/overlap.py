"""Exact pairwise overlaps between sets, such as the audiences of titles.

With A the member-by-set incidence matrix, the overlaps are the cells of A'A. A self-join would
emit a row per member and pair of its sets, which is quadratic for a member of most sets. Instead,
the product is computed tile by tile. Sets are indexed and grouped into blocks, each member is
shuffled as one short list per block, and each task accumulates its members into one tile of
counters at a time. Task memory is independent of the members processed, and each tile row is
shuffled as one pair of arrays.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, count, floor, inline

from playledger.operators.lookup import broadcast_if_small
from playledger.operators.numbering import add_row_numbers
from playledger.sources.scratch import stage

# A 2048 x 2048 tile of counters takes 32 MB.
BLOCK_SIZE = 2_048


def set_overlaps(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    min_shared: int = 1,
    block_size: int = BLOCK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Compute set sizes and the overlap of each pair sharing at least `min_shared` members.

    Memberships are deduplicated. Returns `(set_col, size)` and `(a, b, size_a, size_b, shared)`
    with `a < b`.
    """
    incidence = stage(memberships.select(set_col, member_col).distinct())
    set_sizes = stage(incidence.groupBy(set_col).agg(count("*").alias("size")))
    eligible_sets = set_sizes.where(col("size") >= min_shared)
    set_count = eligible_sets.count()
    indexed_sets = broadcast_if_small(
        add_row_numbers(eligible_sets, "index", [set_col], start=0), set_count
    )

    member_blocks = (
        incidence.join(indexed_sets, set_col)
        .groupBy(member_col, floor(col("index") / block_size).alias("block"))
        .agg(collect_list((col("index") % block_size).cast("int")).alias("offsets"))
    )
    tiles = _tile_inputs(
        member_blocks, member_col, several_blocks=set_count > block_size
    )
    tile_row_schema = (
        "row long, column_block long, column array<int>, shared array<long>"
    )
    cells = (
        tiles.mapInArrow(_make_tile_counter(block_size), tile_row_schema)
        .repartition("row", "column_block")
        .select("row", "column_block", inline(arrays_zip("column", "shared")))
        .groupBy("row", "column_block", "column")
        .agg(F.sum("shared").alias("shared"))
        .where(col("shared") >= min_shared)
    )

    def build_set_lookup(name: str, index_col: str) -> DataFrame:
        return indexed_sets.select(set_col, "size", "index").toDF(
            name, f"size_{name}", index_col
        )

    overlaps = cells.join(build_set_lookup("a", "row"), "row").join(
        build_set_lookup("b", "column"), "column"
    )
    return set_sizes, overlaps.select("a", "b", "size_a", "size_b", "shared")


def _tile_inputs(
    member_blocks: DataFrame, member_col: str, several_blocks: bool
) -> DataFrame:
    """Return each member's row and column offsets per tile, sorted by tile within partitions."""
    row_side = [col("block").alias("row_block"), col("offsets").alias("rows")]
    column_side = [col("block").alias("column_block"), col("offsets").alias("columns")]
    if not several_blocks:
        return member_blocks.select(*row_side, *column_side)
    return (
        member_blocks.select(member_col, *row_side)
        .join(member_blocks.select(member_col, *column_side), member_col)
        .where(col("row_block") <= col("column_block"))
        # Partition by tile and member to avoid skew from a hot tile or a member with many tiles.
        .repartition("row_block", "column_block", member_col)
        .drop(member_col)
        .sortWithinPartitions("row_block", "column_block")
    )


def _make_tile_counter(
    block_size: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that counts overlaps per tile.

    It is a closure, so executors need numpy and pyarrow but not this package.
    """

    def slice_by_tile(batches):
        for batch in batches:
            blocks = np.column_stack([batch["row_block"], batch["column_block"]])
            tiles, starts, lengths = np.unique(
                blocks, return_index=True, return_counts=True, axis=0
            )
            for tile, start, length in zip(tiles.tolist(), starts, lengths):
                yield tile, batch.slice(start, length)

    def accumulate_counts(counts, members):
        rows = members["rows"].flatten().to_numpy()
        member_indices = np.repeat(
            np.arange(len(members)), members["rows"].value_lengths()
        )
        sort_indices = np.argsort(rows, kind="stable")
        unique_rows, starts = np.unique(rows[sort_indices], return_index=True)
        columns = members["columns"]
        for row, row_members in zip(
            unique_rows, np.split(member_indices[sort_indices], starts[1:])
        ):
            counts[row] += np.bincount(
                columns.take(row_members).flatten(), minlength=block_size
            )

    def count_overlaps(batches):
        for (row_block, column_block), slices in groupby(
            slice_by_tile(batches), lambda item: item[0]
        ):
            counts = np.zeros((block_size, block_size), np.int64)
            for _, members in slices:
                accumulate_counts(counts, members)
            rows, columns = np.nonzero(
                np.triu(counts, 1) if row_block == column_block else counts
            )
            unique_rows, starts = np.unique(rows, return_index=True)
            list_offsets = np.append(starts, len(rows)).astype(np.int32)
            column_indices = (columns + column_block * block_size).astype(np.int32)
            yield pa.record_batch(
                {
                    "row": unique_rows + row_block * block_size,
                    "column_block": np.full(len(unique_rows), column_block),
                    "column": pa.ListArray.from_arrays(list_offsets, column_indices),
                    "shared": pa.ListArray.from_arrays(
                        list_offsets, counts[rows, columns]
                    ),
                }
            )

    return count_overlaps
