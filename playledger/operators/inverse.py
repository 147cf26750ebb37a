"""Compute selected cells of a matrix inverse by block Gauss-Jordan elimination.

The matrix is stored as a DataFrame of square tiles, with empty tiles omitted. Each pass eliminates
one block of rows, so a task holds at most three tiles regardless of matrix size. A direct method
is exact where an iterative one would converge slowly, e.g. on a Markov chain that loops for a
million steps.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, floor, lit, sequence

from playledger.operators.rows import union_by_name
from playledger.sources.scratch import stage

# A 1024 x 1024 tile of doubles takes 8 MB.
TILE_SIZE = 1_024

_TILE_SCHEMA = "down long, across long, numbers binary"


def inverse_cells(
    cells: DataFrame, size: int, requested_cells: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the inverse's `value` at each `row` and `column` in `requested_cells`.

    `cells` holds the matrix as zero-indexed `row`, `column` and `value` entries; duplicates are
    summed. There is no row pivoting, so every leading principal submatrix must be invertible. This
    holds for I - Q, where Q is the transient transition matrix of an absorbing Markov chain.
    """
    num_blocks = ceil(size / tile_size)
    block_size = ceil(size / num_blocks)

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile_keys = {
            "down": floor(col("row") / block_size),
            "across": floor(col("column") / block_size),
        }
        return df.withColumns(tile_keys).groupBy(*tile_keys)

    def get_tile_offsets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            table["row"].to_numpy() % block_size,
            table["column"].to_numpy() % block_size,
        )

    def build_tile(table: pa.Table) -> pa.Table:
        tile = np.zeros((block_size, block_size))
        np.add.at(tile, get_tile_offsets(table), table["value"].to_numpy())
        return table.select(["down", "across"])[:1].append_column(
            "numbers", [[tile.tobytes()]]
        )

    def extract_cells(requested: pa.Table, tile: pa.Table) -> pa.Table:
        flat_tile = (
            np.frombuffer(tile["numbers"][0].as_py())
            if len(tile)
            else np.zeros(block_size**2)
        )
        values = flat_tile.reshape(block_size, block_size)[get_tile_offsets(requested)]
        return requested.select(["row", "column"]).append_column("value", [values])

    # Pad the last tiles with the identity, which leaves the cells of the inverse unchanged.
    padding = cells.sparkSession.range(size, num_blocks * block_size).select(
        "id", "id", lit(1.0)
    )
    tiles = group_by_tile(
        cells.select("row", "column", "value").union(padding)
    ).applyInArrow(build_tile, _TILE_SCHEMA)
    for pivot_block in range(num_blocks):
        tiles = _eliminate_block(stage(tiles), pivot_block, num_blocks, block_size)
    cogrouped = group_by_tile(requested_cells).cogroup(tiles.groupBy("down", "across"))
    return cogrouped.applyInArrow(extract_cells, "row long, column long, value double")


def _eliminate_block(
    tiles: DataFrame, pivot_block: int, num_blocks: int, block_size: int
) -> DataFrame:
    """Run one in-place elimination pass.

    The pivot column, which would reduce to the identity's, stores the inverse's column instead.
    """

    def combine_tiles(
        tile_func: Callable[..., np.ndarray | None], **inputs: DataFrame
    ) -> DataFrame:
        def compute_tile(table: pa.Table) -> pa.Table:
            arrays = (
                np.frombuffer(buf).reshape(block_size, block_size)
                for buf in table["numbers"].to_pylist()
            )
            tile = tile_func(**dict(zip(table["role"].to_pylist(), arrays)))
            encoded = pa.array([] if tile is None else [tile.tobytes()], pa.binary())
            return table.select(["down", "across"])[: len(encoded)].append_column(
                "numbers", encoded
            )

        operands = union_by_name(
            df.withColumn("role", lit(role)) for role, df in inputs.items()
        )
        return operands.groupBy("down", "across").applyInArrow(
            compute_tile, _TILE_SCHEMA
        )

    def replicate_along(axis: str, df: DataFrame) -> DataFrame:
        block_indices = sequence(lit(0).cast("long"), lit(num_blocks - 1))
        return df.withColumn(axis, explode(block_indices))

    def scale_pivot_row(pivot, own=None, corner=None):
        if corner is not None:
            return np.linalg.inv(corner)
        return None if own is None else np.linalg.solve(pivot, own)

    def subtract_product(own=None, left=None, top=None):
        if left is None or top is None:
            return own
        return (0 if own is None else own) - left @ top

    in_pivot_row = col("down") == pivot_block
    in_pivot_column = col("across") == pivot_block
    pivot_tile = tiles.where(in_pivot_row & in_pivot_column)
    scaled_row = combine_tiles(
        scale_pivot_row,
        pivot=replicate_along("across", pivot_tile),
        own=tiles.where(in_pivot_row),
        corner=pivot_tile,
    )
    if num_blocks == 1:
        return scaled_row
    scaled_row = stage(scaled_row)
    reduced_rows = combine_tiles(
        subtract_product,
        own=tiles.where(~in_pivot_row & ~in_pivot_column),
        left=replicate_along("across", tiles.where(~in_pivot_row & in_pivot_column)),
        top=replicate_along("down", scaled_row).where(~in_pivot_row),
    )
    return scaled_row.union(reduced_rows)
