"""Link 64-bit fingerprints within a given Hamming distance, with no false negatives.

A fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between two embeddings is a lower bound on the Hamming
distance, and a range join on that bound finds every true pair.

A single grid over all 32 dimensions would have too many neighbouring cells to search, so the
dimensions are split into groups. Two points within distance d differ in at most d groups, and
therefore share a cell in the grid that excludes those groups. Candidate pairs in a cell are
filtered by the Manhattan bound and then verified by exact Hamming distance.

Skewed cells are split into tiles of bounded size, and each task returns a spanning forest of its
edges, so a large cluster of near-duplicates neither overloads one task nor emits all its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from playledger.llm.joins import lookup_join
from playledger.sources.scratch import stage

SEGMENTS = 32
BLOCK_ROWS = 1_024

_LOW_BITS = 0x5555555555555555
_SAME_COUNT_CHANCE = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 200
_SAMPLES_PER_BLOCK = 32


def embed(fingerprint: Column) -> Column:
    """Encode each two-bit segment's popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two embeddings is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(max_distance: int, n_points: int) -> list[int]:
    """Return one embedding bitmask per grid, as signed longs.

    Larger inputs use more and finer grids to keep cells sparse. Results are exact for any choice.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 2}")

    def estimate_cost(n_groups: int) -> float:
        cell_size = n_points * _SAME_COUNT_CHANCE ** (
            SEGMENTS * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + cell_size / 2
        )

    n_groups = min(range(max_distance + 2, SEGMENTS + 1), key=estimate_cost)
    groups = [
        sum(3 << 2 * s for s in range(i, SEGMENTS, n_groups)) for i in range(n_groups)
    ]
    masks = [sum(subset) for subset in combinations(groups, n_groups - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    df: DataFrame, column: str, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (`left`, `right`) spanning the components of all pairs within `max_distance`.

    `df` must be staged and deduplicated by fingerprint. A tile has about `2 * block_rows` rows.
    """
    masks = lit(build_grid_masks(max_distance, df.count())).cast("array<long>")
    points_df = df.select(col(column).alias("bits"), embed(col(column)).alias("point"))

    def assign_cells(input_df: DataFrame) -> DataFrame:
        cell = xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell")
        return input_df.withColumn("mask", explode(masks)).select(cell, "bits", "point")

    # Estimate cell sizes from a sample, since the block count does not affect correctness.
    stride = max(1, block_rows // _SAMPLES_PER_BLOCK)
    skewed_cells_df = stage(
        assign_cells(points_df.where(pmod(F.hash("bits"), lit(stride)) == 0))
        .groupBy(col("cell").alias("key"))
        .agg((count("*") * stride).alias("n_rows"))
        .where(col("n_rows") > 2 * block_rows)
    )

    # Each pair of blocks in a cell forms a tile. Non-skewed cells have two blocks, so one tile.
    n_blocks = coalesce(ceil(col("crowd.n_rows") / block_rows), lit(2))
    tile = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    tiled_df = (
        lookup_join(assign_cells(points_df), col("cell"), skewed_cells_df, "crowd")
        .withColumn("own", pmod(xxhash64("bits"), n_blocks))
        .withColumn("other", explode(sequence(lit(0).cast("long"), n_blocks - 1)))
        .where(col("own") != col("other"))
        .select(tile.alias("tile"), "bits", "point")
    )
    link_partition = partial(_link_tiles, max_distance=max_distance)
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "bits")
    return sorted_df.mapInArrow(link_partition, "left long, right long")


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges per batch, buffering the last tile because it may continue in the next batch."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, last_tile_start:]
        yield _build_spanning_forest(*rows[:, :last_tile_start], max_distance)
    yield _build_spanning_forest(*buffered, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray,
    fingerprints: np.ndarray,
    embeddings: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    tile_end = np.searchsorted(tiles, tiles, side="right")

    def filter_by_distance(
        values: np.ndarray, idx: np.ndarray, offset: int
    ) -> np.ndarray:
        return idx[
            np.bitwise_count((values[idx] ^ values[idx + offset]).view(np.uint64))
            <= max_distance
        ]

    active, offset = np.arange(len(tiles)), 1
    while len(active := active[active + offset < tile_end[active]]):
        candidates = filter_by_distance(embeddings, active, offset)
        verified = filter_by_distance(fingerprints, candidates, offset)
        _union_components(root, row_to_node[verified], row_to_node[verified + offset])
        offset += 1

    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"left": nodes[non_roots], "right": nodes[root[non_roots]]})


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place, using union-find with full path compression."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root[:] = grandparent
