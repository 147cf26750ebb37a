"""Approximate nearest neighbour search by cosine similarity, using a sharded graph index.

Vectors with the same direction are deduplicated into one node, so duplicates add no search cost.
Nodes are hash-partitioned into shards of bounded size, each with its own `PrunedGraph`. Query
blocks are replicated to every shard, then the top candidates from each shard are merged and
reranked by exact similarity on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    dense_rank,
    desc,
    explode,
    isnotnull,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import let
from playledger.llm.pruned_graph import PrunedGraph
from playledger.operators.lookup import broadcast_if_small
from playledger.sources.scratch import stage

SHARD_ROWS = 8_192
BLOCK_ROWS = 8_192
MAX_DEGREE = 32
BUILD_BEAM_WIDTH = 48
SEARCH_BEAM_WIDTH = 96
PRUNING_ALPHA = 1.2


@dataclass(frozen=True)
class GraphIndex:
    """A graph index held in two plain tables that can be saved and reloaded.

    `nodes` has one row per distinct `direction`, with its `dimensions`, `unit` vector, smallest id
    (`first_id`), `shard`, position in the shard (`place`), `edges` and entry point flag (`entry`).
    `members` has every indexed row: `id`, the original `vector` and its `direction`.
    """

    nodes: DataFrame
    members: DataFrame


def build_index(
    vectors: DataFrame,
    degree: int = MAX_DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
    alpha: float = PRUNING_ALPHA,
    shard_rows: int = SHARD_ROWS,
    vec_id: ColumnOrName = "vec_id",
    embedding: ColumnOrName = "embedding",
) -> GraphIndex:
    """Build a graph index over all valid rows.

    A row is skipped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different dimensions are sharded separately and never compared.
    Search time grows with the number of shards, so set `shard_rows` as high as task memory and
    the number of cores allow.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("first_id", "ascending"), ("direction", "ascending")])
        graph = PrunedGraph.build(_to_matrix(shard["unit"]), degree, beam_width, alpha)
        positions = np.arange(len(shard), dtype=np.int32)
        edges = pa.FixedSizeListArray.from_arrays(graph.edges.ravel(), degree)
        return (
            shard.append_column("place", pa.array(positions))
            .append_column("edges", edges.cast(pa.list_(pa.int32())))
            .append_column("entry", pa.array(np.isin(positions, graph.entries)))
        )

    prepared = _prepare_vectors(vectors, vec_id, embedding)
    directions = stage(
        prepared.groupBy("dimensions", "direction", "unit").agg(
            F.min("id").alias("first_id")
        )
    )
    shard_id = pmod(
        xxhash64("direction"), _partition_count_by_dimension(directions, shard_rows)
    )
    schema = (
        "dimensions int, direction binary, unit array<float>, first_id long, shard long,"
        " place int, edges array<int>, entry boolean"
    )
    shards = directions.withColumn("shard", shard_id).groupBy("dimensions", "shard")
    return GraphIndex(
        stage(shards.applyInArrow(build_shard_graph, schema)),
        prepared.select("id", "vector", "direction"),
    )


def nearest_neighbours(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = SEARCH_BEAM_WIDTH,
    block_rows: int = BLOCK_ROWS,
    vec_id: ColumnOrName = "vec_id",
    embedding: ColumnOrName = "embedding",
) -> DataFrame:
    """Return up to `k` approximate neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by the smaller id. A query never matches its own id, and invalid queries (see `build_index`)
    return no rows. Rows or queries that share an id are deduplicated, keeping the highest score.
    """
    query_vectors = _prepare_vectors(queries, vec_id, embedding)
    # Fetch k + 1 candidates, since one of them may be the query itself.
    candidates = _search_shards(
        index.nodes, query_vectors, k + 1, beam_width, block_rows
    )
    candidates = stage(_top_k_per_key(candidates, "asked", k + 1, "first_id"))
    candidate_directions = broadcast_if_small(candidates.select("direction"))
    member_rank = dense_rank().over(Window.partitionBy("direction").orderBy("id"))
    members = index.members.join(
        candidate_directions, "direction", "left_semi"
    ).distinct()
    members = members.withColumn("turn", member_rank)

    query = col("query.vector")
    member = col("member.vector")
    cosine = _dot(query, member) / (
        sqrt(_dot(query, query)) * sqrt(_dot(member, member))
    )
    pairs = (
        candidates.join(
            stage(members.where(col("turn") <= k + 1)).alias("member"), "direction"
        )
        .join(
            query_vectors.distinct().alias("query"),
            col("asked") == col("query.direction"),
        )
        .where(col("query.id") != col("member.id"))
        .groupBy(col("query.id").alias("query_id"), col("member.id").alias("vec_id"))
        .agg(F.max(cosine).alias("score"))
    )
    return _top_k_per_key(pairs, "query_id", k, "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_shards(
    nodes: DataFrame, queries: DataFrame, k: int, beam_width: int, block_rows: int
) -> DataFrame:
    """Return each shard's nearest nodes per query direction (`asked`), with approximate scores."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_idx = node_idx = np.zeros(0, int)
        scores = np.zeros(0)
        if len(shard) and len(block):
            shard = shard.sort_by("place")
            points = _to_matrix(block["unit"])
            entry_points = np.flatnonzero(shard["entry"])
            graph = PrunedGraph(
                _to_matrix(shard["unit"]), _to_matrix(shard["edges"]), entry_points
            )
            query_idx, node_idx = graph.nearest(points, k, beam_width)
            scores = np.einsum(
                "nd,nd->n", points[query_idx], graph.vectors[node_idx], dtype=np.float64
            )
        matches = (
            shard.select(["direction", "first_id"])
            .take(node_idx)
            .append_column("score", [scores])
        )
        return matches.append_column("asked", block["direction"].take(query_idx))

    directions = stage(queries.select("dimensions", "direction", "unit").distinct())
    num_blocks = _partition_count_by_dimension(directions, block_rows)
    num_shards = _lookup_by_dimension(
        nodes.groupBy("dimensions").agg(F.max("shard") + 1).collect()
    )

    def explode_partition_ids(num_partitions: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), num_partitions - 1))

    group_keys = ("dimensions", "shard", "block")
    query_blocks = directions.withColumn(
        "block", pmod(xxhash64("direction"), num_blocks)
    )
    return (
        nodes.withColumn("block", explode_partition_ids(num_blocks))
        .groupBy(*group_keys)
        .cogroup(
            query_blocks.withColumn("shard", explode_partition_ids(num_shards)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(
            search_shard, "direction binary, first_id long, score double, asked binary"
        )
    )


def _prepare_vectors(
    df: DataFrame, vec_id: ColumnOrName, embedding: ColumnOrName
) -> DataFrame:
    """Drop invalid rows and L2-normalize the vectors.

    Returns `id`, `vector`, `dimensions`, the `unit` vector and its hash as `direction`.
    """
    vector = col("vector")
    norm = sqrt(_dot(vector, vector))
    unit = let(
        norm,
        lambda divisor: transform(vector, lambda x: (x / divisor + 0.0).cast("float")),
    )
    hash_parts = (lpad(F.hex(xxhash64(lit(seed), "unit")), 16, "0") for seed in (1, 2))
    return stage(
        df.select(
            as_column(vec_id).cast("long"), as_column(embedding).cast("array<double>")
        )
        .toDF("id", "vector")
        .where(isnotnull("id") & (norm > 0) & (norm < float("inf")))
        .withColumns({"dimensions": size(vector), "unit": unit})
        .withColumn("direction", unhex(concat(*hash_parts)))
    )


def _partition_count_by_dimension(df: DataFrame, partition_rows: int) -> Column:
    """Return the number of partitions needed for vectors of each row's dimension."""
    counts = df.groupBy("dimensions").count().collect()
    return _lookup_by_dimension(
        [(dim, ceil(count / partition_rows)) for dim, count in counts]
    )


def _lookup_by_dimension(pairs: list[tuple[int, int]]) -> Column:
    dimensions, values = zip(*pairs or [(0, 1)])
    lookup = map_from_arrays(lit(list(dimensions)), lit(list(values)))
    return coalesce(lookup[col("dimensions")], lit(1)).cast("long")


def _top_k_per_key(df: DataFrame, key: str, k: int, tiebreaker: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("score"), tiebreaker))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
