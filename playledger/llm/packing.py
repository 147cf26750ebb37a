"""Pack documents into training sequences of equal length and nearly equal cost.

With per-document attention masking, a sequence of one long document takes longer to train on than
one of many short documents, and the slowest sequence determines the batch time. Each piece's cost
is therefore modelled as a linear plus a quadratic term, and pieces are assigned, longest first, to
the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into pools of bounded size, and each pool is tokenized and packed in
one task. Text is shuffled once; the larger token ids are never shuffled.
"""

import heapq
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import null_to_empty
from playledger.llm.joins import lookup_join
from playledger.llm.shipping import BroadcastObject
from playledger.llm.tokens import ID_BYTES, TextEncoder
from playledger.sources.scratch import stage

CAPACITY = 4_096
POOL_BYTES = 4 << 20

# The length at which attention costs as much as the rest of a transformer of width 2,048.
BREAK_EVEN_TOKENS = 12_288

_ROW_BYTES = 64


class Piece(NamedTuple):
    """A slice of a document: `length` tokens starting at token offset `start`."""

    document: int
    start: int
    length: int


def attention_cost(length: int, break_even: int = BREAK_EVEN_TOKENS) -> float:
    """Estimate the training cost of a piece, in units of one token's linear cost."""
    return length + length * length / break_even


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = CAPACITY,
    break_even: int = BREAK_EVEN_TOKENS,
    pool_bytes: int = POOL_BYTES,
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `cost`, `ids` and `pieces`.

    `ids` holds unpadded little-endian 32-bit token ids. Each pool needs less than one sequence of
    padding in total. Each piece has `doc_id`, `start`, `length`, `doc_tokens` and `offset`.

    Every token of every row belongs to exactly one piece: null text is treated as empty and yields
    only the end token, long texts are split, duplicate rows are each packed and null document ids
    are preserved. Ties are broken by a hash of id and text, so the result does not depend on input
    order or partitioning.
    """
    input_df = docs.select(
        as_column(doc_id).alias("doc_id"), null_to_empty(text).alias("text")
    )
    piece_ddl = f"doc_id {input_df.dtypes[0][1]}, start long, length long, doc_tokens long, offset long"
    schema = StructType.fromDDL(
        f"sequence_id long, n_tokens long, cost double, ids binary, pieces array<struct<{piece_ddl}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = BroadcastObject(docs.sparkSession, encoder)

    def pack(pool: pa.Table) -> pa.Table:
        sequences = _pack_pool(
            pool.sort_by("key"), broadcast_encoder.value, capacity, break_even
        )
        return pa.Table.from_pylist(sequences, arrow_schema)

    return (
        _assign_pools(input_df, pool_bytes).groupBy("pool").applyInArrow(pack, schema)
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `ids` and their checksum."""
    piece_ids = substr("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        *("doc_id", "start", "length"),
        crc32(piece_ids).alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
        piece_ids.alias("ids"),
    )


def pack_balanced_sequences(
    lengths: Sequence[int], capacity: int, break_even: int = BREAK_EVEN_TOKENS
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    Documents are split at multiples of `capacity`. A piece is split again only if it fits in no
    sequence, in which case it fills the one with the most free space and the remainder is requeued.
    """
    pending = sorted(
        (-min(capacity, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, capacity)
    )
    sequences = [[] for _ in range(ceil(sum(lengths) / capacity))]
    # Pieces are processed longest first, so an eligible sequence stays eligible for the next piece.
    eligible = [(0.0, seq_idx, capacity) for seq_idx in range(len(sequences))]
    deferred = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        length = -neg_length
        while deferred and (-deferred[0][0] >= length or not eligible):
            neg_free_space, cost, seq_idx = heapq.heappop(deferred)
            heapq.heappush(eligible, (cost, seq_idx, -neg_free_space))
        cost, seq_idx, free_space = heapq.heappop(eligible)
        if length > free_space:
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        sequences[seq_idx].append(Piece(doc_idx, start, length))
        if free_space > length:
            cost += attention_cost(length, break_even)
            heapq.heappush(deferred, (length - free_space, cost, seq_idx))
    return sequences


def _assign_pools(df: DataFrame, pool_bytes: int) -> DataFrame:
    """Add the row hash as `key` and the assigned pool as `pool`."""
    df = df.withColumn("key", xxhash64("doc_id", "text"))
    key_bytes = F.sum(octet_length("text") + _ROW_BYTES).alias("bytes")
    key_stats_df = stage(df.groupBy("key").agg(count("*").alias("n_rows"), key_bytes))
    is_skewed = (col("n_rows") > 1) & (col("bytes") > pool_bytes)
    total_bytes, has_skew = key_stats_df.agg(F.sum("bytes"), bool_or(is_skewed)).first()
    n_pools = lit(ceil((total_bytes or 1) / pool_bytes))
    if not has_skew:
        return df.withColumn("pool", pmod("key", n_pools))

    # Duplicate rows share a hash, so distribute skewed keys by row position instead. Stage the
    # result so that the assignment is stable across task retries.
    flagged_df = lookup_join(
        df, col("key"), stage(key_stats_df.where(is_skewed)), "crowd"
    )
    salted_pool = pmod(xxhash64(monotonically_increasing_id()), n_pools)
    salted_df = stage(
        flagged_df.where(isnotnull("crowd")).withColumn("pool", salted_pool)
    )
    hashed_df = flagged_df.where(isnull("crowd")).withColumn(
        "pool", pmod("key", n_pools)
    )
    return hashed_df.union(salted_df).drop("crowd")


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, capacity: int, break_even: int
) -> list[dict]:
    doc_ids = pool["doc_id"].to_pylist()
    encoded = [encoder.encode(text.as_buffer().to_pybytes()) for text in pool["text"]]
    lengths = [len(ids) // ID_BYTES for ids in encoded]
    first_id = pool["pool"][0].as_py() << 32

    sequences = []
    for sequence_id, pieces in enumerate(
        pack_balanced_sequences(lengths, capacity, break_even), first_id
    ):
        ids, piece_rows = bytearray(), []
        for doc_idx, start, length in pieces:
            piece_rows.append(
                (
                    doc_ids[doc_idx],
                    start,
                    length,
                    lengths[doc_idx],
                    len(ids) // ID_BYTES,
                )
            )
            ids += encoded[doc_idx][start * ID_BYTES : (start + length) * ID_BYTES]
        sequences.append(
            {
                "sequence_id": sequence_id,
                "n_tokens": len(ids) // ID_BYTES,
                "cost": sum(
                    attention_cost(piece.length, break_even) for piece in pieces
                ),
                "ids": bytes(ids),
                "pieces": piece_rows,
            }
        )
    return sequences
