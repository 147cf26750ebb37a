"""Detect near-duplicate documents by the Hamming distance between 64-bit SimHash fingerprints.

Fingerprints are deduplicated before the search (see `popcount_grid`), so exact duplicates add no
search cost. Texts are read to compute fingerprints and are not shuffled for the search.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import null_to_empty, unique_column_name
from playledger.llm.joins import lookup_join
from playledger.llm.popcount_grid import find_spanning_edges
from playledger.operators.components import connected_components
from playledger.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long: the bits set in more than half of the word shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than
    `shingle_words` is a single shingle. Null and blank texts hash to zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(item.as_buffer().to_pybytes(), shingle_words) for item in texts
        )
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(null_to_empty(text))


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Fingerprints that differ in at most `max_distance` bits share an edge, and `component_id` is
    the smallest id in the connected component. Null and empty texts are grouped like any others.
    Duplicate rows get the same result. `component_id` is null only if all ids in the group are.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, text, doc_id)
    grouped = lookup_join(
        fingerprints,
        col("fingerprint"),
        _find_group_representatives(fingerprints, max_distance),
        "group",
    )
    return grouped.select(
        col("identity.id").alias("doc_id"),
        "fingerprint",
        coalesce("group.leader.id", "identity.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Ties on id are broken by text hash. If both match, one of the tied rows is kept arbitrarily.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, text, doc_id)
    grouped = lookup_join(
        fingerprints,
        col("fingerprint"),
        _find_group_representatives(fingerprints, max_distance),
        "group",
    )
    is_representative = col("identity") == col("group.leader")
    duplicate_keys = stage(
        grouped.where(isnotnull("group"))
        .groupBy(col("identity").alias("key"), is_representative.alias("leads"))
        .agg(count("*").alias("n_rows"))
        .where(~col("leads") | (col("n_rows") > 1))
    )
    match_col = unique_column_name(docs, "surplus")
    flagged = lookup_join(docs, _build_row_key(text, doc_id), duplicate_keys, match_col)
    deduped = flagged.where(isnull(match_col))
    if not duplicate_keys.where("leads").isEmpty():
        deduped = deduped.union(
            flagged.where(col(match_col)["leads"]).dropDuplicates([match_col])
        )
    return deduped.drop(match_col)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _build_row_key(text: ColumnOrName, doc_id: ColumnOrName) -> Column:
    """Build a row key that disambiguates null or duplicate ids by text hash. Null ids sort last."""
    return struct(
        isnull(doc_id).alias("unnamed"),
        as_column(doc_id).alias("id"),
        xxhash64(null_to_empty(text)).alias("digest"),
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, text: ColumnOrName, doc_id: ColumnOrName
) -> DataFrame:
    row_key = _build_row_key(text, doc_id).alias("identity")
    return stage(
        docs.select(row_key, fingerprint(text, shingle_words).alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the smallest row key in that group."""
    nodes = stage(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            count("*").alias("n_rows"), F.min("identity").alias("first")
        )
    )
    edges = find_spanning_edges(nodes, "node", max_distance)
    members = stage(
        nodes.join(connected_components(edges, "left", "right"), "node", "left").where(
            isnotnull("component") | (col("n_rows") > 1)
        )
    )
    components = stage(
        members.where(isnotnull("component"))
        .groupBy(col("component").alias("key"))
        .agg(count("*").alias("n_rows"), F.min("first").alias("first"))
    )
    representative = coalesce("whole.first", "first").alias("leader")
    joined = lookup_join(members, col("component"), components, "whole")
    return stage(joined.select(col("node").alias("key"), "n_rows", representative))
