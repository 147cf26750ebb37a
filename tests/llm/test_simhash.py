import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from playledger.llm.popcount_grid import embed, build_grid_masks, find_spanning_edges
from playledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from playledger.sources.readers import inline_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    majority_bits = (
        b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_reference_components(fingerprints, max_distance=4):
    return find_connected_components(
        fingerprints,
        (
            p
            for p in combinations(fingerprints, 2)
            if hamming_distance(*p) <= max_distance
        ),
    )


def make_near_duplicates():
    return [
        (base_id + n, f"{generate_text(base_id, 500)} {n} {n}")
        for base_id in (120, 140)
        for n in range(15)
    ]


def test_groups_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(),
        (9, "Two  WORDS"),
        (10, "two\nwords"),
        (11, generate_text(7)),
    ]
    doc_fingerprints = [(row[0], compute_reference_simhash(row[1])) for row in rows]
    components = find_reference_components({bits for _, bits in doc_fingerprints})
    expected = [
        (
            doc_id,
            bits,
            min(
                (i for i, b in doc_fingerprints if b in components[bits] and i),
                default=None,
            ),
        )
        for doc_id, bits in doc_fingerprints
    ]
    assert any(len(component) > 2 for component in components.values())
    groups_df = near_duplicate_groups(add_conflicting_columns(documents(spark, rows)))
    assert Counter(to_sorted_tuples(groups_df)) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *make_near_duplicates()])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        4,
        5,
        5,
        8,
        120,
        140,
    ]


@pytest.mark.parametrize(("limit", "block_rows"), [(4, 16), (4, 1024), (2, 16)])
def test_preserves_connectivity_across_tiles_and_batches(
    spark, settings, limit, block_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(limit)

    def flip_random_bits(centre, num_flips):
        return to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        flip_random_bits(c, num_flips)
        for c in centres
        for num_flips in (0, limit, limit + 1)
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 6)) for _ in range(400)
    }
    fingerprints_df = inline_table(
        spark, ([bits] for bits in fingerprints), "bits long"
    )
    edges = to_sorted_tuples(
        find_spanning_edges(fingerprints_df, "bits", limit, block_rows)
    )
    assert find_connected_components(fingerprints, edges) == find_reference_components(
        fingerprints, limit
    )


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    rng = random.Random(0)
    pairs = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(rng.getrandbits(64)))
        for _ in range(100)
    ]
    pairs_df = inline_table(spark, pairs, "a long, b long")
    for a, b, embedded_a, embedded_b in to_sorted_tuples(
        pairs_df.select("*", *(embed(col(c)).alias(c * 2) for c in "ab"))
    ):
        popcount_diffs = (
            (a >> s & 3).bit_count() - (b >> s & 3).bit_count() for s in range(0, 64, 2)
        )
        assert (
            hamming_distance(embedded_a, embedded_b)
            == sum(map(abs, popcount_diffs))
            <= hamming_distance(a, b)
        )


@pytest.mark.parametrize("points", [10, 10**8, 10**11])
def test_any_four_segments_are_excluded_by_some_grid_mask(points):
    masks = build_grid_masks(4, points)
    rng = random.Random(points)
    for _ in range(2_000):
        changed_bits = sum(3 << 2 * segment for segment in rng.sample(range(32), 4))
        assert any(mask & changed_bits == 0 for mask in masks)
