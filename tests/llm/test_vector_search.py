import numpy as np
import pytest

from playledger.llm.pruned_graph import NO_NODE, PrunedGraph
from playledger.llm.vector_search import build_index, nearest_neighbours
from playledger.sources.readers import inline_table
from tests.llm.support import add_conflicting_columns
from tests.support import to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_pruning_prefers_diverse_neighbours_over_closer_ones():
    angles = np.radians([0, 10, 12, 14, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = PrunedGraph(points, None, None).prune(
        np.array([0]), np.array([[3, 2, 1, 4]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 4, NO_NODE]]


def test_recall_against_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(20, 32))[rng.integers(20, size=1_000)]
    clustered += rng.normal(size=(1_000, 32)) / 20
    points = (
        np.vstack([rng.normal(size=(2_000, 32)), clustered])
        .astype(np.float32)
        .astype(float)
    )
    vectors = inline_table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=1_200)
    assert index.nodes.count() == len(points)
    actual = to_sorted_tuples(
        nearest_neighbours(index, vectors.where("vec_id % 20 = 0"), block_rows=100)
    )

    cosines = unit(points) @ unit(points).T - 3 * np.eye(len(points))
    expected = {
        (q, int(v))
        for q in range(0, len(points), 20)
        for v in np.argsort(-cosines[q])[:5]
    }
    assert len(actual) == len(expected)
    assert len(
        expected & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual}
    ) >= 0.97 * len(expected)
    assert all(
        score == pytest.approx(cosines[q, v], abs=1e-12) for q, _, v, score in actual
    )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (7, [0.0, 1.0]),
        (7, [0.0, 1.0]),
    ]
    rows += [(8, [1.0, 0.0, 0.0]), (9, [-2.0, 0.0, 0.0]), (10, [5.0])]
    rows += [(vec_id, [float(vec_id), 0.0]) for vec_id in range(100, 2_100)]
    rows += enumerate(np.eye(30).tolist(), 3_000)
    vectors = add_conflicting_columns(inline_table(spark, rows, VECTORS_SCHEMA))
    queries = vectors.where("vec_id <= 101 OR vec_id = 3000")
    result_df = nearest_neighbours(build_index(vectors), queries, k=2)
    assert to_sorted_tuples(result_df) == [
        (7, 1, 100, 0.0),
        (7, 2, 101, 0.0),
        (8, 1, 9, -1.0),
        (9, 1, 8, -1.0),
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
        (3_000, 1, 3_001, 0.0),
        (3_000, 2, 3_002, 0.0),
    ]
