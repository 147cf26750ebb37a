"""Test that running aggregates and row numbers match an unsplit window for any split points."""

import json
from bisect import bisect_right
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playledger.operators.numbering import (
    assign_next_ids,
    high_water_mark,
    add_row_numbers,
)
from playledger.operators.ordered import (
    running_max,
    nearest,
    group_and_sort,
    running_min,
    total,
)
from playledger.operators.skew import SPLIT_COLUMN, SplitPoints, find_split_points
from playledger.sources.readers import inline_table
from tests.support import get_physical_plan, to_sorted_tuples

SCHEMA = "key string, time long, id long, value long"


def generate_skewed_rows(seed, null_fraction):
    rng = Random(seed)
    return [
        (
            rng.choice(
                ["busy", "busy", "busy", 'also "busy"', f"quiet {rng.randrange(60)}"]
            ),
            rng.choice([None, 5, 5, 5, rng.randrange(20)]),
            row_id,
            rng.randrange(-9, 9) if rng.random() > null_fraction else None,
        )
        for row_id in rng.sample(range(2_000), 600)
    ]


def compute_expected_rows(rows, backward):
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, row[1], row[2]), reverse=backward
    )
    values_by_key, expected = {}, []
    for key, _, row_id, value in sorted_rows:
        seen = values_by_key.setdefault(key, [])
        aggregates = (max(seen), min(seen), sum(seen), seen[-1]) if seen else [None] * 4
        expected.append((row_id, *aggregates))
        if value is not None:
            seen.append(value)
    return sorted(expected)


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("sparseness", [0.1, 0.98])
@pytest.mark.parametrize("cut", [False, True])
def test_running_aggregates(spark, request, backward, sparseness, cut):
    if cut:
        request.getfixturevalue("tiny_pieces")
    rows = generate_skewed_rows(3, sparseness)
    df = inline_table(spark, rows, SCHEMA)
    assert (find_split_points(df, ["key"], ["time", "id"]) is not None) == cut

    groups = group_and_sort(df, ["key"], ["time", "id"])
    add_aggregates = groups.later if backward else groups.earlier
    result = add_aggregates(
        a=running_max("value"),
        b=running_min("value"),
        c=total("value"),
        d=nearest("value"),
    ).rows
    assert result.columns == [*df.columns, "a", "b", "c", "d"]
    assert to_sorted_tuples(result, "id", "a", "b", "c", "d") == compute_expected_rows(
        rows, backward
    )


@pytest.mark.parametrize("count", [1, 2, 5, 8, 11])
def test_split_index_counts_split_points_at_or_before_row(spark, count):
    sort_keys = list(product([None, -1, 0, 7], [None, 1, 2, 3]))
    df = inline_table(spark, sort_keys, "time long, id long")
    boundary_indices = sorted(Random(count).sample(range(len(sort_keys)), count))
    boundaries = [
        json.dumps(dict(zip(df.columns, sort_keys[i]))) for i in boundary_indices
    ]
    split_points = SplitPoints([], df.schema, boundaries, frozenset([0]))
    split_indices = [
        split_index for _, _, split_index in to_sorted_tuples(split_points.assign(df))
    ]
    assert split_indices == [
        bisect_right(boundary_indices, i) for i in range(len(sort_keys))
    ]


def test_split_points_from_unrelated_data_do_not_affect_results(spark, tiny_pieces):
    rows = generate_skewed_rows(4, 0.5)
    unrelated_df = inline_table(spark, generate_skewed_rows(5, 0.5), SCHEMA).withColumn(
        "time", col("id") % 7
    )
    groups = group_and_sort(
        inline_table(spark, rows, SCHEMA), ["key"], ["time", "id"], like=unrelated_df
    )
    result = to_sorted_tuples(groups.earlier(sum=total("value")).rows, "id", "sum")
    assert result == [
        (row[0], row[3]) for row in compute_expected_rows(rows, backward=False)
    ]


def test_null_key_forms_its_own_group(spark, tiny_pieces):
    rows = [
        (None if key == "busy" else key, *rest)
        for key, *rest in generate_skewed_rows(6, 0.2)
    ]
    groups = group_and_sort(inline_table(spark, rows, SCHEMA), ["key"], ["time", "id"])
    result = to_sorted_tuples(groups.earlier(sum=total("value")).rows, "id", "sum")
    assert result == [
        (row[0], row[3]) for row in compute_expected_rows(rows, backward=False)
    ]


def test_skewed_key_with_identical_timestamps_is_split(spark, tiny_pieces):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000).select(key.alias("key"), lit(0).alias("time"), "id")
    split_points = find_split_points(df, ["key"], ["time", "id"])
    max_split_size = (
        split_points.assign(df)
        .groupBy("key", SPLIT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_split_size < 90_000 / 12


def test_chained_aggregates_share_one_shuffle(spark, tiny_pieces):
    groups = group_and_sort(
        inline_table(spark, generate_skewed_rows(7, 0.2), SCHEMA),
        ["key"],
        ["time", "id"],
    )
    chained_df = (
        groups.earlier(a=total("value"))
        .earlier(b=running_max("a"))
        .later(c=nearest("b"))
        .rows
    )
    assert get_physical_plan(chained_df).count("Exchange hashpartitioning") == 1


def test_row_numbers_are_consecutive_without_single_partition_shuffle(spark):
    df = spark.range(300_000).select((-col("id")).alias("place"))
    result = add_row_numbers(df, "number", ["place"], start=11)
    assert "SinglePartition" not in get_physical_plan(result)
    assert result.where(col("number") == col("place") + 300_010).count() == 300_000


@pytest.mark.parametrize(("used", "mark"), [([], 0), ([1, 9], 9), ([-4], -4)])
def test_new_ids_start_after_high_water_mark(spark, used, mark):
    existing_df = inline_table(spark, [(row_id,) for row_id in used], "id long")
    new_df = inline_table(spark, [("b",), ("a",)], "name string")
    assert high_water_mark(existing_df, "id") == mark
    assert to_sorted_tuples(assign_next_ids(new_df, existing_df, "id", ["name"])) == [
        ("a", mark + 1),
        ("b", mark + 2),
    ]
