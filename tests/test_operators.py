from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from playledger.operators import as_of, lookup
from playledger.operators.components import connected_components
from playledger.operators.overlap import set_overlaps
from playledger.operators.rows import (
    first_per_key,
    last_per_key,
    union_by_name,
    top_n,
    update_from,
)
from playledger.operators.sampling import (
    assign_from_table,
    band_lookup,
    bernoulli_sample,
    stratified_sample,
    weighted_assign,
)
from playledger.operators.summaries import fill_calendar, value_distribution
from playledger.sources.readers import inline_table
from tests.support import get_physical_plan, to_sorted_tuples


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    left = inline_table(spark, [(1, "a"), (1, "a")], "id long, name string")
    right = inline_table(spark, [(2,)], "id long")
    assert to_sorted_tuples(union_by_name([left, right])) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]


def test_first_last_and_top_n_select_whole_rows(spark):
    values = [("x", 1, 2), (None, 1, 3), ("z", 2, 1)]
    df = inline_table(spark, values, "name string, key int, at int")
    assert to_sorted_tuples(first_per_key(df, ["key"], ["at"])) == [
        ("x", 1, 2),
        ("z", 2, 1),
    ]
    assert to_sorted_tuples(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, 3),
        ("z", 2, 1),
    ]
    assert to_sorted_tuples(top_n(df, [desc("at")], 2, "place"), "place", "at") == [
        (1, 3),
        (2, 2),
    ]


def test_update_from_updates_row_once_with_multiple_matches(spark):
    target = inline_table(spark, [(1, "old"), (2, "old")], "id long, state string")
    source = inline_table(spark, [(1,), (1,), (3,)], "id long")
    assert to_sorted_tuples(update_from(target, source, ["id"], {"state": "new"})) == [
        (1, "new"),
        (2, "old"),
    ]


@pytest.mark.parametrize(("most_keys", "is_broadcast"), [(3, False), (4, True)])
def test_lookup_broadcasts_only_small_batches(
    spark, settings, monkeypatch, most_keys, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", most_keys)
    existing_df = spark.range(0, 100, 2)
    batch_df = spark.range(95, 105, 3)
    matched_df = lookup.matching_rows(existing_df, batch_df, ["id"])
    assert (
        to_sorted_tuples(matched_df)
        == to_sorted_tuples(lookup.find_existing_ids(existing_df, batch_df, "id"))
        == [(98,)]
    )
    assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast
    assert to_sorted_tuples(lookup.filter_new_rows(existing_df, batch_df, ["id"])) == [
        (95,),
        (101,),
        (104,),
    ]


@pytest.mark.parametrize("versions_to_try", [0, 1_000], ids=["sorted", "broadcast"])
def test_as_of_join_strategies_match_reference(
    spark, tiny_pieces, monkeypatch, versions_to_try
):
    monkeypatch.setattr(as_of, "MAX_VERSIONS_TO_TRY", versions_to_try)
    rng = Random(5)

    def generate_rows(count):
        keys = [0, 0, 0, *range(9)]
        return [
            (rng.choice(keys), rng.randrange(30), row_id) for row_id in range(count)
        ]

    rows = generate_rows(300)
    versions = [*generate_rows(25), (0, None, -1), (8, None, -2)]

    def get_effective_version(key, time):
        candidates = [
            (t or 0, n) for k, t, n in versions if k == key and (t is None or t <= time)
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of.as_of_join(
        inline_table(spark, rows, "key long, time long, id long"),
        as_of.TimeKey("time", "id"),
        inline_table(spark, versions, "key long, since long, version long"),
        as_of.TimeKey("since", "version"),
        "key",
    )
    assert to_sorted_tuples(joined_df) == sorted(
        (*row, get_effective_version(*row[:2])) for row in rows
    )


def test_fill_calendar_zero_fills_missing_periods(spark):
    counts = [(date(2025, 3, 3), 4), (date(2025, 3, 24), 1)]
    weeks = inline_table(spark, counts, "week date, n long")
    filled = to_sorted_tuples(fill_calendar(weeks, "week", grain="week"))
    assert [(week.day, n) for week, n in filled] == [(3, 4), (10, 0), (17, 0), (24, 1)]


def test_percentiles_are_observed_values(spark, tiny_pieces):
    df = spark.range(1, 1_001).select(
        lit("a").alias("key"), (col("id") * 2).alias("value")
    )
    distribution = value_distribution(
        df, ["key"], "value", {"p1": 1, "p50": 50, "p100": 100}
    )
    assert to_sorted_tuples(distribution) == [
        ("a", 1_000, 1_001.0, 20, 1_000, 2_000, 2_000)
    ]


def test_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(2_000)

    def collect_sample(source, percent):
        return set(to_sorted_tuples(bernoulli_sample(source, "id", percent, "test")))

    assert (len(collect_sample(df, 0)), len(collect_sample(df, 100))) == (0, 2_000)
    assert (
        collect_sample(df, 10)
        < collect_sample(df, 25)
        == collect_sample(df.repartition(13), 25)
    )


def test_sample_weights_estimate_stratum_sizes(spark):
    rates = [(col("id") < 10_000, 10), (col("id") < 20_000, 80)]
    sample = stratified_sample(spark.range(30_000), "id", rates, "test")
    totals = sample.groupBy("sample_percent").sum("sample_weight").collect()
    assert dict(totals) == pytest.approx({10: 10_000, 80: 10_000}, rel=0.1)


def test_weighted_assign_allocates_buckets_in_label_order(spark):
    assigned_df = weighted_assign(
        spark.range(500), "label", "id", {"c": 2, "b": 0, "a": 1}, "test"
    )
    assert set(to_sorted_tuples(assigned_df, "roll", "label")) == {
        (1, "a"),
        (2, "c"),
        (3, "c"),
    }
    with pytest.raises(ValueError):
        weighted_assign(spark.range(1), "label", "id", {"a": 2, "b": -1}, "test")


def test_table_weights_may_exceed_32_bits(spark):
    values = [("a", 2**40), ("b", 0), ("c", 3 * 2**40)]
    weights = inline_table(spark, values, "label string, weight long")
    assigned_df = assign_from_table(spark.range(8_000), "id", weights, "label", "test")
    counts = dict(assigned_df.groupBy("label").count().collect())
    assert counts == pytest.approx({"a": 2_000, "c": 6_000}, rel=0.1)


def test_band_lookup_is_an_equi_join_that_keeps_unmatched_rows(spark):
    bands = [("low", -900_000, -1), ("zero", 0, 0), ("high", 15, 10**9)]
    values = [(None,), (-900_001,), (-900_000,), (-1,), (0,), (14,), (15,), (10**9,)]
    result = band_lookup(
        inline_table(spark, values, "value long"),
        "value",
        inline_table(spark, bands, "band string, low long, high long"),
    )
    labels = [band for _, band in to_sorted_tuples(result)]
    assert labels == [None, None, "low", "low", "zero", None, "high", "high"]
    assert "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize("block_size", [4, 2_048])
def test_overlaps_equal_set_intersections(spark, block_size):
    rng = Random(8)
    memberships = [
        (rng.randrange(-10, 12) * 1000, rng.randrange(70)) for _ in range(400)
    ]
    memberships += [(set_id, -1) for set_id, _ in memberships] + [(5, 3)]
    sets = {}
    for set_id, member in memberships:
        sets.setdefault(set_id, set()).add(member)

    df = inline_table(spark, memberships, "set_id long, member long")
    sizes, overlaps = set_overlaps(
        df, "set_id", "member", min_shared=4, block_size=block_size
    )
    assert dict(to_sorted_tuples(sizes)) == {
        set_id: len(members) for set_id, members in sets.items()
    }
    assert to_sorted_tuples(overlaps) == [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 4
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = Random(9).sample(range(-500, 500), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
        (9_999, 9_999),
    ]
    result = connected_components(
        inline_table(spark, edges, "a long, b long"), "a", "b"
    )
    assert to_sorted_tuples(result) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
