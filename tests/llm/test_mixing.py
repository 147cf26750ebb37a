import random
from collections import Counter
from itertools import product

import pytest

from playledger.llm.mixing import (
    compute_capped_targets,
    plan_mix,
    assign_round_robin_weights,
    allocate_tokens,
)
from playledger.sources.readers import inline_table
from tests.llm.support import records, add_conflicting_columns
from tests.support import to_sorted_tuples

DOCS_SCHEMA = "doc_id long, tags array<string>, words long"


def mix_sources(docs_df, *args, **kwargs):
    return plan_mix(docs_df, *args, **kwargs).apply(docs_df)


def make_targets_df(spark, targets):
    return inline_table(spark, targets.items(), "source string, target double")


@pytest.mark.parametrize("seed", range(30))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    supply = {
        tuple(p): rng.randint(0, 2) for p in rng.sample(["a", "b", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}

    def score_flow(flow):
        used = {p: sum(flow.get((p, s), 0) for s in p) for p in supply}
        allocated = {s: sum(flow.get((p, s), 0) for p in supply) for s in quotas}
        if any(used[p] > 3 * supply[p] for p in used) or any(
            allocated[s] > quotas[s] for s in allocated
        ):
            return -1, 0
        return sum(used.values()), -sum(
            t // supply[p] + 1 for p in used for t in range(used[p])
        )

    edges = [(pattern, source) for pattern in supply for source in pattern]
    candidate_flows = product(*(range(quotas[source] + 1) for _, source in edges))
    best_score = max(
        score_flow(dict(zip(edges, amounts))) for amounts in candidate_flows
    )
    assert score_flow(allocate_tokens(supply, quotas, 3)) == best_score


def test_allocation_fills_tight_quotas_at_scale_without_oversampling():
    rng = random.Random(0)
    patterns = (
        tuple(sorted(rng.sample(range(30), rng.randint(1, 6)))) for _ in range(50_000)
    )
    supply = {pattern: rng.randint(1, 1_000) for pattern in patterns}
    quotas = Counter()
    for pattern, tokens in supply.items():
        quotas[rng.choice(pattern)] += tokens

    used, allocated = Counter(), Counter()
    for (pattern, source), tokens in allocate_tokens(supply, quotas, 3).items():
        assert source in pattern and tokens > 0
        used[pattern] += tokens
        allocated[source] += tokens
    assert (used, allocated) == (supply, quotas)


def test_assigns_multi_source_documents_to_minimize_oversampling(spark, tiny_pieces):
    tags = (
        [["news"]] * 100
        + [["news", "english", "news"]] * 100
        + [["rare"]] * 10
        + [[None]] * 20
    )
    docs_df = inline_table(
        spark, ((n, doc_tags, 10) for n, doc_tags in enumerate(tags)), DOCS_SCHEMA
    )
    targets_df = make_targets_df(
        spark, {"news": 1200.0, "english": 800.0, "rare": 5000.0, None: 304.0}
    )
    mixed = records(mix_sources(docs_df, targets_df, "tags", "words"))

    source_counts = Counter(source for row in mixed for source in row["serves"])
    assert source_counts == {"news": 120, "english": 80, "rare": 30, None: 30}
    assert all(set(row["serves"]) <= set(row["tags"]) for row in mixed)
    copy_counts = {(row["tags"][0], len(row["serves"])) for row in mixed}
    assert copy_counts == {("news", 1), ("rare", 3), (None, 1), (None, 2)}


def test_sampling_depends_on_seed_not_partitioning(spark):
    rng = random.Random(0)
    docs_df = inline_table(
        spark, ((n, ["a"], rng.randint(1, 100)) for n in range(200)), DOCS_SCHEMA
    )

    def sample_docs(df, seed):
        mixed_df = mix_sources(
            df, make_targets_df(spark, {"a": 4000.0}), "tags", "words", seed=seed
        )
        return to_sorted_tuples(mixed_df.where("size(serves) = 1"), "doc_id", "words")

    baseline = sample_docs(docs_df, 0)
    assert abs(sum(words for _, words in baseline) - 4000) <= 50
    assert baseline == sample_docs(docs_df.repartition(3), 0) != sample_docs(docs_df, 1)


def test_mixing_handles_edge_case_rows(spark):
    rows = [(1, None, 5), (2, [], 5), (3, ["other"], 5), (4, ["empty"], None)]
    rows += [(None, ["a"], 5)] * 2
    docs_df = add_conflicting_columns(inline_table(spark, rows, DOCS_SCHEMA))
    mixed_df = mix_sources(
        docs_df, make_targets_df(spark, {"a": 20.0, "empty": 9.0}), "tags", "words"
    )
    assert mixed_df.columns == docs_df.columns
    expected = [(None, ["a", "a"])] * 2 + [(1, []), (2, []), (3, []), (4, [])]
    assert to_sorted_tuples(mixed_df, "doc_id", "serves") == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("B", 600), ("a", 10), ("é", 170), (None, 220)]
    docs_df = inline_table(spark, sizes, "source string, words long")
    targets_df = compute_capped_targets(
        assign_round_robin_weights(docs_df, "source", "words")
    )
    expected = [(None, 1, 230.0), ("B", 1, 230.0), ("a", 2, 30.0), ("é", 3, 510.0)]
    assert to_sorted_tuples(targets_df, "source", "weight", "target") == expected
