import random
import re
from collections import Counter

import pytest

from playledger.llm import joins
from playledger.llm.host_rules import (
    BetaPrior,
    extract_domain,
    drop_rejected,
    evaluate_documents,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "b\n", "\n", " \r\n", "#\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "a a a a a", "a a a a a a", "a b " * 20_000], 100),
    ]
    evaluated = records(
        evaluate_documents(add_conflicting_columns(documents(spark, rows)))
    )
    actual = Counter(
        (row["doc_id"], *map(row.get, METRIC_COLUMNS)) for row in evaluated
    )
    assert actual == Counter(
        (row[0], *compute_reference_metrics(row[1])) for row in rows
    )


def test_blocks_failing_hosts_only_with_sufficient_evidence(spark):
    hosts = {"spam.example": (45, 5), "tiny.example": (2, 1), None: (30, 1)}
    hosts |= {f"good{n}.example": (n % 3, 20) for n in range(8)}
    rows = [
        (text, host and f"https://WWW.{host}:8080/page?{i}")
        for host, (num_failing, num_passing) in hosts.items()
        for i, text in enumerate(
            ["too short"] * num_failing + [generate_text(n) for n in range(num_passing)]
        )
    ]
    evaluated = records(
        evaluate_documents(documents(spark, [(n, *row) for n, row in enumerate(rows)]))
    )

    accepted_counts = Counter(row["host"] for row in evaluated if row["kept"])
    assert accepted_counts == {
        host: num_passing
        for host, (_, num_passing) in hosts.items()
        if host != "spam.example"
    }
    failure_rates = {row["host"]: row["host_failure_rate"] for row in evaluated}
    assert (
        0.8 < failure_rates["spam.example"] < 45 / 50
        and failure_rates["tiny.example"] < 0.5
    )
    assert 0 < failure_rates["good0.example"] < 0.05 and failure_rates[None] is None


def test_quality_rules_and_thresholds(spark):
    repeat_template = "v w x y z {} v w x y z"
    fillers = [" ".join(f"w{n}" for n in range(size)) for size in (9, 10, 39, 40)]
    cases = {
        fillers[0]: ["too_short"],
        fillers[1]: [],
        repeat_template.format(fillers[2]): ["repetitive"],
        repeat_template.format(fillers[3]): [],
        fillers[3].replace(" ", " | "): ["symbols"],
        fillers[3].replace(" ", "!! "): ["shouting"],
        fillers[3] + "\nhome" * 5: ["repeated_lines"],
    }
    evaluated_df = evaluate_documents(documents(spark, enumerate(cases)))
    assert to_sorted_tuples(evaluated_df, "doc_id", "failed_rules") == list(
        enumerate(cases.values())
    )


def test_prior_recovers_known_beta_distribution():
    rng, num_trials = random.Random(1), 40
    rates = [
        rng.binomialvariate(num_trials, rng.betavariate(4, 16)) / num_trials
        for _ in range(20_000)
    ]
    mean = sum(rates) / len(rates)
    prior = BetaPrior.from_moments(
        mean, sum((r - mean) ** 2 for r in rates) / len(rates), 1 / num_trials
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.05)


def test_drop_rejected_handles_duplicate_ids_without_full_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_HOT_KEYS", 1)
    rows = [*make_edge_case_rows(), (5, "short", "b")]
    docs_df = add_conflicting_columns(documents(spark, rows))
    accepted_df = drop_rejected(docs_df)
    assert accepted_df.columns == docs_df.columns
    expected = [row for row in rows if compute_reference_metrics(row[1])[0] >= 10]
    assert Counter(
        to_sorted_tuples(accepted_df, "doc_id", "text", "source")
    ) == Counter(expected)


def test_extract_domain_maps_subdomains_to_registered_domain(spark):
    cases = {
        "https://a.b.Example.com:8080/x.y": "example.com",
        "shop.example.co.uk.": "example.co.uk",
        "http://www.ann.blogs.example/post": "ann.blogs.example",
        "http://192.0.2.1/": "192.0.2.1",
        "news": "news",
        "": None,
        None: None,
    }
    docs_df = documents(spark, enumerate(cases))
    domains_df = docs_df.select(
        "doc_id", extract_domain("text", shared=["blogs.example"])
    )
    assert to_sorted_tuples(domains_df) == list(enumerate(cases.values()))


def test_blocks_spam_domain_with_one_page_per_subdomain(spark):
    spam_rows = [
        (n, "buy now" if n else generate_text(n), f"p{n}.farm.example")
        for n in range(40)
    ]
    valid_rows = [
        (n, generate_text(n), f"p{n}.site{n % 4}.example") for n in range(40, 80)
    ]
    evaluated_df = evaluate_documents(
        documents(spark, spam_rows + valid_rows), host=extract_domain("source")
    )
    assert to_sorted_tuples(evaluated_df.where("kept"), "doc_id") == [
        (n,) for n in range(40, 80)
    ]
