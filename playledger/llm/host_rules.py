"""Document-level and host-level quality filtering rules.

Each text is checked against a few rules. Failures are counted per host, and a host's failure rates
are shrunk towards a beta prior fitted to all hosts, so that three bad pages do not get a small
site blocked. If a host is clearly low quality, its remaining documents are rejected too. Only
Spark SQL functions run on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_pop,
    when,
    xxhash64,
)

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    unique_column_name,
    words,
)
from playledger.llm.joins import lookup_join
from playledger.sources.scratch import stage

REPEAT_WINDOW = 5
RULE_NAMES = ("too_short", "repetitive", "symbols", "repeated_lines", "shouting")

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0

# Second-level labels used by country-code registries, as in `co.uk` and `com.au`.
_REGISTRY_LABELS = "ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts.

    A host is blocked if its smoothed failure rate exceeds both `max_host_failure_rate` and the
    mean rate across hosts by `host_deviations` posterior standard deviations.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.25
    max_repeated_line_share: float = 0.6
    max_exclamations_per_word: float = 0.5
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0

    def failed(self) -> Column:
        """Return the names of the rules violated by a row of `compute_text_metrics` fields."""
        n_words = col("n_words")
        failure_conditions = (
            n_words < self.min_words,
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words,
            col("n_symbols") > self.max_symbols_per_word * n_words,
            col("n_dup_lines") > self.max_repeated_line_share * col("n_lines"),
            col("n_exclamations") > self.max_exclamations_per_word * n_words,
        )
        return array_compact(array(*map(when, failure_conditions, RULE_NAMES)))


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, given by its mean and its strength in documents."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> BetaPrior:
        """Fit the prior from beta-binomial overdispersion using the method of moments."""
        if not 0 < mean < 1 or mean_inverse_size >= 1:
            return cls(mean, _WEAKEST_PRIOR)
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_documents(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: ColumnOrName = "source",
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return one row per input row with `doc_id`, `host`, the `compute_text_metrics` fields,
    `failed_rules`, `host_failure_rate`, `host_blocked` and `kept`.

    `host` holds URLs or site names. Documents with a null or blank host get only document-level
    checks and a null rate. A null or empty text fails `too_short`. Duplicate rows are each counted
    and get the same result, null ids are preserved, and a value exactly at a threshold passes.
    """
    metrics_df = stage(
        docs.select(
            as_column(doc_id).alias("doc_id"),
            extract_host(host).alias("host"),
            inline(array(compute_text_metrics(text))),
        ).withColumn("failed_rules", thresholds.failed())
    )
    hosts_df = stage(
        evaluate_hosts(metrics_df, thresholds).select(
            col("host").alias("key"),
            col("documents").alias("n_rows"),
            "any_rate",
            "blocked",
        )
    )
    is_blocked = coalesce(col("verdict.blocked"), lit(False))
    return lookup_join(metrics_df, col("host"), hosts_df, "verdict").select(
        *metrics_df.columns,
        col("verdict.any_rate").alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
        (~is_blocked & (size("failed_rules") == 0)).alias("kept"),
    )


def drop_rejected(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: ColumnOrName = "source",
    text: ColumnOrName = "text",
    doc_id: ColumnOrName = "doc_id",
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, unchanged.

    Rows that share an id are evaluated separately.
    """
    join_key = struct(
        as_column(doc_id).alias("id"), xxhash64(null_to_empty(text), host).alias("of")
    )
    rejected_df = evaluate_documents(docs, thresholds, host, text, join_key).where(
        ~col("kept")
    )
    rejected_keys_df = stage(
        rejected_df.groupBy(col("doc_id").alias("key")).agg(
            F.count("*").alias("n_rows")
        )
    )
    match_col = unique_column_name(docs, "rejection")
    return (
        lookup_join(docs, join_key, rejected_keys_df, match_col)
        .where(isnull(match_col))
        .drop(match_col)
    )


def evaluate_hosts(
    evaluated_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate `failed_rules` by `host`, returning `documents`, `blocked`, and the failure count
    and smoothed `<rule>_rate` for each rule and for "any"."""
    failure_conditions = {
        name: array_contains("failed_rules", name) for name in RULE_NAMES
    }
    failure_conditions["any"] = size("failed_rules") > 0
    counts = (
        count_if(failed).alias(name) for name, failed in failure_conditions.items()
    )
    with_host_df = evaluated_df.where(isnotnull("host"))
    hosts_df = stage(
        with_host_df.groupBy("host").agg(F.count("*").alias("documents"), *counts)
    )

    n_documents = col("documents")
    raw_rates = (col(name) / n_documents for name in failure_conditions)
    moments_df = hosts_df.agg(
        *(array(avg(r), var_pop(r), avg(1 / n_documents)) for r in raw_rates)
    )
    priors = {
        name: BetaPrior.from_moments(*(value or 0.0 for value in values))
        for name, values in zip(failure_conditions, moments_df.first())
    }
    rates = {
        f"{name}_rate": prior.shrink(col(name), n_documents)
        for name, prior in priors.items()
    }

    rate, prior = col("any_rate"), priors["any"]
    posterior_stddev = sqrt(rate * (1 - rate) / (n_documents + prior.strength + 1))
    max_rate = max(thresholds.max_host_failure_rate, prior.mean)
    is_blocked = rate - thresholds.host_deviations * posterior_stddev > max_rate
    return hosts_df.withColumns(rates).withColumn("blocked", is_blocked)


def extract_host(address: ColumnOrName) -> Column:
    """Extract the lowercase host of a URL or site name, without `www.` or `m.`; null if absent."""
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(
        regexp_extract(lower(trim(null_to_empty(address))), pattern, 1), lit("")
    )


def extract_domain(address: ColumnOrName, shared: Sequence[str] = ()) -> Column:
    """Extract the registered domain: the result of `extract_host` without subdomains.

    Pass it as `host` so that a site's failures are not split across its subdomains. Subdomains of
    a `shared` domain, such as a blog service, are treated as separate sites. IP addresses and
    names without a dot are returned unchanged.
    """
    suffixes = [re.escape(domain.lower()) for domain in shared]
    suffixes += [rf"(?:{_REGISTRY_LABELS})\.[a-z]{{2}}", r"[^.0-9][^.]*"]
    domain_pattern = rf"(?:^|\.)([^.]+\.(?:{'|'.join(suffixes)}))\.?$"
    return let(
        extract_host(address),
        lambda host: when(
            host.rlike(domain_pattern), regexp_extract(host, domain_pattern, 1)
        ).otherwise(host),
    )


def compute_text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the whole text, all zero if the text is null.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_exclamations`,
    `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words covered by a 5-gram that occurs more than once).
    """
    text = null_to_empty(text)

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(
            lines_with_words, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting numeric hashes narrows the n-grams down to candidates, which are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32) + start

    def get_text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    hashed = transform(
        sequence(lit(0), size(tokens) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _find_duplicates_by_key(hashed, lambda packed: shiftright(packed, 32))
    duplicates = _find_duplicates_by_key(
        transform(candidates, get_text_and_start), lambda item: item["text"]
    )
    count = let(sort_array(duplicates["start"]), count_covered_words)
    return when(size(tokens) > REPEAT_WINDOW, count).otherwise(0)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_duplicates)
