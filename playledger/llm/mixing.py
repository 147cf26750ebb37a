"""Mix overlapping sources to target sizes, repeating documents as little as possible.

A document may belong to several sources, such as "news" and "English". Documents with the same
membership pattern are interchangeable, so the plan is computed per pattern: a min-cost flow
allocates their tokens to the sources' quotas, with each epoch over a pattern costing more than the
previous one. Each connected component of overlapping sources is solved independently, in parallel.

The documents of a pattern are then ordered by a seeded hash (`draw`), repeated for each epoch, and
each source is assigned one contiguous range. Only the range boundaries are stored, so applying the
plan is a lookup by pattern. Only the hash buckets (`slice`) that contain a boundary are sorted.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playledger.functions.columns import ColumnOrName, as_column
from playledger.llm.columns import unique_column_name
from playledger.llm.joins import lookup_join
from playledger.operators.components import connected_components
from playledger.operators.numbering import add_row_numbers
from playledger.operators.ordered import group_and_sort, total
from playledger.operators.summaries import running_total
from playledger.sources.scratch import stage

MAX_EPOCHS = 3

# Sampling hashes have 62 bits, of which the top eight identify the bucket (`slice`).
_DRAW_BITS, _BITS_WITHIN_SLICE = 62, 54

Pattern = tuple[Hashable, ...]

# Sentinel key for tokens not yet allocated to any source.
_UNALLOCATED = object()

_ALLOCATION_SCHEMA = pa.schema(
    {"pattern": pa.list_(pa.string()), "source": pa.string(), "end": pa.int64()}
)


@dataclass(frozen=True)
class MixPlan:
    """Sampling ranges per pattern (`stretches`), with the expressions for a document's membership
    pattern and sampling hash (`draw`)."""

    stretches: DataFrame
    pattern: Column
    draw: Column
    max_epochs: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add `serves`, an array with the assigned source for each time a document is sampled.

        Sizes are not needed, so a plan built from a narrow table applies to the full documents.
        """
        plan_col = unique_column_name(docs, "plan")

        def find_range(epoch: Column) -> Column:
            position = struct(
                epoch.cast("long").alias("epoch"), self.draw.alias("draw")
            )
            return get(
                F.filter(col(plan_col)["stretches"], lambda r: position < r["until"]), 0
            )

        epochs = sequence(lit(0), lit(self.max_epochs - 1))
        assigned_sources = array_compact(transform(epochs, find_range))["source"]
        joined_df = lookup_join(docs, self.pattern, self.stretches, plan_col)
        return joined_df.withColumn("serves", assigned_sources).drop(plan_col)


def plan_mix(
    docs: DataFrame,
    targets_df: DataFrame,
    sources: ColumnOrName,
    size: ColumnOrName,
    id_cols: Sequence[ColumnOrName] = ("doc_id",),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents are sampled, how often and for which of their sources.

    `sources` is an array of names and `targets_df` has the columns `source` and `target`, in the
    unit of `size`. Documents are sampled whole and at most `max_epochs` times, so a source that
    overlaps no other misses its target by at most half a document. A target that cannot be met
    gets whatever is available.

    A null name is treated as a regular source. A document is not sampled if none of its sources
    has a target, and a null size counts as zero. Rows with equal `id_cols` are sampled together.
    The result is deterministic for the given rows and seed, regardless of order or partitioning.
    """
    source_names = coalesce(
        as_column(sources).cast("array<string>"), array().cast("array<string>")
    )
    pattern = sort_array(array_distinct(source_names))
    sampling_hash = shiftrightunsigned(xxhash64(lit(seed), *id_cols), 64 - _DRAW_BITS)
    doc_groups_df = stage(
        docs.groupBy(pattern.alias("pattern"), sampling_hash.alias("draw")).agg(
            count("*").alias("n_rows"), coalesce(F.sum(size), lit(0)).alias("size")
        )
    )
    patterns_df = stage(
        doc_groups_df.groupBy("pattern").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("size").alias("supply")
        )
    )
    ranges_df = _build_sampling_ranges(
        doc_groups_df,
        patterns_df,
        _compute_allocations(patterns_df, targets_df, max_epochs),
    )
    return MixPlan(ranges_df, pattern, sampling_hash, max_epochs)


def assign_round_robin_weights(
    docs: DataFrame,
    source: ColumnOrName,
    size: ColumnOrName,
    weights: Sequence[float] = (1, 2, 3),
) -> DataFrame:
    """Return each `source` with its `n_rows`, `source_size` and `weight`.

    Weights are assigned round-robin to the sources in code point order, with nulls last.
    """
    sizes_df = docs.groupBy(as_column(source).cast("string").alias("source")).agg(
        count("*").alias("n_rows"), coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    sizes_df = stage(sizes_df.withColumn("unnamed", isnull("source")))
    ranked_df = add_row_numbers(sizes_df, "rank", ["unnamed", "source"], start=0)
    weight = get(lit(list(weights)), (col("rank") % len(weights)).cast("int"))
    return ranked_df.select("source", "n_rows", "source_size", weight.alias("weight"))


def compute_capped_targets(
    sources_df: DataFrame, budget: float | None = None, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add `target`, a weighted share of the budget, to rows with `source_size` and `weight`.

    Each target is capped at `max_epochs` times its source size. The excess is redistributed by
    weight until no target exceeds its cap. The budget defaults to the sum of the sizes.
    """
    sources_df = stage(sources_df)
    cap = max_epochs * col("source_size")
    per_weight = 0.0
    while True:
        is_capped = col("weight") * per_weight > cap
        total_size, capped_total, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            break
        next_per_weight = (
            (total_size if budget is None else budget) - capped_total
        ) / uncapped_weight
        if next_per_weight <= per_weight:
            break
        per_weight = next_per_weight
    return sources_df.withColumn("target", least(col("weight") * per_weight, cap))


def allocate_tokens(
    supply: Mapping[Pattern, int], quotas: Mapping[Hashable, int], max_epochs: int
) -> dict[tuple[Pattern, Hashable], int]:
    """Compute the min-cost max flow from patterns to their sources, keyed by (pattern, source).

    A token from a pattern's k-th epoch costs k. There are no other costs, so the successive
    shortest paths are all augmenting paths of the first epoch, then those of the second, and so on.
    A path runs from source to source, and each edge moves tokens of all the patterns that the two
    share. More patterns therefore make each search longer, but do not require more searches.
    """
    allocations = {pattern: Counter() for pattern in supply}
    allocations_by_source = defaultdict(list)
    for pattern, allocation in allocations.items():
        for source in pattern:
            allocations_by_source[source].append(allocation)

    unmet_demand = dict(quotas)
    for _ in range(max_epochs):
        for pattern, tokens in supply.items():
            allocations[pattern][_UNALLOCATED] += tokens
        exhausted = set()
        for source in quotas:
            while unmet_demand[source] > 0 and source not in exhausted:
                unmet_demand[source] -= _augment_flow(
                    allocations_by_source, source, unmet_demand[source], exhausted
                )
    return {
        (pattern, source): tokens
        for pattern, allocation in allocations.items()
        for source, tokens in allocation.items()
        if tokens and source is not _UNALLOCATED
    }


def _augment_flow(
    allocations_by_source: Mapping[Hashable, list[Counter]],
    source: Hashable,
    demand: int,
    exhausted: set,
) -> int:
    """Push unallocated tokens to `source` along one augmenting path and return the amount moved.

    The path may reassign tokens held by other sources. `allocations_by_source` lists, for each
    pattern of a source, the token count per owner. If no unallocated tokens are reachable, the
    visited sources are added to `exhausted`.
    """
    parents = {}
    path_capacity = {source: demand}
    queue = deque([source])
    while queue and _UNALLOCATED not in path_capacity:
        recipient, available = queue.popleft(), Counter()
        for allocation in allocations_by_source[recipient]:
            available.update(allocation)
        for donor, tokens in available.items():
            if tokens and donor not in path_capacity and donor not in exhausted:
                parents[donor], path_capacity[donor] = recipient, min(
                    tokens, path_capacity[recipient]
                )
                queue.append(donor)
    if _UNALLOCATED not in path_capacity:
        exhausted.update(path_capacity)
        return 0

    donor = _UNALLOCATED
    while donor in parents:
        recipient = parents[donor]
        remaining = path_capacity[_UNALLOCATED]
        for allocation in allocations_by_source[recipient]:
            if moved := min(remaining, allocation[donor]):
                allocation[donor] -= moved
                allocation[recipient] += moved
                remaining -= moved
        donor = recipient
    return path_capacity[_UNALLOCATED]


def _compute_allocations(
    patterns_df: DataFrame, targets_df: DataFrame, max_epochs: int
) -> DataFrame:
    """Return the `end` token offset of the range allocated to each (`pattern`, `source`) pair."""
    quotas_df = targets_df.groupBy(col("source").cast("string").alias("named")).agg(
        F.round(F.sum("target")).cast("long").alias("quota")
    )
    edges_df = patterns_df.select(
        "pattern", "supply", explode("pattern").alias("source")
    ).withColumns({"node": xxhash64("source"), "anchor": xxhash64(get("pattern", 0))})
    networks_df = (
        edges_df.join(connected_components(edges_df, "node", "anchor"), "node", "left")
        .join(quotas_df, col("source").eqNullSafe(col("named")))
        .select(
            coalesce("component", "node").alias("id"),
            "pattern",
            "supply",
            "source",
            "quota",
        )
    )

    def solve(network: pa.Table) -> pa.Table:
        rows = sorted(network.to_pylist(), key=repr)
        supply = {tuple(row["pattern"]): row["supply"] for row in rows}
        flow = allocate_tokens(
            supply, {row["source"]: row["quota"] for row in rows}, max_epochs
        )
        offsets, allocations = defaultdict(int), []
        for (pattern, source), tokens in flow.items():
            offsets[pattern] += tokens
            allocations.append(
                {"pattern": pattern, "source": source, "end": offsets[pattern]}
            )
        return pa.Table.from_pylist(allocations, _ALLOCATION_SCHEMA)

    schema = "pattern array<string>, source string, end long"
    return networks_df.groupBy("id").applyInArrow(solve, schema)


def _build_sampling_ranges(
    doc_groups_df: DataFrame, patterns_df: DataFrame, allocations_df: DataFrame
) -> DataFrame:
    """Return each pattern's sorted ranges, with `until` as the exclusive (epoch, draw) bound."""
    doc_groups_df = doc_groups_df.withColumn(
        "slice", shiftright("draw", _BITS_WITHIN_SLICE)
    )
    buckets_df = (
        doc_groups_df.groupBy("pattern", "slice")
        .agg(count("*").alias("lots"), F.sum("size").alias("tokens"))
        .withColumn(
            "start", running_total("tokens", "slice", "pattern") - col("tokens")
        )
    )

    bucket_key = struct("pattern", "slice")
    offset = col("end") % col("supply") - col("start")
    epoch = expr("`end` div supply").alias("epoch")
    boundary = struct("n_rows", "source", "end", epoch, offset.alias("depth"))
    boundaries_df = stage(
        allocations_df.join(patterns_df, "pattern")
        .join(buckets_df, "pattern")
        .where((offset >= 0) & (offset < col("tokens")))
        .groupBy(bucket_key.alias("key"))
        .agg(F.max("lots").alias("n_rows"), collect_list(boundary).alias("each"))
    )
    boundary_groups_df = stage(
        lookup_join(doc_groups_df, bucket_key, boundaries_df, "endings").where(
            isnotnull("endings")
        )
    )

    # Assign each document to the range that contains its midpoint.
    in_range = coalesce("before", lit(0)) + col("size") / 2 < col("depth")
    bucket_start = shiftleft("slice", _BITS_WITHIN_SLICE)
    upper_bound = when(in_range, col("draw") + 1).otherwise(bucket_start)
    sampling_range = struct("end", struct("epoch", "draw").alias("until"), "source")
    return stage(
        group_and_sort(boundary_groups_df, ["pattern", "slice"], ["draw"])
        .earlier(before=total("size"))
        .rows.select(
            "pattern", "slice", "draw", "before", "size", inline("endings.each")
        )
        .groupBy("pattern", "n_rows", "source", "end", "epoch")
        .agg(F.max(upper_bound).alias("draw"))
        .groupBy(col("pattern").alias("key"), "n_rows")
        .agg(sort_array(collect_list(sampling_range)).alias("stretches"))
    )
