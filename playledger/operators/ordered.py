"""Running aggregates within ordered groups of any size.

These work like window functions, but stay parallel when a key is skewed::

    group_and_sort(sessions, ["user_id"], ["session_start", "session_id"]).earlier(
        previous_device=nearest("device_type"),
        latest_end=running_max("session_end"),
    ).rows

Normal-sized groups use a plain window. An oversized group is divided into splits (see `skew`).
Each split gets its own window, and a carry table with one row per split supplies the partial
aggregates of the other splits. Keyed rows are shuffled once, however many steps are chained.

Each step rescans the oversized groups to build its carry table. Start a multi-step chain with
`staged()` to read them from a materialized copy instead of filtering the full input each time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from playledger.functions.columns import ColumnOrName, as_column
from playledger.operators.skew import SPLIT_COLUMN, SplitPoints, find_split_points
from playledger.sources.scratch import stage


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate with mergeable partial results. Ignores nulls and is null on empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum of `value`."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum of `value`."""
    return RunningAggregate(as_column(value), F.min, least)


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum of `value`."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
    )


def nearest(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value, like `lag` or `lead` ignoring nulls."""
    return RunningAggregate(
        as_column(value), lambda v: last(v, ignorenulls=True), coalesce, True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted within each group. Created by `group_and_sort`."""

    _frame: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: SplitPoints | None
    _oversized: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including the aggregate columns added so far."""
        return self._frame.drop(SPLIT_COLUMN) if self._cuts else self._frame

    def staged(self) -> OrderedGroups:
        """Materialize any oversized groups, with all their columns, for reuse by later steps."""
        return replace(self, _oversized=stage(self._oversized)) if self._cuts else self

    def earlier(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the rows that come strictly before each row in its group."""
        return self._add(aggregates, backward=False)

    def later(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over the rows that come strictly after each row in its group."""
        return self._add(aggregates, backward=True)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Subsequent aggregates see only the remaining rows."""
        return self._apply(lambda df: df.where(condition))

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        oversized = transform(self._oversized) if self._cuts else None
        return replace(self, _frame=transform(self._frame), _oversized=oversized)

    def _add(
        self, aggregates: Mapping[str, RunningAggregate], backward: bool
    ) -> OrderedGroups:
        partition_cols = [*self._keys, SPLIT_COLUMN] if self._cuts else self._keys
        window = _preceding_rows_window(partition_cols, self._order, backward)
        local_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        if not self._cuts:
            return self._apply(lambda df: df.withColumns(local_aggs))

        merged_aggs = {
            name: agg.merge(col(name), col("_carry")[name])
            for name, agg in aggregates.items()
        }
        carry = broadcast(self._carry(aggregates, backward))
        join_condition = [
            col(name).eqNullSafe(col("_into")[name]) for name in partition_cols
        ]

        def aggregate_splits(df: DataFrame) -> DataFrame:
            df = self._spread(df).withColumns(local_aggs)
            return (
                df.join(carry, join_condition, "left")
                .withColumns(merged_aggs)
                .select(*df.columns)
            )

        return self._apply(aggregate_splits)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by split, since Spark would otherwise reuse a partitioning by key alone.

        Without keys, splits are assigned round-robin, as hashing would put several on one task.
        """
        if self._keys:
            return df.repartition(*self._keys, SPLIT_COLUMN)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionById(
            min(num_partitions, len(self._cuts.points) + 1), SPLIT_COLUMN
        )

    def _carry(
        self, aggregates: Mapping[str, RunningAggregate], backward: bool
    ) -> DataFrame:
        """For each split, aggregate its group's preceding splits (following ones if `backward`).

        `SplitPoints` bounds the row count.
        """
        values = (
            self._oversized.where(
                reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
            )
            .select(
                *self._keys,
                SPLIT_COLUMN,
                struct(*self._order).alias("_position"),
                *(agg.value.alias(name) for name, agg in aggregates.items()),
            )
            .unionByName(
                self._cuts.pieces(self._frame.sparkSession), allowMissingColumns=True
            )
        )

        def build_partial_aggregate(name: str, agg: RunningAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.aggregate(col(name))
            position = when(col(name).isNotNull(), col("_position"))
            return min_by(name, position) if backward else max_by(name, position)

        partials = values.groupBy(*self._keys, SPLIT_COLUMN).agg(
            *(
                build_partial_aggregate(name, agg).alias(name)
                for name, agg in aggregates.items()
            )
        )
        window = _preceding_rows_window(self._keys, [SPLIT_COLUMN], backward)
        carry_aggs = (
            agg.aggregate(col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        join_key = struct(*self._keys, SPLIT_COLUMN).alias("_into")
        return stage(partials.select(join_key, struct(*carry_aggs).alias("_carry")))


def group_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> OrderedGroups:
    """Group rows by `keys` and sort each group by `order`, ascending with nulls first.

    `order` should be unique within each group. Detecting oversized groups scans the input, so if
    `df` is expensive to compute, pass as `like` a plain scan with the same key and order columns
    and a similar distribution of values.
    """
    split_points = find_split_points(df if like is None else like, keys, order)
    if not split_points:
        return OrderedGroups(df, keys, order, None, None)
    split_df = split_points.assign(df)
    return OrderedGroups(
        split_df, keys, order, split_points, split_df.where(split_points.covers())
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str], backward: bool
) -> WindowSpec:
    direction = desc if backward else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
