"""Validate rows against a table's key, not-null, length and range constraints.

Each check returns its violations as a DataFrame and never raises on malformed values.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from playledger.functions.bands import first_match
from playledger.functions.columns import sum_or_zero
from playledger.operators.rows import union_by_name
from playledger.sources.schemas import TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate the target table's constraints."""


class ColumnLimit(NamedTuple):
    """A length or range check, with its violation label, failure condition and value to report."""

    column: str
    problem: str
    broken: Column
    measured: Column


def required_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the columns of `df` that are non-nullable in the table spec."""
    df_columns = set(df.columns)
    return [
        column.name
        for column in spec.columns
        if column.required and column.name in df_columns
    ]


def applicable_limits(df: DataFrame, spec: TableSpec) -> list[ColumnLimit]:
    """Build string length checks, plus overflow checks for numeric columns that need a cast."""
    source_types = {field.name: field.dataType for field in df.schema}
    limits = []
    for column in (column for column in spec.columns if column.name in source_types):
        value = col(column.name)
        if column.max_length is not None:
            length = F.length(value)
            limits.append(
                ColumnLimit(column.name, "too_long", length > column.max_length, length)
            )
        elif (
            isinstance(column.type, NumericType)
            and source_types[column.name] != column.type
        ):
            overflows = value.isNotNull() & value.try_cast(column.type).isNull()
            limits.append(ColumnLimit(column.name, "out_of_range", overflows, value))
    return limits


def key_violations(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Find null or repeated primary keys in a feed, distinguishing replays from true duplicates."""
    key_counts = feed.groupBy(col(spec.key).alias("key_value")).agg(
        F.min("feed_id").alias("first_feed_id"),
        count("*").alias("row_count"),
        count_distinct("feed_id").alias("deliveries"),
    )
    is_null = col("key_value").isNull()
    violation_type = first_match(
        [(is_null, "null_key"), (col("deliveries") == 1, "replayed")], "duplicate_key"
    )
    return key_counts.where(is_null | (col("row_count") > 1)).select(
        "first_feed_id",
        "key_value",
        violation_type.alias("problem"),
        "row_count",
        "deliveries",
    )


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count `child` rows per foreign key missing from `parent`. Null keys are ignored."""
    key_counts = (
        child.where(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent, key, "left_anti").withColumnRenamed(
        key, "missing_id"
    )


def null_counts(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the null count, null rate and first affected `feed_id` for each required column."""

    def summarize_nulls(name: str) -> Column:
        is_null = col(name).isNull()
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_null).alias("null_count"),
            try_divide(count_if(is_null), count("*")).alias("null_rate"),
            F.min(when(is_null, col("feed_id"))).alias("first_feed_id"),
        )

    summaries = array(*map(summarize_nulls, required_columns(feed, spec)))
    return feed.agg(summaries.alias("columns")).select(inline("columns"))


def limit_violations(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Find feed values that exceed the target column's length or numeric range."""
    limits = applicable_limits(feed, spec)
    results = (
        struct(
            lit(limit.column).alias("column_name"),
            when(limit.broken, limit.problem).alias("problem"),
            limit.measured.cast("decimal(22,3)").alias("measured"),
        )
        for limit in limits
    )
    return (
        feed.where(first_match((limit.broken, True) for limit in limits))
        .select("feed_id", inline(array(*results)))
        .where(col("problem").isNotNull())
        .distinct()
    )


def constraint_report(
    df: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Count violations of each table constraint in `df`, by constraint type and column."""

    def build_result(constraint: str, column: str, violations: Column) -> list[Column]:
        return [
            lit(constraint).alias("constraint_name"),
            lit(column).alias("column_name"),
            violations.alias("violations"),
        ]

    row_checks = [
        *(
            build_result("not_null", c, count_if(isnull(c)))
            for c in required_columns(df, spec)
        ),
        *(
            build_result("limit", limit.column, count_if(limit.broken))
            for limit in applicable_limits(df, spec)
        ),
    ]
    duplicate_count = count(spec.key) - count_distinct(spec.key)
    return union_by_name(
        [
            df.agg(array(*map(struct, row_checks)).alias("found")).select(
                inline("found")
            ),
            df.agg(*build_result("primary_key", spec.key, duplicate_count)),
            *(
                orphans(df, parents[parent], parent.key).agg(
                    *build_result("foreign_key", parent.key, sum_or_zero("row_count"))
                )
                for parent in spec.parents
            ),
        ]
    ).select(lit(spec.name).alias("table_name"), "*")


def integrity_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the constraint reports for `tables`, which must include every referenced parent."""
    return union_by_name(
        constraint_report(df, spec, tables) for spec, df in tables.items()
    )


def raise_on_violations(report: DataFrame) -> None:
    """Raise `ConstraintViolation` if the report (one row per constraint) has any violations."""
    failed_constraints = report.where(col("violations") > 0).collect()
    if failed_constraints:
        raise ConstraintViolation(
            "; ".join(
                f"{row.violations} rows break {row.constraint_name} on "
                f"{row.table_name}.{row.column_name}"
                for row in failed_constraints
            )
        )
