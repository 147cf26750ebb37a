"""Union, deduplicate, rank and update rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, min_by, row_number, struct, when

from playledger.functions.columns import ColumnOrName


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first by `order`.

    Uses an aggregate rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order`."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def top_n(
    rows: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1 in `rank_col`."""
    top_rows = rows.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, object],
) -> DataFrame:
    """Set `values` on the `target` rows whose keys appear in `source`, without duplicating rows."""
    source_keys = source.select(*keys, lit(True).alias("_matched")).distinct()
    updates = {
        name: when(col("_matched"), value).otherwise(col(name))
        for name, value in values.items()
    }
    return (
        target.join(source_keys, list(keys), "left")
        .withColumns(updates)
        .select(*target.columns)
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
