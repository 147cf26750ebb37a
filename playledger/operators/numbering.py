"""Assign gap-free sequential ids in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from playledger.operators.ordered import group_and_sort, total


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    start: int = 1,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, numbering each `within` group's rows from `start`, sorted by `order`.

    Equivalent to `row_number`, but never sends a large table or group through a single task. See
    `group_and_sort` for `like`.
    """
    counted = (
        group_and_sort(df, within, order, like).earlier(_before=total(lit(1))).rows
    )
    return counted.withColumn(output_col, coalesce("_before", lit(0)) + start).drop(
        "_before"
    )


def high_water_mark(df: DataFrame, id_col: str) -> int:
    """Return the largest id in use, or 0 for an empty table."""
    return df.agg(coalesce(F.max(id_col), lit(0))).first()[0]


def assign_next_ids(
    new_rows: DataFrame, existing: DataFrame, id_col: str, order: Sequence[str]
) -> DataFrame:
    """Assign sequential ids to `new_rows`, starting after the largest id in `existing`."""
    return add_row_numbers(
        new_rows, id_col, order, start=high_water_mark(existing, id_col) + 1
    )
