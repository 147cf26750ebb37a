"""CASE WHEN helpers for labeling rows by condition and bucketing numeric values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from playledger.functions.columns import ColumnOrName, as_column


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching `(condition, value)` rule, or `default`."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def bucket_label(
    value: ColumnOrName, bounds: Iterable[tuple[object, object]], default: object = None
) -> Column:
    """Return the label of the first `(upper bound, label)` whose bound is at least `value`."""
    value = as_column(value)
    return first_match(((value <= bound, label) for bound, label in bounds), default)
