"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def is_event(*event_types: str) -> Column:
    """Check whether `event_type` is one of the given types."""
    return col("event_type").isin(*event_types)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
