"""String expressions for formatting labels and normalizing search terms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    right,
    trim,
)

from playledger.functions.columns import ColumnOrName, as_column


def concat_label(*parts: ColumnOrName) -> Column:
    """Concatenate values as strings, treating nulls as empty where `concat` would return null."""
    return concat_ws("", *(as_column(part).cast("string") for part in parts))


def zero_pad(number: ColumnOrName, width: int = 3) -> Column:
    """Zero-pad a number and keep the last `width` characters: 7 gives 007, and 1234 gives 234."""
    return right(concat_label(lit("0" * width), number), lit(width))


def normalize_search_term(query: ColumnOrName) -> Column:
    """Lowercase a query, then collapse and trim whitespace. Null becomes an empty string."""
    collapsed = regexp_replace(lower(query), "[ \t\r\n]+", " ")
    return coalesce(trim(collapsed), lit(""))
