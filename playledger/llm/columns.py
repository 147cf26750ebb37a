"""Column expressions for per-row string and array operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from playledger.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast `text` to a string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8 bytes with U+FFFD.

    Spark accepts invalid UTF-8, but Python fails to decode it.
    """
    return make_valid_utf8(null_to_empty(text))


def words(text: ColumnOrName) -> Column:
    """Split `text` into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`, as tokenized by `words`."""
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark may inline a column expression into a higher-order function and re-evaluate it for every
    array element. A lambda variable is never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each pass doubles the offset (a Hillis-Steele scan), so n elements take O(n log n) operations.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(items: Column) -> Column:
        last_level = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), items, scan_step)

    return let(values, scan)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
