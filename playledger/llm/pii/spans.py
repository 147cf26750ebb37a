"""Text spans: arrays of structs with `start` and `end` offsets in code points, end exclusive.

All operations are row-local and run in near-linear time in the text length and span count.
"""

import codecs
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from playledger.llm.columns import sanitize_utf8, let, prefix_scan

CONTEXT_CHARS = 48

_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with `start`, `end`, `value` and the context
    `before` and `after`. Context stops at the adjacent match and is capped at `CONTEXT_CHARS`.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            return struct(
                (end - length(values[idx])).alias("start"),
                end.alias("end"),
                values[idx].alias("value"),
                right(gaps[idx], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[idx + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = transform(
            values, lambda value, idx: length(gaps[idx]) + length(value)
        )
        return transform(prefix_scan(end_deltas, add), build_span)

    def locate_matches(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split(text, pattern))
        return let(gaps_expr, lambda gaps: build_spans(values, gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    items = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(items, ",")


def mask(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[KIND]`. Spans must be sorted by `start`; overlapping
    spans are merged and use the first span's placeholder."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing is linear in the slice length, not the text length.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substr(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, idx: Column) -> Column:
            prev_end = coalesce(get(max_ends, idx - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(array_max(max_ends), shiftright(length(utf32), 2))
        return concat_ws("", transform(spans, build_segment), suffix)

    masked = let(
        encode(sanitize_utf8(text), "UTF-32"),
        lambda utf32: let(
            prefix_scan(spans["end"], greatest), lambda ends: replace_spans(utf32, ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)
