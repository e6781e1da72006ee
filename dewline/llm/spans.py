"""Column expressions that find and replace text spans within a row, without Python UDFs.

Offsets are zero-based code point positions, and span ends are exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dewline.functions.json_values import bind_once


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan, doubling the stride each pass. ``combine`` must have identity 0."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        strides = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, array, scan_step)

    return bind_once(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    ``pattern`` must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(end_deltas, lambda x, acc: x + acc),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace ``spans`` in ``text`` with ``replacement``, merging overlapping or adjacent spans.

    Spans must be sorted by start offset. Text with no spans is returned unchanged, even if null.
    """

    def extract_gaps(characters: Column, span_array: Column) -> Column:
        def substring(start: Column, stop: Column) -> Column:
            gap_chars = transform(sequence(start, stop - 1), lambda i: characters[i])
            return when(start < stop, array_join(gap_chars, "")).otherwise("")

        gap_starts = array_prepend(prefix_scan(span_array["end"], greatest), 0)
        gaps = zip_with(
            gap_starts, array_append(span_array["start"], size(characters)), substring
        )
        return F.filter(
            gaps, lambda gap, i: (gap != "") | (i == 0) | (i == size(span_array))
        )

    def apply_replacement(span_array: Column) -> Column:
        gaps = bind_once(
            split(text, ""), lambda characters: extract_gaps(characters, span_array)
        )
        return when(size(span_array) > 0, array_join(gaps, replacement)).otherwise(text)

    return bind_once(spans, apply_replacement)
