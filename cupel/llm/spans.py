"""Find, format and replace text spans using only built-in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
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

_FIXED_WIDTH, _BYTES_PER_CHARACTER = "UTF-32", 4
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is used."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def run_scan(bound_values: Column) -> Column:
        last_step = log2(size(bound_values) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), bound_values, scan_step)

    return bind(values, run_scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as (``start``, ``end``, ``value``) structs.

    ``pattern`` must not match the empty string.
    """

    def add_offsets(parts: Column) -> Column:
        matched = parts["found"]
        unmatched = parts["skipped"]

        def to_span(value: Column, i: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        offset_deltas = transform(
            matched, lambda value, i: length(unmatched[i]) + length(value)
        )
        return bind(
            prefix_scan(offset_deltas, lambda current, previous: current + previous),
            lambda ends: transform(
                matched, lambda value, i: to_span(value, i, ends[i])
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return bind(
        struct(values.alias("found"), split(text, pattern).alias("skipped")),
        add_offsets,
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, then longest first, and add ``reach``: the maximum preceding end."""

    def compare(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    def with_reach(ordered: Column) -> Column:
        max_ends = concat(array(lit(0)), prefix_scan(ordered["end"], greatest))
        return bind(
            max_ends,
            lambda bound_ends: transform(
                ordered, lambda span, i: span.withField("reach", bound_ends[i])
            ),
        )

    return bind(array_sort(spans, compare), with_reach)


def gaps(text: Column, ordered: Column) -> Column:
    """Return the text before each span and after the last. A nested span has an empty gap.

    Spark resolves UTF-8 offsets by scanning from the start, so this slices a fixed-width copy. The
    decoder strips one leading byte order mark, so one is prepended to preserve any in the text.
    """

    def extract_gaps(encoded: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            num_bytes = _BYTES_PER_CHARACTER * greatest(end - start, lit(0))
            segment = encoded.substr(_BYTES_PER_CHARACTER * start + 1, num_bytes)
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH)

        last_end = coalesce(array_max(ordered["end"]), lit(0))
        trailing_gap = substring(
            last_end, (length(encoded) / _BYTES_PER_CHARACTER).cast("int")
        )
        leading_gaps = transform(
            ordered, lambda span: substring(span["reach"], span["start"])
        )
        return concat(leading_gaps, array(trailing_gap))

    return bind(encode(text, _FIXED_WIDTH), extract_gaps)


def replace(text: Column, ordered: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans are replaced as one."""

    def render_segment(gap: Column, span: Column) -> Column:
        return concat_ws(
            "", gap, when(span["start"] >= span["reach"], span["replacement"])
        )

    replaced = array_join(zip_with(gaps(text, ordered), ordered, render_segment), "")
    return when(size(ordered) > 0, replaced).otherwise(text)


def listing(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
