"""Locate and redact text spans with built-in functions. Offsets are in code points, and ends are exclusive.

All functions operate within a single row and run in roughly linear time, regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.llm.columns import bind_once, make_struct

CONTEXT_CHARS = 32


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before, after)``.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` of the text between this match and the adjacent ones.
    The pattern must not produce empty matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda acc, x: acc + x),
            lambda end, i: make_struct(
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = bind_once(
            F.split(text, pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array.cast("array<int>"), scan_step)

    return bind_once(values, scan)


def drop_covered_spans(spans: Column, always: Callable[[Column], Column]) -> Column:
    """Drop spans contained in an earlier span, unless they satisfy ``always``. Spans must be sorted by start."""
    return with_running_max_end(
        spans,
        lambda max_ends: F.filter(
            spans, lambda span, i: always(span) | (span["end"] > max_ends[i])
        ),
    )


def with_running_max_end(spans: Column, body: Callable[[Column], Column]) -> Column:
    """Call ``body`` with an array of the maximum end before each span, followed by the overall maximum end."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["end"]))
    return bind_once(prefix_scan(ends, F.greatest), body)


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans, which must be sorted by start, with ``[KIND]``. Overlapping spans share the first one's mask."""

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_mask), ""), suffix
        )

    # UTF-32 has a fixed width of four bytes, so an offset can be accessed without scanning the preceding text.
    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = bind_once(
        encoded,
        lambda utf32: with_running_max_end(
            spans, lambda max_ends: apply_masks(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
