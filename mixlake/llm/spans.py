"""Row-level column expressions for finding, formatting and redacting spans of text.

A span has a ``kind``, a ``start`` and an exclusive ``end``, given as zero-based code point offsets. The cost is
roughly linear in the text length, regardless of the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    concat,
    concat_ws,
    element_at,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40

_BLOCK_SIZE = 256
_PAGE_CHARS = 2048


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an integer array under ``combine``, with an initial value of 0.

    Values are processed in blocks because each append copies the array.
    """

    def append_block(scanned: Column, block: Column) -> Column:
        seed = F.slice(scanned, -1, 1)
        block_scan = aggregate(
            block,
            seed,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return concat(scanned, F.slice(block_scan, 2, _BLOCK_SIZE))

    def scan(numbers: Column) -> Column:
        block_starts = sequence(lit(1), size(numbers) + 1, lit(_BLOCK_SIZE))
        blocks = transform(
            block_starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE)
        )
        return F.slice(aggregate(blocks, array(lit(0)), append_block), 2, size(numbers))

    return let(values, scan)


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has a ``start``, ``end`` and ``value``, plus ``before`` and ``after`` context that stops at adjacent
    matches. ``prefilter`` is a cheap predicate that must hold for every text with a match. Null texts have no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(strides, lambda total, stride: total + stride),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(
        regexp_extract_all(
            text if prefilter is None else when(prefilter, text), lit(pattern), 0
        ),
        build_if_nonempty,
    )


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by start and then by position in ``kinds``."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            span["start"], array_position(lit(list(kinds)), span["kind"]), text
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``.

    ``spans`` must be sorted by start. Overlapping spans are merged and use the first span's placeholder.
    """

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        page_range = F.slice(
            pages,
            (start / _PAGE_CHARS).cast("int") + 1,
            (length / _PAGE_CHARS).cast("int") + 2,
        )
        return substring(array_join(page_range, ""), start % _PAGE_CHARS + 1, length)

    def rebuild_text(sorted_spans: Column, pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            marker = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_pages(pages, max_ends[i], span["start"]), marker),
            )

        tail = slice_pages(pages, element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def redact_if_nonempty(sorted_spans: Column) -> Column:
        # The cost of substring grows with its offset, so slice fixed-size pages instead of the whole text.
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        max_ends = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        redacted = let(
            pages,
            lambda paged: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, paged, ends)
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_nonempty)
