"""Finding and combining spans of text with built-in expressions, within each row.

A span is struct(start, end, kind) in code points from 0, with the end excluded. Nothing here is
quadratic in the length of a text or in its number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cauris.llm.arrays import let, prefix_scan

_CONTEXT_CHARS = 48


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, each as struct(start, end, value, before).

    `before` is the end of the text between the previous match and this one. The pattern must not
    match the empty text.
    """

    def located(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, operator.add),
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(_CONTEXT_CHARS)).alias("before"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: located(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def span(match: Column, kind: Column | str) -> Column:
    """The span of anything that has a start and an end."""
    start = match["start"].alias("start")
    end = match["end"].alias("end")
    return F.struct(start, end, F.lit(kind).alias("kind"))


def exclude_overlapping(candidates: Column, taken: Column) -> Column:
    """The candidates that overlap nothing in `taken`, in order of their start, by one sweep."""

    def mark(match: Column, at: Column) -> Column:
        return F.struct(
            match["start"].alias("start"), at.alias("at"), match["end"].alias("end")
        )

    def free(marks: Column) -> Column:
        def of_taken(field: str) -> Column:
            return F.transform(marks, lambda one: F.when(one["at"] < 0, one[field]))

        neighbours = F.arrays_zip(
            marks.alias("own"),
            prefix_scan(of_taken("end"), F.greatest).alias("behind"),
            F.reverse(prefix_scan(F.reverse(of_taken("start")), F.least)).alias(
                "ahead"
            ),
        ).cast(
            "array<struct<own: struct<start: int, at: int, end: int>, behind: int, ahead: int>>"
        )
        return F.filter(
            neighbours,
            lambda one: F.coalesce(one["behind"] <= one["own"]["start"], F.lit(True))
            & F.coalesce(one["ahead"] >= one["own"]["end"], F.lit(True)),
        )

    def swept(own: Column) -> Column:
        obstacles = F.transform(taken, lambda one: mark(one, F.lit(-1)))
        marks = F.concat(obstacles, F.transform(own, mark))
        return F.transform(
            let(F.sort_array(marks), free), lambda one: own[one["own"]["at"]]
        )

    return let(candidates, swept)


def merge_non_overlapping(found: Column, more: Column) -> Column:
    """The spans `found`, followed by those of `more` that overlap none of them."""
    return let(found, lambda taken: F.concat(taken, exclude_overlapping(more, taken)))


def sort_spans(spans: Column, order: Callable[[Column], list[Column]]) -> Column:
    """The spans in ascending order of the given expressions."""
    keyed = F.transform(spans, lambda one: F.struct(*order(one), one.alias("span")))
    return F.transform(F.sort_array(keyed), lambda one: one["span"])


def format_spans(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    each = F.transform(
        spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])
    )
    return F.array_join(each, ",")
