"""Finding and replacing spans of a text with built-in functions only, without leaving its row."""

import json
import operator
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from wardline.functions.columns import let

CONTEXT_CHARACTERS = 40


def sanitized_text() -> Column:
    """The ``text`` column, with null read as empty and broken UTF-8 repaired."""
    return make_valid_utf8(coalesce("text", lit("")))


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost, non-overlapping matches of a pattern that can't match the empty text.

    Each is a struct of ``start`` and ``end`` in code points from 0, its ``value``, and the text
    ``before`` and ``after`` it, up to the neighbouring match. Positions are summed from the lengths of
    the matches and of the gaps between them, so a text with very many matches is still read only twice.
    """

    def locate(values: Column, gaps: Column) -> Column:
        ends = running(
            transform(values, lambda value, at: length(gaps[at]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, at: struct(
                (end - length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                substring(gaps[at], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                substring(gaps[at + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate(values, gaps),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """``text`` with ``replacement(span)`` for each span. Of overlapping spans, the first stands for all."""

    def splice(ordered: Column, covered: Column, wide: Column) -> Column:
        def kept(at: Column, stop: Column) -> Column:
            # In UTF-32 a position is an offset, while a string would be walked from its start for each span.
            start = coalesce(get(covered, at - 1), lit(0))
            marked = concat(
                lit("\ufeff".encode("utf-32-be")),
                substr(wide, 4 * start + 1, 4 * (stop - start)),
            )
            return when(start <= stop, decode(marked, "UTF-32"))

        pieces = transform(
            ordered,
            lambda span, at: concat(kept(at, span["start"]), span["replacement"]),
        )
        return concat_ws("", pieces, kept(size(ordered), length(text)))

    def by_position(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            replacement(span).alias("replacement"),
        )

    replaced = let(
        sort_array(transform(spans, by_position)),
        lambda ordered: let(
            running(transform(ordered, lambda span: -span["minus_end"]), greatest),
            lambda covered: let(
                encode(text, "UTF-32"), lambda wide: splice(ordered, covered, wide)
            ),
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum or maximum of an array of non-negative integers, in a logarithmic number of passes."""

    def reach_further(totals: Column, step: Column) -> Column:
        earlier = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, at: combine(
                total, coalesce(get(totals, at - earlier), lit(0))
            ),
        )

    def scan(bound: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound) + 1).cast("int")), bound, reach_further
        )

    return let(values, scan)


def keyword_pattern(words: str | Iterable[str]) -> str:
    """A pattern for any of these words or phrases, in any case, with no letter on either side."""
    listed = words.split() if isinstance(words, str) else words
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, listed))})(?!\p{{L}})"


def nested_literal(value: list | dict, kind: str) -> Column:
    """A nested value as one literal, where ``lit`` would make an expression of each element."""
    return from_json(lit(json.dumps(value)), kind)
