"""Column functions for searching, trimming and formatting text."""

import re
import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    nullif,
    regexp_extract,
    rlike,
    substring,
    translate,
)

from wardline.functions.columns import as_column, is_true

WHITE_SPACE = " \t\r\n"
PREVIEW_LENGTH = 150


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains ``keyword``, ignoring ASCII case. Returns false for null."""
    # `lower` is twice as fast as a regex, but it also maps the Kelvin sign to "k" and a dotted
    # capital I to "i" plus a combining dot, so keywords that could match those need the regex.
    if keyword.isascii() and not re.search("k|i$", keyword, re.IGNORECASE):
        return is_true(contains(lower(text), lit(keyword.lower())))
    return is_true(rlike(text, lit("(?i)" + re.escape(keyword))))


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords, ignoring ASCII case."""
    return reduce(
        or_, (contains_keyword(text, keyword) for keyword in keywords), lit(False)
    )


def trim_chars(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Strip ``characters`` from both ends of the text. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(characters))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return ~is_true(as_column(text).rlike(r"[^ \t\r\n]"))


def preview(text: Column | str, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate the text for logs and reports, always appending an ellipsis."""
    return concat(substring(text, 1, length), lit("..."))


def extract_labelled_value(text: Column | str, label: str) -> Column:
    """Extract the trimmed value of the first ``label: value`` line, or null if it is missing or empty.

    Only line feeds end a line. The label must match in full, ignoring ASCII case.
    """
    pattern = rf"(?dim)^[ \t\r]*+{re.escape(label)}[ \t\r]*+:([^\n]*+)"
    return empty_to_null(trim_chars(regexp_extract(text, pattern, 1), " \t\r"))


def render_template(template: str, **values: Column | str) -> Column:
    """Substitute columns for a template's ``{name}`` placeholders, rendering nulls as empty strings.

    Only the given names are treated as placeholders. Other braces, such as those in a JSON example,
    are preserved, and placeholders inside substituted values are never expanded.
    """
    name_pattern = "|".join(re.escape(name) for name in values)
    parts = re.split(rf"\{{({name_pattern})\}}", template) if values else [template]
    return concat_ws(
        "",
        *(
            as_column(values[part]).cast("string") if index % 2 else lit(part)
            for index, part in enumerate(parts)
        ),
    )


def build_stage_prompt(instruction: str, text: Column | str) -> Column:
    """Prefix the text with the instruction and a blank line, unless the instruction is empty."""
    return concat(lit(f"{instruction}\n\n"), text) if instruction else as_column(text)
