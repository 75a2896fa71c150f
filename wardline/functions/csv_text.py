"""Serialize records as CSV text for use in model prompts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    replace,
    struct,
    to_csv,
    transform,
    when,
)

from wardline.functions.columns import quoted

# RFC 4180: quotes are escaped by doubling, and spaces and backslashes are ordinary characters.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it if it contains a comma, quote or line break. Null becomes empty."""
    quote = lit('"')
    quoted_text = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[",\r\n]'), quoted_text).otherwise(coalesce(text, lit("")))


def csv_line(fields: Column) -> Column:
    """Format an array of strings as a newline-terminated CSV line."""
    return concat(array_join(transform(fields, csv_field), ","), lit("\n"))


def csv_header(columns: Sequence[str]) -> Column:
    """Return the CSV header line for ``columns``."""
    return _to_csv_line(map(lit, columns))


def csv_values(columns: Sequence[str]) -> Column:
    """Format a row's values for ``columns`` as a CSV line."""
    return _to_csv_line(map(quoted, columns))


def csv_record(columns: Sequence[str]) -> Column:
    """Format a row as a CSV header line followed by a line of values."""
    return concat(csv_header(columns), csv_values(columns))


def _to_csv_line(fields: Iterable[Column | str]) -> Column:
    return concat(to_csv(struct(*fields), CSV_OPTIONS), lit("\n"))
