"""Type-aware single-column filters, defined by a column, an operator and a value.

The value is coerced to the column's type, never the reverse, to allow predicate pushdown to the
file scan. Filters are validated against the schema before any data is read. Null values never
match, even with ``!=``.
"""

import math
import operator as comparisons
import re
from datetime import datetime
from decimal import Decimal

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wardline.functions.columns import named
from wardline.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from wardline.functions.text import contains_keyword
from wardline.operators.projection import explode_non_null

COMPARISONS = {
    "==": comparisons.eq,
    "!=": comparisons.ne,
    ">": comparisons.gt,
    "<": comparisons.lt,
    ">=": comparisons.ge,
    "<=": comparisons.le,
}
OPERATORS = (*COMPARISONS, "contains", "in")

# Strings coerced to true for a boolean column (case-insensitive). All others are false.
TRUE_STRINGS = ("true", "1", "yes")

_NUMBER_TYPES = (IntegralType, FloatType, DoubleType)
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


class FilterError(ValueError):
    """Raised for an invalid filter. ``status`` identifies the first validation that failed.

    In order: ``unknown_column``, ``not_a_list``, ``bad_value``, ``needs_string``,
    ``unknown_operator`` and ``filter_failed``.
    """

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def filter_rows(df: DataFrame, column: str, operator: str, value: object) -> DataFrame:
    """Return the rows that match a single filter. Chain calls to combine filters."""
    return df.filter(build_predicate(df, column, operator, value))


def build_predicate(
    df: DataFrame,
    column: str,
    operator: str,
    value: object,
    *,
    search_as_text: bool = True,
) -> Column:
    """Build a filter predicate for ``df``, raising ``FilterError`` if the filter is invalid.

    ``contains`` searches for a Java regular expression, casting the column to string unless
    ``search_as_text`` is false. ``in`` takes a list whose elements must already have a compatible type.
    """
    if column not in df.columns:
        raise FilterError("unknown_column", f"There is no column {column!r}")
    col = named(column)
    data_type = df.schema[column].dataType
    if operator == "in":
        return col.isin(_coerce_in_list(value, data_type))
    if operator == "contains" and search_as_text:
        col, data_type = col.cast("string"), StringType()
    literal = coerce(value, data_type)
    if operator in COMPARISONS:
        return COMPARISONS[operator](col, lit(literal))
    if operator != "contains":
        raise FilterError(
            "unknown_operator", f"{operator!r} is none of {', '.join(OPERATORS)}"
        )
    if not isinstance(data_type, StringType):
        raise FilterError(
            "needs_string", f"contains needs a text column, and {column} is not one"
        )
    try:
        df.sparkSession._jvm.java.util.regex.Pattern.compile(literal)
    except IllegalArgumentException:
        raise FilterError(
            "filter_failed", f"{literal!r} is not a regular expression"
        ) from None
    return col.rlike(literal)


def coerce(value: object, data_type: DataType) -> object:
    """Coerce ``value`` to a literal comparable with a column of ``data_type``.

    For integer columns, numbers are truncated toward zero (``age >= 57.9`` matches age 57), but
    strings must be valid integers. Dates and timestamps are returned as ISO strings to avoid time
    zone conversion when passed to Spark. For other column types, the value is returned unchanged.
    """
    bad_value_error = FilterError(
        "bad_value",
        f"{value!r} can't be compared with a {data_type.simpleString()} column",
    )
    if value is None or isinstance(value, (list, tuple, dict)):
        raise bad_value_error
    if isinstance(data_type, StringType):
        return str(value)
    if isinstance(data_type, BooleanType):
        return value.lower() in TRUE_STRINGS if isinstance(value, str) else bool(value)
    if isinstance(data_type, _TIME_TYPES):
        try:
            return str(datetime.fromisoformat(str(value)))
        except ValueError:
            raise bad_value_error from None
    if not isinstance(data_type, _NUMBER_TYPES):
        return value
    is_integral = isinstance(data_type, IntegralType)
    if isinstance(value, str):
        match = re.fullmatch(
            f" *{INTEGER_PATTERN if is_integral else NUMBER_PATTERN} *", value
        )
        if not match or not (is_integral or math.isfinite(float(value))):
            raise bad_value_error
    elif not isinstance(value, (int, float, Decimal)) or Decimal(value).is_nan():
        raise bad_value_error
    return _truncate_number(Decimal(value)) if is_integral else _as_double(value)


def match_keywords(df: DataFrame, column: str, keywords: tuple[str, ...]) -> DataFrame:
    """Explode each row into one row per ``keyword`` found in ``column``, ignoring ASCII case."""
    matches = array(
        *(when(contains_keyword(column, keyword), keyword) for keyword in keywords)
    )
    return explode_non_null(df, matches, "keyword")


def _as_double(value: str | int | float | Decimal) -> float:
    return float(Decimal(value) if isinstance(value, int) else value)


def _truncate_number(number: Decimal) -> int | float:
    """Truncate toward zero. On 64-bit overflow, return a signed infinity, which compares the same with any bigint."""
    return (
        int(number)
        if -(2**63) - 1 < number < 2**63
        else math.copysign(math.inf, number)
    )


def _coerce_in_list(value: object, data_type: DataType) -> list:
    """Validate, coerce and deduplicate an ``in`` list, dropping elements that can never match."""
    if not isinstance(value, (list, tuple)):
        raise FilterError("not_a_list", f"in needs a list, not {value!r}")
    elements = [element for element in value if element is not None]
    for element in elements:
        if not _is_compatible_type(element, data_type):
            raise FilterError(
                "filter_failed",
                f"{element!r} is not a {data_type.simpleString()} value",
            )
    if isinstance(data_type, IntegralType):
        elements = [
            element for element in elements if element == coerce(element, data_type)
        ]
    return list(dict.fromkeys(coerce(element, data_type) for element in elements))


def _is_compatible_type(element: object, data_type: DataType) -> bool:
    if isinstance(data_type, StringType):
        return isinstance(element, str)
    if isinstance(data_type, BooleanType):
        return isinstance(element, bool)
    if isinstance(data_type, _NUMBER_TYPES):
        return isinstance(element, (int, float, Decimal)) and not isinstance(
            element, bool
        )
    return not isinstance(element, (list, tuple, dict))
