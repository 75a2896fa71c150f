"""Numeric helpers for parsing exported text, averaging and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, nanvl, when

from wardline.functions.columns import as_column

# Valid in both Java and Python. Possessive quantifiers keep matching linear on long invalid input.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Scale factor that keeps sums of finite numbers from overflowing. A power of two avoids rounding error.
SUM_UNIT = 2.0**64


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    # Infinity minus itself is NaN. With no branch or constant here, Spark evaluates `number` once.
    return nanvl(number - (number - number), lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse the entire string as a finite decimal number; return null if it is invalid.

    A plain cast is too lenient for monitor data: it also accepts ``8d``, ``NaN`` and surrounding whitespace.
    """
    text = as_column(text)
    return finite(when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse the entire string as a 64-bit integer; return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def mean(number: Column | str) -> Column:
    """Compute ``avg``, scaling the values so that the intermediate sum cannot overflow."""
    return avg(as_column(number) / SUM_UNIT) * SUM_UNIT


def round_stably(number: Column, scale: int = 2) -> Column:
    """Round a computed number to ``scale`` decimal places, with ties away from zero.

    The low-order bits of a floating-point sum depend on summation order. They are rounded off first,
    so that exact ties round the same way regardless of partitioning and batching.
    """
    return F.round(F.round(number, scale + 8), scale)
