"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, get, lit, transform, try_divide

from wardline.schema import Schema


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return named(column) if isinstance(column, str) else column


def to_struct_ddl(schema: Schema) -> str:
    """Format a schema as a struct DDL string for Spark's readers and parsers."""
    return (
        "struct<"
        + ", ".join(
            f"{quoted(name)}: {data_type}" for name, data_type in schema.items()
        )
        + ">"
    )


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return coalesce(condition, lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once even if ``body`` reuses it."""
    return get(transform(array(value), lambda bound: body(bound)), 0)
