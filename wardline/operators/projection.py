"""Helpers for selecting, cleaning and deriving columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, explode_outer, isnotnull
from pyspark.sql.types import NumericType

from wardline.functions.columns import named, quoted
from wardline.functions.numbers import finite, parse_number
from wardline.functions.text import empty_to_null


def get_existing_columns(rows: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame, in the given order."""
    existing = set(rows.columns)
    return [name for name in columns if name in existing]


def select_existing_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that don't exist."""
    return rows.select(*map(quoted, get_existing_columns(rows, columns)))


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing the missing columns if any required column is missing."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise ValueError(
            f"Missing columns: {', '.join(missing)}. Found: {', '.join(rows.columns)}"
        )


def missing_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings and non-finite doubles with null."""
    cleaners = {"string": empty_to_null, "double": finite}
    return rows.withColumns(
        {
            name: cleaners[dtype](named(name))
            for name, dtype in rows.dtypes
            if dtype in cleaners
        }
    )


def to_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing any value that is not a finite number with null."""

    def to_double(name: str) -> Column:
        if isinstance(rows.schema[name].dataType, NumericType):
            return finite(named(name).cast("double"))
        return parse_number(named(name).cast("string"))

    return rows.withColumns({name: to_double(name) for name in columns})


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Predicate pushdown inlines projected expressions into filters. A generator acts as a pushdown
    barrier, even if it yields only a single row.
    """
    return rows.withColumn(name, explode(array(value)))


def explode_non_null(rows: DataFrame, array_col: Column, name: str) -> DataFrame:
    """Explode ``array_col`` into column ``name``, producing one row per non-null element."""
    # Building the array in a separate projection enables subexpression elimination across its elements.
    # explode_outer prevents Spark from duplicating the array expression in an inferred size filter.
    array_df = rows.withColumn(name, array_col)
    return array_df.withColumn(name, explode_outer(name)).filter(isnotnull(name))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
