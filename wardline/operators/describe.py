"""Data profiling helpers: schema, row counts, previews, distinct keys and null counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import BooleanType, NumericType

from wardline.functions.columns import named
from wardline.functions.numbers import mean
from wardline.operators.projection import require_columns


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and ``is_empty``."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("bigint").alias("column_count"),
        (count("*") == 0).alias("is_empty"),
    )


def describe_schema(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return each column's name, position and type, plus the row count. Raise if a required column is missing."""
    require_columns(df, required)
    columns = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(dtype).alias("data_type"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return shape(df).select(inline(array(*columns)), "row_count")


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in the given order, with the row number as ``position``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(isnotnull(key)).distinct()


def count_by(df: DataFrame, key: str, count_as: str) -> DataFrame:
    """Count the rows for each non-null key."""
    return df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias(count_as))


def profile_table(df: DataFrame) -> DataFrame:
    """Return non-null and null counts per column, plus min, max and mean for numeric and boolean columns."""
    column_stats = []
    for field in df.schema:
        col = named(field.name)
        is_numeric_or_bool = isinstance(field.dataType, (NumericType, BooleanType))
        numeric_col = (col if is_numeric_or_bool else lit(None)).cast("double")
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                count(col).alias("filled_count"),
                count_if(col.isNull()).alias("null_count"),
                F.min(numeric_col).alias("min_value"),
                F.max(numeric_col).alias("max_value"),
                mean(numeric_col).alias("mean_value"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
