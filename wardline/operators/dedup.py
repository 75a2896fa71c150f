"""Deduplicate rows by key.

These functions use aggregations, so map-side partial aggregation reduces a key with millions of
duplicates to one row per task before the shuffle. The retained row is always a complete input
row, and rows with a null key form one group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from wardline.functions.columns import quoted


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, struct(*order_by)))


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, struct(*order_by)))


def keep_any(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return one row for each key, optionally adding the key's row count in a column named ``count_as``.

    The minimum row is selected so that the result is deterministic across task retries.
    """
    return _deduplicate_by_key(df, keys, F.min, count_as)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    count_as: str | None = None,
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*map(quoted, keys)).agg(
        agg_fn(struct(*value_cols)).alias("_row"), count("*").alias("_copies")
    )
    count_cols = [col("_copies").alias(count_as)] if count_as else []
    return aggregated_df.select("*", "_row.*").select(
        *map(quoted, df.columns), *count_cols
    )
