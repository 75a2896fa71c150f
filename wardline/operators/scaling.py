"""Standardize numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop, struct

# Squaring values above this magnitude risks overflow in the variance calculation.
_LARGE_VALUE_THRESHOLD = 1e100


def z_scores(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return each column's z-score, using its mean and population standard deviation in ``df``.

    Nulls and constant columns become 0. Statistics are computed eagerly in one pass, or in two if
    a column must be rescaled to avoid overflow.
    """
    numeric_cols = [col(name).cast("double") for name in columns]
    moments = _compute_moments(df, numeric_cols)
    if any(stats.is_huge for stats in moments):
        numeric_cols = [
            column / stats.largest if stats.is_huge else column
            for column, stats in zip(numeric_cols, moments)
        ]
        moments = _compute_moments(df, numeric_cols)
    zero = lit(0.0)
    return [
        (
            coalesce((column - stats.mean) / stats.deviation, zero)
            if stats.varies and stats.deviation
            else zero
        )
        for column, stats in zip(numeric_cols, moments)
    ]


def _compute_moments(df: DataFrame, numeric_cols: Sequence[Column]) -> Row:
    def build_stats(column: Column) -> Column:
        max_abs = F.max(F.abs(column))
        return struct(
            avg(column).alias("mean"),
            stddev_pop(column).alias("deviation"),
            (F.min(column) < F.max(column)).alias("varies"),
            max_abs.alias("largest"),
            (max_abs > _LARGE_VALUE_THRESHOLD).alias("is_huge"),
        )

    return df.agg(*map(build_stats, numeric_cols)).first()
