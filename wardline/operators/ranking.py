"""Exact order statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sha2,
    substring,
    when,
)

_BUCKET_DIGITS = 4


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number as ``position``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked.filter(col("position") <= n)


def shuffled_positions(df: DataFrame, group_col: str, key: str, seed: int) -> DataFrame:
    """Add ``position``, the row number within each group ordered by the SHA-256 of ``<seed>:<key>``.

    The hash prefix splits each group into 65,536 evenly sized, ordered buckets. A row's position is
    its row number within its bucket plus the total size of the preceding buckets.
    """
    digest = sha2(concat(lit(f"{seed}:"), col(key).cast("string")), 256)
    bucketed = df.withColumn("_digest", digest).withColumn(
        "_bucket", substring("_digest", 1, _BUCKET_DIGITS)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_bucket")
    )
    offsets = (
        bucketed.groupBy(group_col, "_bucket")
        .count()
        .select(
            group_col, "_bucket", (cumulative_count - col("count")).alias("_offset")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "_bucket").orderBy("_digest", key)
    )
    return bucketed.join(offsets, [group_col, "_bucket"]).select(
        *df.columns, (row_number + col("_offset")).alias("position")
    )


def balanced_sample(
    df: DataFrame, class_col: str, classes: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Downsample each class to the size of the smallest, using a reproducible random order."""
    class_counts = df.agg(
        *(count_if(col(class_col) == label) for label in classes)
    ).first()
    ranked = shuffled_positions(
        df.filter(col(class_col).isin(*classes)), class_col, key, seed
    )
    return ranked.filter(col("position") <= min(class_counts))


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_groups: int = 1_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact ``median`` per group in two passes, for a few large groups with non-null keys.

    Spark's built-in ``median`` collects all of a group's values in one task. Here, approximate
    percentiles first give narrow bounds that are guaranteed to contain the median. Clamping values
    to those bounds preserves the median and leaves only about ``6 / accuracy`` of them to sort.
    """
    values = df.select(*group_cols, value_col).dropna()
    margin = 3 / accuracy
    bounds = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
        "_edges"
    )
    group_bounds = (
        values.groupBy(*group_cols)
        .agg(bounds, count("*").alias("_size"))
        .limit(max_groups + 1)
        .toArrow()
    )
    if len(group_bounds) > max_groups:
        raise ValueError(
            f"More than {max_groups} groups; for many small groups, use Spark's median"
        )

    clamped = least(greatest(value_col, get("_edges", 0)), get("_edges", 1)).alias(
        value_col
    )
    with_bounds = values.join(
        broadcast(df.sparkSession.createDataFrame(group_bounds)), list(group_cols)
    )
    counts = with_bounds.groupBy(*group_cols, "_size", clamped).count()
    ranked = counts.withColumn(
        "_twice_rank",
        2 * F.sum("count").over(Window.partitionBy(*group_cols).orderBy(value_col)),
    )
    lower = F.min(when(col("_twice_rank") >= col("_size"), col(value_col)))
    upper = F.min(when(col("_twice_rank") > col("_size"), col(value_col)))
    return ranked.groupBy(*group_cols).agg((lower / 2 + upper / 2).alias("median"))
