"""Stay outcome helpers for preventing target leakage and scoring predictions against ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from wardline.functions.columns import safe_divide
from wardline.functions.text import contains_keyword
from wardline.operators.joins import lookup_join
from wardline.schema import (
    EXPIRED_FLAG,
    EXPIRED,
    MORTALITY,
    OUTCOME_COLUMNS,
    STAY_ID,
    SURVIVED,
    UNKNOWN,
)


def is_expired(mortality: Column | str = MORTALITY) -> Column:
    """Return whether the mortality text contains "expired" (case-insensitive). False for null."""
    return contains_keyword(mortality, "expired")


def label(has_died: Column) -> Column:
    """Return ``EXPIRED`` if the condition is true, otherwise ``SURVIVED``."""
    return when(has_died, EXPIRED).otherwise(SURVIVED)


def outcome_label(records: DataFrame, null_label: str = SURVIVED) -> Column:
    """Derive the ground-truth label from the mortality column, falling back to the expired flag, then ``UNKNOWN``.

    ``null_label`` is used when the column exists but its value is null.
    """
    if MORTALITY in records.columns:
        return when(isnull(MORTALITY), null_label).otherwise(label(is_expired()))
    if EXPIRED_FLAG in records.columns:
        return when(isnull(EXPIRED_FLAG), null_label).otherwise(
            label(col(EXPIRED_FLAG))
        )
    return lit(UNKNOWN)


def drop_outcomes(
    records: DataFrame, outcomes: Sequence[str] = OUTCOME_COLUMNS
) -> DataFrame:
    """Drop any outcome columns that are present."""
    return records.drop(*outcomes)


def attach_actual_label(df: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``actual``, the ground-truth label for each row's stay, or ``UNKNOWN`` if no record matches.

    ``records`` must have one row per stay.
    """
    labels_df = records.select(STAY_ID, outcome_label(records).alias("actual"))
    return lookup_join(df, labels_df, [STAY_ID]).fillna({"actual": UNKNOWN})


def is_correct() -> Column:
    """Return whether ``predicted`` equals ``actual``, using null-safe equality."""
    return col("predicted").eqNullSafe(col("actual"))


def summarize_scores(scored_df: DataFrame) -> DataFrame:
    """Return a confusion matrix of ``answers`` by actual and predicted label, with the overall ``accuracy``.

    Predictions other than the two labels count as ``UNKNOWN``, so there are at most nine rows.
    Answers with unknown ground truth are counted but excluded from the accuracy.
    """
    predicted = when(
        col("predicted").isin(EXPIRED, SURVIVED), col("predicted")
    ).otherwise(UNKNOWN)
    confusion_df = scored_df.groupBy("actual", predicted.alias("predicted")).agg(
        count("*").alias("answers")
    )
    labeled_count = when(col("actual") != UNKNOWN, col("answers"))
    global_window = Window.partitionBy()
    correct_count = F.sum(labeled_count * is_correct().cast("int")).over(global_window)
    return confusion_df.withColumn(
        "accuracy", safe_divide(correct_count, F.sum(labeled_count).over(global_window))
    )
