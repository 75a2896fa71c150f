"""Apply typed filters to the feature table: batches of saved filters, or a chain that defines a study cohort.

``features`` is the path to a stored feature table. If it is omitted, the table is built first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from wardline.functions.columns import safe_divide
from wardline.functions.numbers import mean
from wardline.operators.filters import filter_rows
from wardline.operators.saved_filters import FilterBatch, validate_filters
from wardline.plans.answers import run_filter_requests, write_results
from wardline.plans.features import feature_table, open_features, read_features
from wardline.schema import EXPIRED_FLAG, STAY_ID, LENGTH_OF_STAY
from wardline.sources.scratch import materialize_union, new_scratch_folder
from wardline.sources.tables import read_table

# Older patients with a high heart rate. Values are loosely typed, as they would arrive from a study form.
STUDY_FILTERS = (
    ("age", ">=", 59.9),
    ("heartrate_max", ">", "100.5"),
    ("has_glucose", "==", "YES"),
    ("lab_count", "<=", "500"),
    ("gender", "contains", "^(Fem|M)ale"),
)


def filter_request_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: str | None = None,
) -> DataFrame:
    """Write each saved filter's results as JSON, then read them back and return the matching stay ids."""
    table, requests = _load_table_and_filters(spark, data_dir, features)
    results = write_results(
        spark,
        run_filter_requests(table, requests),
        output or new_scratch_folder(spark, "answers"),
    )
    return results.select(
        col("call_id").alias("filter_id"),
        explode(col("records")[STAY_ID]).alias(STAY_ID),
    )


def filter_request_validation(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Return each saved filter's validation status (``ok`` or the failed check) and number of matching stays."""
    table, requests = _load_table_and_filters(spark, data_dir, features)
    match_count = when(col("status") == "ok", coalesce("count", lit(0))).alias(
        "match_count"
    )

    def build_report(batch: FilterBatch) -> DataFrame:
        counts = batch.matches(table).groupBy("filter_id").count()
        return (
            batch.statuses(spark)
            .join(counts, "filter_id", "left")
            .select("filter_id", "status", match_count)
        )

    return materialize_union(
        spark, map(build_report, validate_filters(table, requests))
    )


def filter_cohort_outcomes(
    spark: SparkSession, data_dir: str, features: str | None = None
) -> DataFrame:
    """Compute the cohort size, mortality and mean length of stay for each valid filter."""
    table, requests = _load_table_and_filters(spark, data_dir, features)
    agg_exprs = [
        count("*").alias("stays"),
        count_if(EXPIRED_FLAG).alias("deaths"),
        safe_divide(count_if(EXPIRED_FLAG), count("*")).alias("mortality"),
        mean(LENGTH_OF_STAY).alias("mean_days"),
    ]

    def summarize(batch: FilterBatch) -> DataFrame:
        outcomes = batch.matches(table).groupBy("filter_id").agg(*agg_exprs)
        valid_filters = (
            batch.statuses(spark).filter(col("status") == "ok").select("filter_id")
        )
        return valid_filters.join(outcomes, "filter_id", "left").fillna(
            {"stays": 0, "deaths": 0}
        )

    return materialize_union(spark, map(summarize, validate_filters(table, requests)))


def filter_chain_cohort(
    spark: SparkSession, data_dir: str, filters: tuple = STUDY_FILTERS
) -> DataFrame:
    """Return the feature records that match all of ``filters``."""
    cohort = read_features(spark, data_dir)
    for column, operator, value in filters:
        cohort = filter_rows(cohort, column, operator, value)
    return cohort


def _load_table_and_filters(
    spark: SparkSession, data_dir: str, features: str | None
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "filter_requests")
    return (
        open_features(spark, features) if features else feature_table(spark, data_dir)
    ), requests
