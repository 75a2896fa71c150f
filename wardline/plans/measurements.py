"""Reports on lab results and monitor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, max_by, struct

from wardline.functions.columns import is_true, safe_divide
from wardline.functions.numbers import finite
from wardline.functions.text import contains_any
from wardline.operators.features import ICU_FEATURE_SPEC, build_stay_records
from wardline.operators.filters import filter_rows, match_keywords
from wardline.operators.joins import enrich
from wardline.operators.outcomes import is_expired
from wardline.operators.projection import to_numeric
from wardline.operators.ranking import exact_medians
from wardline.operators.summaries import MeasureAggregator
from wardline.schema import (
    CRITICAL_LABS,
    EXPIRED_FLAG,
    SCHEMAS,
    STAY_ID,
    LENGTH_OF_STAY,
    VITAL_SIGNS,
)
from wardline.session import default_settings
from wardline.sources.csv_files import read_csv
from wardline.sources.scratch import materialize
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables, read_table

# IDs and timestamps make up most of the vitals table, and Spark's default codec compresses them poorly.
_ZSTD_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def ingest_vitals(
    spark: SparkSession, csv_path: str, output: str, *, line_breaks: bool = True
) -> DataFrame:
    """Load a monitor CSV export into a typed table, preserving every row.

    Invalid readings are set to null and counted per row in ``bad_measures``.
    """
    raw_df = read_csv(spark, csv_path, SCHEMAS["vitals"], line_breaks=line_breaks)
    non_null_count = sum(
        isnotnull(vital_sign).cast("int") for vital_sign in VITAL_SIGNS
    )
    typed_df = to_numeric(
        raw_df.withColumn("given", non_null_count), VITAL_SIGNS
    ).select(
        "vitalid",
        STAY_ID,
        "observed_at",
        *VITAL_SIGNS,
        (col("given") - non_null_count).alias("bad_measures"),
    )
    with default_settings(spark, _ZSTD_SETTINGS):
        return StoredTable(spark, output).replace(typed_df)


def vitals_stats_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum of each vital sign per stay, both rounded to two decimal places."""
    vitals_df = read_table(spark, data_dir, "vitals").filter(isnotnull(STAY_ID))
    return MeasureAggregator(VITAL_SIGNS, round_max=True).summarize(
        vitals_df, [STAY_ID]
    )


def early_morning_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labs drawn from 04:00 (inclusive) to 07:00 (exclusive), using a regex on the timestamp string."""
    labs_df = read_table(spark, data_dir, "labs").select(
        "labid", STAY_ID, "labname", "observed_at"
    )
    return filter_rows(labs_df, "observed_at", "contains", "[ ]0[4-6]:")


def critical_lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab rows that match each critical lab keyword."""
    matched_df = match_keywords(
        read_table(spark, data_dir, "labs"), "labname", CRITICAL_LABS
    )
    return matched_df.select("labid", "keyword", STAY_ID, "labname")


def critical_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and latest result of each critical lab per stay.

    Lab names are not normalised, because different names can imply different units.
    """
    labs_df = read_table(spark, data_dir, "labs")
    is_valid_critical_lab = (
        isnotnull(STAY_ID)
        & finite("labresult").isNotNull()
        & contains_any("labname", CRITICAL_LABS)
    )
    results_df = (
        labs_df.filter(is_valid_critical_lab)
        .select(STAY_ID, "labname", "labid", "labresult", "observed_at")
        .distinct()
    )
    return results_df.groupBy(STAY_ID, "labname").agg(
        count("*").alias("results"),
        F.min("labresult").alias("min_result"),
        F.max("labresult").alias("max_result"),
        max_by("labresult", struct("observed_at", "labid")).alias("last_result"),
    )


def mortality_by_lab_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality and median length of stay for stays with and without each critical lab."""
    tables = load_tables(spark, data_dir, ["patient", "apache_result", "labs"])
    lab_aggregator = ICU_FEATURE_SPEC.labs
    stays_df = enrich(
        build_stay_records(tables),
        [lab_aggregator.states(tables["labs"], [STAY_ID])],
        STAY_ID,
    ).select(
        is_expired().alias(EXPIRED_FLAG),
        LENGTH_OF_STAY,
        *(
            is_true(col(flag)).alias(keyword)
            for keyword, flag in lab_aggregator.flags.items()
        ),
    )
    group_keys = ["keyword", "tested"]
    unpivoted_df = materialize(stays_df).unpivot(
        [EXPIRED_FLAG, LENGTH_OF_STAY], list(lab_aggregator.keywords), *group_keys
    )
    outcomes_df = unpivoted_df.groupBy(*group_keys).agg(
        count("*").alias("stays"),
        count_if(EXPIRED_FLAG).alias("deaths"),
        safe_divide(count_if(EXPIRED_FLAG), count("*")).alias("mortality"),
    )
    medians_df = exact_medians(
        unpivoted_df, group_keys, LENGTH_OF_STAY
    ).withColumnRenamed("median", "median_days")
    return outcomes_df.join(medians_df, group_keys, "left")
