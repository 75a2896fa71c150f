"""Serve lookup and filter requests from the stored feature table without rebuilding it.

Results are JSON Lines with the request's ``kind``, ``call_id`` and ``status``. A request with matches
has status ``ok`` and one line per stay, so a result never has to fit in a single row. A request with no
matches has status ``empty`` and an empty ``records`` array. A rejected filter has an ``error`` instead.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    isnotnull,
    lit,
    struct,
    when,
)

from wardline.functions.columns import quoted
from wardline.functions.json_text import KEEP_NULLS_OPTIONS
from wardline.operators.joins import lookup_join
from wardline.operators.projection import require_columns, union_by_name
from wardline.operators.saved_filters import validate_filters
from wardline.plans.features import feature_table, open_features
from wardline.schema import STAY_ID
from wardline.sources.json_files import read_json
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.tables import load_tables
from wardline.sources.versions import replacing


def process_requests(
    spark: SparkSession,
    features: str,
    filters: DataFrame,
    lookups: DataFrame,
    output: str,
) -> DataFrame:
    """Run all requests against the table at ``features`` and return the results as written to ``output``."""
    features_df = open_features(spark, features)
    require_columns(features_df, [STAY_ID])
    return write_results(
        spark,
        chain(
            run_filter_requests(features_df, filters),
            [run_lookup_requests(features_df, lookups)],
        ),
        output,
    )


def run_filter_requests(
    features_df: DataFrame, filters: DataFrame
) -> Iterator[DataFrame]:
    """Yield saved filter results in batches. Write each batch before advancing, which unpersists its matches."""
    for batch in validate_filters(features_df, filters):
        matches = batch.matches(features_df).persist()
        try:
            unmatched = batch.statuses(features_df.sparkSession).join(
                matches.select("filter_id").distinct(), "filter_id", "left_anti"
            )
            results = union_by_name(
                [
                    matches.withColumn("_found", lit(True)),
                    unmatched.toDF("filter_id", "_status", "_error"),
                ]
            )
            error_status = when(isnotnull("_error"), col("_status"))
            yield _format_result_rows(
                results, features_df, "filter", "filter_id", error_status, col("_error")
            )
        finally:
            matches.unpersist()


def run_lookup_requests(features_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the result of each distinct stay lookup request."""
    results = lookup_join(
        lookups.select("request_id", STAY_ID).distinct(),
        features_df.withColumn("_found", lit(True)),
        [STAY_ID],
    )
    null_string = lit(None).cast("string")
    return _format_result_rows(
        results, features_df, "lookup", "request_id", null_string, null_string
    )


def write_results(
    spark: SparkSession, batches: Iterable[DataFrame], output: str
) -> DataFrame:
    """Overwrite ``output`` with one or more result batches and read them back."""
    with replacing(spark, output) as path:
        for batch_df in batches:
            batch_df.write.options(**KEEP_NULLS_OPTIONS).json(path, mode="append")
    return read_json(spark, output, batch_df.schema)


def published_table_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: str | None = None,
) -> DataFrame:
    """Return all filter and lookup results as rows, building the feature table first unless ``features`` is given."""
    if features is None:
        feature_table(
            spark, data_dir, features := new_scratch_folder(spark, "features")
        )
    request_tables = load_tables(
        spark, data_dir, ["filter_requests", "prediction_requests"]
    )
    results = process_requests(
        spark,
        features,
        *request_tables.values(),
        output or new_scratch_folder(spark, "answers"),
    )
    return results.select("kind", "call_id", "status", inline_outer("records"))


def _format_result_rows(
    results: DataFrame,
    features_df: DataFrame,
    kind: str,
    id_col: str,
    error_status: Column,
    error: Column,
) -> DataFrame:
    is_match = col("_found")
    record = struct(*map(quoted, features_df.columns))
    return results.select(
        lit(kind).alias("kind"),
        col(id_col).alias("call_id"),
        when(is_match, "ok")
        .otherwise(coalesce(error_status, lit("empty")))
        .alias("status"),
        when(is_match, array(record)).when(error.isNull(), array()).alias("records"),
        error.alias("error"),
    )
