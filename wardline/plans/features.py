"""Build, publish, profile and export the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.operators.describe import describe_schema, head, profile_table
from wardline.operators.features import build_features
from wardline.operators.outcomes import drop_outcomes
from wardline.plans.deliveries import LiveFeatureTable
from wardline.schema import SCHEMAS, STAY_ID
from wardline.sources.csv_files import (
    load_export,
    read_csv,
    write_csv,
    read_saved_schema,
)
from wardline.sources.csv_inference import infer_undeclared_columns
from wardline.sources.json_files import read_json, write_json
from wardline.sources.publish import Published, describe_table, publish_table
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables
from wardline.sources.versions import VersionLog

TABLE_NAME = "stay_features"
HEAD_ROWS = 50


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazy DataFrame so that Spark can prune unused columns."""
    return build_features(load_tables(spark, data_dir))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = TABLE_NAME,
) -> DataFrame:
    """Build one record per stay, overwrite the existing table and publish it as ``name``."""
    path = output or new_scratch_folder(spark, "features")
    return publish_table(
        read_features(spark, data_dir), name, path, required=[STAY_ID]
    ).table


def build_from_export(
    spark: SparkSession,
    export_dir: str,
    output: str,
    name: str = TABLE_NAME,
    *,
    line_breaks: bool = True,
) -> Published:
    """Build the feature table from a folder of five CSV exports, and publish it as CSV.

    If the outcome file has no row ids, file order determines which row is first.
    Extra columns in the three stay-level files, such as site-specific severity scores, are
    passed through with inferred types so that filters compare typed values rather than strings.
    """
    tables = load_export(
        spark, export_dir, line_breaks=line_breaks, number_results=True
    )
    for table_name in ("patient", "apache_result", "apache_vars"):
        tables[table_name] = infer_undeclared_columns(
            tables[table_name], SCHEMAS[table_name]
        )
    features = build_features(tables)
    return describe_table(
        read_csv(spark, write_csv(features, output), dict(features.dtypes)), name
    )


def open_features(spark: SparkSession, path: str, name: str = TABLE_NAME) -> DataFrame:
    """Load the feature table stored at ``path`` and register it as the temporary view ``name``.

    Supports full builds in Parquet or CSV, as well as a ``LiveFeatureTable``.
    """
    if VersionLog(spark, path).latest().schema is None and (
        csv_schema := read_saved_schema(spark, path)
    ):
        table = read_csv(spark, path, csv_schema)
    else:
        table = StoredTable(spark, path).read()
        if "deliveries" in table.columns:
            table = LiveFeatureTable(spark, path).features()
    table.createOrReplaceTempView(name)
    return table


def load_or_build_features(
    spark: SparkSession, data_dir: str, features: str | None
) -> DataFrame:
    """Load the table at ``features`` to avoid scanning the clinical tables, or build it if no path is given."""
    return (
        open_features(spark, features) if features else read_features(spark, data_dir)
    )


def published_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the feature table and describe the schema that clients see when they query it by name."""
    feature_table(spark, data_dir, output)
    return describe_schema(spark.table(TABLE_NAME), required=[STAY_ID])


def feature_head(spark: SparkSession, data_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """Return the first ``n`` records by stay id, aggregating only those stays' measurements."""
    tables = load_tables(spark, data_dir)
    (max_id,) = tables["patient"].orderBy(STAY_ID).limit(n).agg(F.max(STAY_ID)).first()
    filtered_tables = {
        name: table.filter(col(STAY_ID) <= max_id) for name, table in tables.items()
    }
    return head(build_features(filtered_tables), n, [STAY_ID])


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's null count and value range to show what will be missing from a model's context."""
    return profile_table(read_features(spark, data_dir).drop(STAY_ID))


def leak_free_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the records as JSON for modeling, dropping the outcome columns to prevent target leakage."""
    records = drop_outcomes(read_features(spark, data_dir))
    return read_json(
        spark,
        write_json(records, output or new_scratch_folder(spark, "records")),
        records.schema,
    )
