"""Reports on raw response payloads from an external record service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_size, coalesce, col, length, lit

from wardline.functions.text import preview
from wardline.operators.payloads import (
    explode_records,
    field_names,
    record_count,
    records_as_csv,
    classify_payloads,
    with_requested_record,
    with_records,
)
from wardline.schema import FEATURE_SCHEMA, OUTCOME_COLUMNS
from wardline.sources.tables import read_table


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload, either a JSON array or a single object, into one typed row per record."""
    payloads_df = read_table(spark, data_dir, "record_payloads").select(
        "payload_id", "payload"
    )
    return explode_records(payloads_df, FEATURE_SCHEMA).drop("payload")


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payloads as ``records``, ``empty``, ``error`` or ``invalid``, and flag possible label leakage."""
    return classify_payloads(read_table(spark, data_dir, "record_payloads")).select(
        "payload_id",
        "kind",
        "record_count",
        length("payload").cast("bigint").alias("payload_length"),
        preview("payload").alias("preview"),
        "leak_risk",
    )


def payload_leak_free_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each payload, regardless of schema, to CSV prompt context with outcome fields removed."""
    records = col("records")
    records_df = (
        with_records(read_table(spark, data_dir, "record_payloads"))
        .withColumn("all_names", field_names(records))
        .withColumn(
            "field_names", array_except("all_names", lit(list(OUTCOME_COLUMNS)))
        )
    )
    return records_df.select(
        "payload_id",
        "field_names",
        coalesce(array_size("all_names") - array_size("field_names"), lit(0)).alias(
            "dropped"
        ),
        record_count(records).alias("record_count"),
        records_as_csv(records, col("field_names")).alias("context"),
    )


def payload_outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested stay's ground-truth label from each payload, along with its source field."""
    labelled_df = with_requested_record(read_table(spark, data_dir, "record_payloads"))
    return labelled_df.select("payload_id", "patient_id", "actual", "basis")
