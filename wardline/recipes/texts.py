"""Recipes for serializing records to text and parsing text into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardline.functions.csv_text import csv_record
from wardline.functions.json_text import (
    allow_duplicate_keys,
    is_empty_payload,
    json_record,
)
from wardline.functions.text import preview, render_template
from wardline.operators.payloads import explode_records, leak_free_context
from wardline.operators.replies import format_factors, parse_responses
from wardline.schema import STAY_ID
from wardline.sources.tables import read_table

DEMOGRAPHICS = (STAY_ID, "age", "gender")
TITLE_TEMPLATE = (
    'Suggest a title for this brief:\n{brief}\nReply as {"id": {id}, "title": ""}'
)


def demographics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stay's demographics as a JSON object."""
    return read_table(spark, data_dir, "patient").select(
        STAY_ID, json_record(DEMOGRAPHICS).alias("record")
    )


def demographics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stay's demographics as a CSV header and one data row."""
    return read_table(spark, data_dir, "patient").select(
        STAY_ID, csv_record(DEMOGRAPHICS).alias("record")
    )


def title_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a prompt for each brief from a template that also contains literal braces."""
    prompt = render_template(TITLE_TEMPLATE, brief="text", id="id")
    return read_table(spark, data_dir, "topic_briefs").select(
        "id", prompt.alias("prompt")
    )


def note_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and a truncated preview of each case note."""
    notes_df = read_table(spark, data_dir, "case_notes")
    return notes_df.select(
        "id",
        length("text").cast("bigint").alias("length"),
        preview("text").alias("preview"),
    )


def empty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag responses that report an empty result."""
    payloads_df = read_table(spark, data_dir, "record_payloads")
    return payloads_df.select(
        "payload_id", is_empty_payload("payload").alias("is_empty")
    )


def returned_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each returned record's stay ID with the requested ID. Responses with no records keep one row."""
    payloads_df = read_table(spark, data_dir, "record_payloads")
    return explode_records(payloads_df, {STAY_ID: "bigint"}, keep_empty=True).drop(
        "payload"
    )


def response_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each response as CSV model context without outcome columns, or null if there is no context."""
    allow_duplicate_keys(spark)
    payloads_df = read_table(spark, data_dir, "record_payloads")
    return payloads_df.select(
        "payload_id", leak_free_context(col("payload")).alias("context")
    )


def reply_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON object from each logged model response and flag whether it is valid."""
    return parse_responses(read_table(spark, data_dir, "model_replies")).select(
        "reply_id", "object_text", "parsed"
    )


def reply_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the predicted label and key factors from each logged model response, with defaults if missing."""
    return parse_responses(read_table(spark, data_dir, "model_replies")).select(
        "reply_id", "predicted", "key_factors"
    )


def reply_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the key factors of each logged model response as a single line."""
    return reply_predictions(spark, data_dir).select(
        "reply_id", format_factors().alias("reasons")
    )
