"""Parse predictions from free-text language model responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from wardline.functions.columns import is_true
from wardline.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    parse_object,
    string_elements,
    cast_variant,
)
from wardline.functions.text import is_blank
from wardline.operators.projection import computed_once
from wardline.schema import EXPIRED, STAY_ID, SURVIVED, UNKNOWN

# Matches the first brace-delimited object that contains "patient_id" and no nested braces.
# The lookahead avoids excessive backtracking when a response repeats "patient_id" many times.
OBJECT_PATTERN = r'\{(?=[^{}]*?"patient_id")[^{}]*+\}'

# Parse the id as a string so that quoted and unquoted ids give the same value.
_REPLY_FIELDS = {
    "patient_id": "string",
    "prediction": "variant",
    "key_factors": "variant",
}


def parse_responses(df: DataFrame, column: str = "reply") -> DataFrame:
    """Parse each response into columns. Only the first matching object is tried, and it must be strict JSON.

    - ``object_text``: the text of that object, or null if there is none.
    - ``parsed``: whether the object is valid JSON.
    - ``replied_id``: its ``patient_id`` as written, without quotes.
    - ``prediction``: its ``prediction``, if that is a string.
    - ``predicted``: same as ``prediction``, but ``UNKNOWN`` if the field or a valid object is missing.
    - ``key_factors``: the strings in its ``key_factors`` array, or empty if there is no such array.
    """
    match = regexp_extract(column, OBJECT_PATTERN, 0)
    extracted_df = df.withColumn("object_text", match)
    parsed_df = computed_once(
        extracted_df, "_object", parse_object(col("object_text"), _REPLY_FIELDS)
    )
    fields = col("_object")
    is_parsed = fields.isNotNull() & fields[CORRUPT_RECORD_COLUMN].isNull()
    prediction = cast_variant(fields["prediction"], "string")
    return parsed_df.withColumns(
        {
            "object_text": nullif("object_text", lit("")),
            "parsed": is_parsed,
            "replied_id": when(is_parsed, fields["patient_id"]),
            "prediction": when(is_parsed, prediction),
            "predicted": when(
                is_parsed & fields["prediction"].isNotNull(), prediction
            ).otherwise(UNKNOWN),
            "key_factors": string_elements(when(is_parsed, fields["key_factors"])),
        }
    ).drop("_object")


def is_valid_prediction(column: str = "predicted") -> Column:
    """Return whether the prediction exactly matches one of the two outcome labels."""
    return is_true(col(column).isin(EXPIRED, SURVIVED))


def format_factors(factors: Column | str = "key_factors") -> Column:
    """Join an array of factors into a comma-separated string."""
    return array_join(factors, ", ")


def classify_response_format(column: str = "reply") -> Column:
    """Return the first format violation in a stay's parsed response, or ``ok`` if there is none."""
    return (
        when(is_blank(column), "empty")
        .when(isnull("object_text"), "no_match")
        .when(~col("parsed"), "invalid_json")
        .when(~is_true(col("replied_id") == col(STAY_ID).cast("string")), "wrong_id")
        .when(isnull("prediction"), "no_label")
        .when(~is_valid_prediction("prediction"), "bad_label")
        .otherwise("ok")
    )
