"""Strict JSON parsing on top of Spark's permissive parser.

By default, ``from_json`` accepts single quotes and NaN, ignores trailing text, returns partially
parsed records and coerces numbers to strings. These functions disallow all of that. Values are
parsed as variants, which preserve their JSON type.

Objects with duplicate keys *nested inside a field's value* require ``allow_duplicate_keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from wardline.functions.columns import as_column, to_struct_ddl, let, quoted
from wardline.functions.numbers import finite
from wardline.schema import Schema

CORRUPT_RECORD_COLUMN = "_malformed"
VARIANT_MAP_TYPE = "map<string, variant>"
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_ARRAY_START = r"\A[ \t\r\n]*+\["
_VARIANT_TYPES = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as top-level records do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column, fields: Schema) -> Column:
    """Parse JSON into a struct of ``fields`` plus ``CORRUPT_RECORD_COLUMN``, which is null unless parsing failed."""
    return from_json(
        text,
        to_struct_ddl({**fields, CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )


def parse_records(text: Column | str, record_type: str = VARIANT_MAP_TYPE) -> Column:
    """Parse a JSON object or non-empty array of objects into an array of records; return null otherwise."""
    text = as_column(text)
    is_array = text.rlike(_ARRAY_START)
    # Wrap the text in an envelope that ends with a sentinel key, the hash of the text. The parser reaches
    # that key only if the text is exactly one JSON value, with no truncation or trailing content.
    sentinel_key = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"body": {"records": '),
        when(is_array, text).otherwise(concat(lit("["), text, lit("]"))),
        lit(', "'),
        sentinel_key,
        lit('": []}}'),
    )

    def unwrap(parsed: Column) -> Column:
        records = parsed["body"]["records"]
        count = array_size(records)
        is_well_formed = parsed[CORRUPT_RECORD_COLUMN].isNull() & (
            map_keys(parsed["body"]) == array(lit("records"), sentinel_key)
        )
        has_valid_count = (count == 1) | (is_array & (count > 1))
        return when(
            is_well_formed & has_valid_count & forall(records, isnotnull), records
        )

    return let(
        parse_object(envelope, {"body": f"map<string, array<{record_type}>>"}), unwrap
    )


def split_json_records(text: Column | str) -> Column:
    """Split JSON text into one string per record. The text must be accepted by ``parse_records``."""
    text = as_column(text)
    return when(text.rlike(_ARRAY_START), from_json(text, "array<string>")).otherwise(
        array(text)
    )


def is_empty_payload(text: Column | str) -> Column:
    """Check whether a payload is null, blank or an empty array, ignoring whitespace."""
    return coalesce(text, lit("")).rlike(
        r"\A[ \t\r\n]*+(?:\[[ \t\r\n]*+\][ \t\r\n]*+)?\z"
    )


def field_values(record: Column, names: Column) -> Column:
    """Look up the named fields in a ``VARIANT_MAP_TYPE`` record, using the last value for duplicate keys."""
    reversed_fields = struct(
        reverse(map_keys(record)).alias("names"),
        reverse(map_values(record)).alias("values"),
    )

    def lookup_values(fields: Column) -> Column:
        return transform(
            names,
            lambda name: get(
                fields["values"], array_position(fields["names"], name).cast("int") - 1
            ),
        )

    return let(reversed_fields, lookup_values)


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def equals_integer(value: Column, integer: Column) -> Column:
    """Check whether a variant is a JSON number equal to ``integer``: 7, 7.0 and 7e0 match 7, but "7" does not."""
    is_equal = when(
        schema_of_variant(value) == "DOUBLE", value.try_cast("double") == integer
    ).otherwise(value.try_cast("string") == integer.cast("string"))
    return is_number(value) & is_equal


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to bigint, double, string or boolean; return null if its JSON type doesn't match."""
    if data_type == "double":
        return finite(when(is_number(value), value.try_cast("double")))
    return when(
        schema_of_variant(value) == _VARIANT_TYPES[data_type], value.try_cast(data_type)
    )


def string_elements(value: Column) -> Column:
    """Return the strings in a variant array in order, or an empty array for non-array input."""
    strings = transform(
        value.try_cast("array<variant>"),
        lambda element: cast_variant(element, "string"),
    )
    return coalesce(F.filter(strings, isnotnull), array())


def json_record(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a JSON object, preserving column order and null fields."""
    return to_json(struct(*map(quoted, columns)), KEEP_NULLS_OPTIONS)
