"""Parse raw JSON responses from a record service.

A payload *contains records* if its entire text is a JSON object or a non-empty array of objects.
All functions fail closed: an unparseable payload yields no records and never falls back to its raw text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from wardline.functions.columns import to_struct_ddl, let
from wardline.functions.csv_text import csv_line
from wardline.functions.json_text import (
    VARIANT_MAP_TYPE,
    allow_duplicate_keys,
    equals_integer,
    field_values,
    is_empty_payload,
    parse_records,
    split_json_records,
    cast_variant,
)
from wardline.operators.outcomes import is_expired, label
from wardline.operators.projection import computed_once
from wardline.schema import (
    EXPIRED_FLAG,
    MORTALITY,
    OUTCOME_COLUMNS,
    STAY_ID,
    UNKNOWN,
    Schema,
)


def with_records(
    df: DataFrame, column: str = "payload", record_type: str = VARIANT_MAP_TYPE
) -> DataFrame:
    """Add a ``records`` array parsed from the payload, or null if it contains no records."""
    allow_duplicate_keys(df.sparkSession)
    return computed_once(df, "records", parse_records(column, record_type))


def explode_records(
    df: DataFrame, schema: Schema, column: str = "payload", keep_empty: bool = False
) -> DataFrame:
    """Explode payloads into one row per record, with its ``position`` and a typed column per ``schema`` field.

    A field that is missing or has the wrong JSON type becomes null without affecting other fields.
    With ``keep_empty``, a payload without records produces one row with a null ``position``.
    """
    parsed_df = with_records(
        df, column, to_struct_ddl(dict.fromkeys(schema, "variant"))
    )
    explode = posexplode_outer if keep_empty else posexplode
    record = col("_record")
    return parsed_df.select(
        *df.columns, explode("records").alias("_index", "_record")
    ).select(
        *df.columns,
        (col("_index") + 1).alias("position"),
        *(
            cast_variant(record[name], dtype).alias(name)
            for name, dtype in schema.items()
        ),
    )


def classify_payloads(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``kind`` (records, empty, error or invalid), ``record_count`` and ``leak_risk``.

    ``leak_risk`` flags payloads that mention an outcome field but can't be parsed to redact it.
    """
    payload = col(column)
    kind = (
        when(isnotnull("records"), "records")
        .when(is_empty_payload(payload), "empty")
        .when(payload.rlike(r"\A[ \t\r\n]*+Error"), "error")
        .otherwise("invalid")
    )
    classified_df = with_records(
        df, column, to_struct_ddl({STAY_ID: "variant"})
    ).withColumn("kind", kind)
    return classified_df.withColumns(
        {
            "record_count": record_count(col("records")),
            "leak_risk": col("kind").isin("error", "invalid")
            & payload.rlike("|".join(OUTCOME_COLUMNS)),
        }
    ).drop("records")


def record_count(records: Column) -> Column:
    """Return the number of records, or 0 if the array is null."""
    return coalesce(array_size(records), lit(0)).cast("bigint")


def field_names(records: Column) -> Column:
    """Return the distinct field names across all records, in order of first appearance."""
    return array_distinct(flatten(transform(records, map_keys)))


def records_as_csv(records: Column, header: Column) -> Column:
    """Format the records as CSV text with the given ``header`` and one line per record."""

    def to_csv_line(record: Column) -> Column:
        return csv_line(field_values(record, header).cast("array<string>"))

    return concat(csv_line(header), array_join(transform(records, to_csv_line), ""))


def leak_free_context(
    payload: Column, outcomes: Sequence[str] = OUTCOME_COLUMNS
) -> Column:
    """Return a payload's records as CSV text without the outcome fields, or null if it contains no records."""

    def render(records: Column) -> Column:
        allowed_fields = array_except(field_names(records), lit(list(outcomes)))
        return let(allowed_fields, lambda header: records_as_csv(records, header))

    return let(parse_records(payload), render)


def with_requested_record(
    df: DataFrame, id_column: str = "patient_id", column: str = "payload"
) -> DataFrame:
    """Add ``record``, the first record matching the requested stay as JSON text, and its ``actual`` outcome.

    ``basis`` gives the source of ``actual``: the ``mortality`` text if any record in the payload has
    that field, falling back to the expired ``flag``, then ``none``.
    """
    record_ddl = to_struct_ddl(
        dict.fromkeys((STAY_ID, MORTALITY, EXPIRED_FLAG), "variant")
    )
    is_requested = transform(
        "records", lambda record: equals_integer(record[STAY_ID], col(id_column))
    )
    indexed_df = with_records(df, column, record_ddl).withColumn(
        "_index", array_position(is_requested, True).cast("int") - 1
    )
    record = get("records", "_index")

    def has_field(name: str) -> Column:
        return record.isNotNull() & exists(col("records")[name], isnotnull)

    basis = (
        when(has_field(MORTALITY), "mortality")
        .when(has_field(EXPIRED_FLAG), "flag")
        .otherwise("none")
    )
    actual = (
        when(
            col("basis") == "mortality",
            label(is_expired(cast_variant(record[MORTALITY], "string"))),
        )
        .when(
            col("basis") == "flag", label(cast_variant(record[EXPIRED_FLAG], "boolean"))
        )
        .otherwise(UNKNOWN)
    )
    text = when(record.isNotNull(), get(split_json_records(column), "_index"))
    return (
        indexed_df.withColumn("basis", basis)
        .withColumns({"actual": actual, "record": text})
        .drop("records", "_index")
    )
