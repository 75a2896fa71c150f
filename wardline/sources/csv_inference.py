"""Schema inference for CSV files.

Spark's built-in inference narrows to 32 bits, infers dates and parses ``8d`` and ``NaN`` as
numbers. This module infers bigint, double or boolean only if every value strictly matches that type.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from wardline.functions.columns import named
from wardline.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from wardline.schema import Schema
from wardline.sources.csv_files import apply_schema, read_csv

_INTEGER, _DECIMAL, _BOOLEAN, _TEXT = 1, 2, 4, 8
_TYPE_BY_FLAGS = {
    _INTEGER: "bigint",
    _DECIMAL: "double",
    _INTEGER | _DECIMAL: "double",
    _BOOLEAN: "boolean",
}
# Fast path that skips parsing: up to 18 digits always fit in 64 bits and stay finite with a two-digit exponent.
_SIMPLE_NUMBER_PATTERNS = {
    _INTEGER: r"\A[+-]?[0-9]{1,18}\z",
    _DECIMAL: r"\A[+-]?[0-9]{1,18}\.[0-9]*(?:[eE][+-]?[0-9]{1,2})?\z",
}
_ANY_INTEGER = re.compile(INTEGER_PATTERN)
_ANY_NUMBER = re.compile(NUMBER_PATTERN)


@dataclass(frozen=True)
class ColumnProfile:
    """Inferred type, row count and null count of a CSV column."""

    column_name: str
    position: int
    data_type: str
    row_count: int
    missing_count: int


def profile_columns(text: DataFrame) -> list[ColumnProfile]:
    """Infer the type of each string column from all of its values in a single pass."""
    if not text.columns:
        return []
    indexed_df = text.toDF(*map(str, range(len(text.columns))))
    partition_stats_df = indexed_df.mapInArrow(
        _tally, "index long, kinds long, rows long, missing long"
    )
    totals = (
        partition_stats_df.groupBy("index")
        .agg(bit_or("kinds"), F.sum("rows"), F.sum("missing"))
        .collect()
    )
    stats_by_index = {
        index: (_TYPE_BY_FLAGS.get(type_flags, "string"), row_count, null_count)
        for index, type_flags, row_count, null_count in totals
    }
    return [
        ColumnProfile(name, index + 1, *stats_by_index.get(index, ("string", 0, 0)))
        for index, name in enumerate(text.columns)
    ]


def read_csv_inferred(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> tuple[DataFrame, list[ColumnProfile]]:
    """Read a CSV file with inferred types and return the DataFrame and its column profiles."""
    raw_df = read_csv(spark, path, line_breaks=line_breaks)
    profiles = profile_columns(raw_df)
    return (
        apply_schema(
            raw_df, {profile.column_name: profile.data_type for profile in profiles}
        ),
        profiles,
    )


def infer_undeclared_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast string columns that are not declared in ``schema`` to their inferred types."""
    undeclared_df = df.drop(*schema)
    if not undeclared_df.columns:
        return df
    return df.withColumns(
        {
            profile.column_name: named(profile.column_name).try_cast(profile.data_type)
            for profile in profile_columns(undeclared_df)
        }
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's statistics, one row per column. Once a column contains text, only its counts are updated."""
    stats_by_index = {}
    for batch in batches:
        for index, values in enumerate(batch.columns):
            stats = stats_by_index.setdefault(
                index, {"index": index, "kinds": 0, "rows": 0, "missing": 0}
            )
            stats["rows"] += len(values)
            stats["missing"] += values.null_count
            if not stats["kinds"] & _TEXT:
                stats["kinds"] |= _detect_type_flags(values.drop_null())
    if stats_by_index:
        yield pa.RecordBatch.from_pylist(list(stats_by_index.values()))


def _detect_type_flags(values: pa.Array) -> int:
    """Return a bitmask of the types in ``values``. Only those that miss the fast path are checked individually."""
    type_flags = 0
    for flag, pattern in _SIMPLE_NUMBER_PATTERNS.items():
        matches = pc.match_substring_regex(values, pattern)
        if matches.true_count:
            type_flags = type_flags | flag
            values = values.filter(pc.invert(matches))
    for value in values.unique().to_pylist():
        type_flags |= _kind(value)
    return type_flags


def _kind(field: str) -> int:
    if _ANY_NUMBER.fullmatch(field) and math.isfinite(float(field)):
        # Unlike int, Decimal accepts any number of leading zeros.
        return (
            _INTEGER
            if _ANY_INTEGER.fullmatch(field) and -(2**63) <= Decimal(field) < 2**63
            else _DECIMAL
        )
    return _BOOLEAN if field.lower() in ("true", "false") else _TEXT
