"""Evaluate a table of saved filters, applying many filters per scan of the target table.

Filters are treated as query definitions rather than data: each is validated and compiled to a Spark
predicate, exactly as in ``filter_rows``. This avoids a cross join between filters and rows.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, when

from wardline.operators.filters import FilterError, build_predicate
from wardline.operators.projection import explode_non_null, union_by_name
from wardline.sources.tables import create_small_table

# With more predicates than this, a scan's generated code is too large for the JVM to compile.
FILTERS_PER_SCAN = 48
FILTERS_PER_BATCH = 10 * FILTERS_PER_SCAN


@dataclass(frozen=True)
class FilterBatch:
    """Saved filters validated against a table, keyed by ``filter_id``."""

    accepted: dict[int, Column] = field(default_factory=dict)
    rejected: dict[int, FilterError] = field(default_factory=dict)

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return each ``filter_id`` with its ``status`` and a ``reason`` if the status is not ``ok``."""
        status_rows = [(filter_id, "ok", None) for filter_id in self.accepted]
        status_rows += [
            (filter_id, error.status, str(error))
            for filter_id, error in self.rejected.items()
        ]
        return create_small_table(
            spark,
            status_rows,
            {"filter_id": "bigint", "status": "string", "reason": "string"},
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return each row once per accepted filter it matches, with that ``filter_id``."""
        match_exprs = [
            when(predicate, filter_id) for filter_id, predicate in self.accepted.items()
        ]
        chunks = [
            match_exprs[start : start + FILTERS_PER_SCAN]
            for start in range(0, len(match_exprs), FILTERS_PER_SCAN)
        ] or [[]]
        return union_by_name(
            explode_non_null(df, array(*chunk).cast("array<bigint>"), "filter_id")
            for chunk in chunks
        )


def validate_filters(df: DataFrame, requests: DataFrame) -> Iterator[FilterBatch]:
    """Validate all ``requests``, parsing ``arg_value`` as JSON. A rejected filter doesn't affect the others.

    Yields one or more batches, so that plan size and memory use don't grow with the number of filters.
    """
    batch = FilterBatch()
    definitions = requests.select(
        "filter_id", "arg_column", "arg_operator", "arg_value"
    )
    for filter_id, column, operator, value in definitions.toLocalIterator():
        if len(batch.accepted) + len(batch.rejected) == FILTERS_PER_BATCH:
            yield batch
            batch = FilterBatch()
        try:
            batch.accepted[filter_id] = build_predicate(
                df, column, operator, parse_strict_json(value), search_as_text=False
            )
        except FilterError as error:
            batch.rejected[filter_id] = error
    yield batch


def parse_strict_json(text: str | None) -> object:
    """Parse strict JSON, preserving numeric precision. Return ``None`` for invalid input."""
    try:
        value = json.loads(
            text or "",
            parse_int=_JsonNumber,
            parse_float=_JsonNumber,
            parse_constant=_reject_json_constant,
        )
        # An unpaired surrogate parses successfully but can't be encoded as UTF-8 for Spark.
        json.dumps(value, ensure_ascii=False, default=str).encode()
    except (ValueError, RecursionError):
        return None
    return value


class _JsonNumber(Decimal):
    """A decimal whose string representation is its original JSON literal."""

    def __new__(cls, literal: str):
        try:
            number = super().__new__(cls, literal)
        except InvalidOperation:
            number = super().__new__(cls, float(literal))
        number.spelling = literal
        return number

    def __repr__(self) -> str:
        return self.spelling

    __str__ = __repr__


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
