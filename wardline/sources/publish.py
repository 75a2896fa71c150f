"""Publish output tables as named views for downstream queries."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardline.operators.projection import require_columns
from wardline.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Published:
    """A table that can be queried through ``spark.table(name)`` or SQL, with its row count."""

    name: str
    table: DataFrame
    row_count: int

    def __str__(self) -> str:
        columns = self.table.columns
        return f"{self.name}: {self.row_count} rows, {len(columns)} columns ({', '.join(columns)})"


def describe_table(stored_df: DataFrame, name: str) -> Published:
    """Register an already materialized table as a temporary view and report its size."""
    stored_df.createOrReplaceTempView(name)
    published = Published(name, stored_df, stored_df.count())
    log.info("Published %s", published)
    return published


def publish_table(
    df: DataFrame, name: str, table_dir: str, required: Sequence[str] = ()
) -> Published:
    """Validate that ``df`` has the required columns, then overwrite the table in ``table_dir`` and register it."""
    require_columns(df, required)
    return describe_table(StoredTable(df.sparkSession, table_dir).replace(df), name)
