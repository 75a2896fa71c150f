"""Test helpers for creating small DataFrames and comparing results."""

import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardline.schema import SCHEMAS
from wardline.sources.scratch import get_shared_folder
from wardline.sources.tables import create_small_table

_ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a table name in ``SCHEMAS`` or a DDL string."""
    column_types = SCHEMAS.get(schema) or {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(schema)
    }
    return create_small_table(spark, list(rows), column_types)


def write_tables(
    output_dir: Path, rows: Mapping[str, Sequence[tuple]], on_top_of: str | None = None
) -> str:
    """Write every table as Parquet, appending ``rows`` to the base data in the ``on_top_of`` directory, if given."""
    output_dir.mkdir(exist_ok=True)
    for name, column_types in SCHEMAS.items():
        records = read_records(on_top_of, name) if on_top_of else []
        records += [
            dict(zip(column_types, row, strict=True)) for row in rows.get(name, ())
        ]
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as ``03-10 02:30`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def plan_of(table: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        table.explain()
    return stdout.getvalue()


@contextmanager
def few_scratch_rows(spark: SparkSession, limit: float) -> Iterator[None]:
    """Assert that the block adds at most ``limit`` rows to scratch tables, counted on exit."""
    shared_dir = Path(get_shared_folder(spark))
    existing_files = set(shared_dir.glob("*/rows-*/*.parquet"))
    yield
    row_count = sum(
        pq.read_metadata(file).num_rows
        for file in set(shared_dir.glob("*/rows-*/*.parquet")) - existing_files
    )
    assert row_count <= limit, f"{row_count} rows were copied"


@dataclass(frozen=True)
class RecordingModel:
    """Model wrapper that logs each call to a file before delegating to the wrapped model."""

    model: Callable
    log: Path

    def __call__(self, prompt: str, mission: str, params: Mapping) -> str | bytes:
        with self.log.open("ab", buffering=0) as log_file:
            log_file.write(
                json.dumps(
                    {"prompt": prompt, "mission": mission, "params": params}
                ).encode()
                + b"\n"
            )
        return self.model(prompt, mission, params)

    def calls(self) -> list[dict]:
        return (
            [json.loads(line) for line in self.log.read_text().splitlines()]
            if self.log.exists()
            else []
        )


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(table: DataFrame) -> list[dict]:
    return table.toArrow().to_pylist()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (value is None, 0)
        return (-1, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_rows(
    table: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``table`` has exactly the expected rows, in any order, comparing doubles within ``tolerance``."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
                left != left and right != right
            )
        return left == right

    actual, expected = collect_sorted_rows(table), sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(values_match, *pair))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(table: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``table`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert table.dtypes == [
        (f.name, f.dataType.simpleString()) for f in expected_schema
    ]
    assert_rows(table, collect_sorted_rows(expected))
