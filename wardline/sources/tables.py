"""Load input tables, failing if any required file is missing."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.functions.columns import to_struct_ddl
from wardline.schema import CLINICAL_TABLES, Schema
from wardline.session import run_concurrently
from wardline.sources.files import Location

Tables = Mapping[str, DataFrame]


class MissingInputError(FileNotFoundError):
    """Raised when dataset files are missing. ``missing`` maps each affected table to its file name."""

    def __init__(self, folder: str, missing: Mapping[str, str]):
        super().__init__(f"Missing from {folder}: {', '.join(missing.values())}")
        self.missing = dict(missing)


def load_dataset(
    spark: SparkSession,
    folder: str,
    files: Mapping[str, str],
    read_fn: Callable[[str, str], DataFrame],
) -> dict[str, DataFrame]:
    """Check that all ``files`` exist, then load each table with ``read_fn(name, path)``."""
    locations = {name: Location(spark, folder) / file for name, file in files.items()}
    missing = {
        name: files[name]
        for name, location in locations.items()
        if not location.exists()
    }
    if missing:
        raise MissingInputError(folder, missing)
    return dict(
        zip(
            files,
            run_concurrently(
                spark, lambda name: read_fn(name, locations[name].path), files
            ),
        )
    )


def load_tables(
    spark: SparkSession, folder: str, table_names: Sequence[str] = CLINICAL_TABLES
) -> dict[str, DataFrame]:
    """Load ``<name>.parquet`` from ``folder`` for each table. Defaults to the five clinical tables."""
    files = {name: f"{name}.parquet" for name in table_names}
    return load_dataset(spark, folder, files, lambda _, path: spark.read.parquet(path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single Parquet table from ``folder``."""
    return load_tables(spark, folder, [name])[name]


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(to_struct_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
