"""Read and write CSV files with headers, including exports of the five clinical tables."""

import json
import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from wardline.functions.columns import named, quoted
from wardline.functions.csv_text import CSV_OPTIONS
from wardline.functions.numbers import parse_number
from wardline.operators.projection import get_existing_columns
from wardline.schema import EXPORT_FILES, SCHEMAS, Schema
from wardline.session import run_concurrently
from wardline.sources.csv_splits import StrayQuoteError, read_in_blocks
from wardline.sources.files import Location
from wardline.sources.tables import Tables, load_dataset
from wardline.sources.versions import replacing

log = logging.getLogger(__name__)

SPLIT_BYTES = 16 << 20
GZIP_RECORDS = 1_000_000
_MIN_FILES = 8
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_SCHEMA_FILE = "_layout.json"


def read_csv(
    spark: SparkSession,
    path: str,
    layout: Schema | None = None,
    *,
    line_breaks: bool = True,
    split_bytes: float = SPLIT_BYTES,
    order_as: str | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Only empty fields are read as null.

    Columns are matched by header name, in any order. Those in the ``layout`` schema come first, in schema
    order, and are cast to its types; invalid values become null. Other columns remain strings. If the
    column named by ``order_as`` is missing, it is added as a sort key that reflects the source row order.

    Spark reads each multiline CSV file in a single task, so files larger than ``split_bytes`` are first
    split at record boundaries. Multiple files already provide parallelism, so the threshold scales with
    the file count, up to 8x. Files with CRLF line endings are also split, because Spark would normalize
    CRLF inside their fields. ``line_breaks=False`` assumes one record per line and skips this step.
    Gzip files are not splittable, so they are excluded from the size check.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, header=True, multiLine=line_breaks, enforceSchema=False
    )
    columns, projection = raw_df.columns, "*"
    add_sort_key = bool(order_as) and order_as not in columns
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    max_file_bytes = Location(spark, path).largest_file(skip_suffixes=(".gz",))
    too_large = max_file_bytes > split_bytes * min(len(raw_df.inputFiles()), _MIN_FILES)
    if line_breaks and (too_large or _has_crlf_line_endings(spark, path)):
        try:
            raw_df, projection, sort_key = (
                read_in_blocks(spark, path, columns, ordered=add_sort_key),
                "fields.*",
                col("position"),
            )
        except StrayQuoteError as error:
            log.warning(
                "%s has a quote inside an unquoted field, so each file is read by one task",
                error,
            )
    raw_df = raw_df.select(
        projection, *([sort_key.alias(order_as)] if add_sort_key else [])
    )
    return (
        apply_schema(
            raw_df,
            {name: data_type for name, data_type in layout.items() if name in columns},
        )
        if layout
        else raw_df
    )


def apply_schema(raw_df: DataFrame, layout: Schema) -> DataFrame:
    """Cast and reorder string columns by name to match the ``layout`` schema."""

    def cast_column(name: str) -> Column:
        column, data_type = named(name), layout[name]
        if data_type == "bigint":
            # Some exporters write 70 as 70.0 in columns that contain nulls.
            return coalesce(
                column.try_cast(data_type),
                regexp_replace(column, r"\.0*\z", "").try_cast(data_type),
            )
        return (
            parse_number(column)
            if data_type == "double"
            else column.try_cast(data_type)
        )

    typed_columns = (
        cast_column(name).alias(name) for name in get_existing_columns(raw_df, layout)
    )
    return raw_df.select(
        *typed_columns, *(quoted(name) for name in raw_df.columns if name not in layout)
    )


def save_csv(rows: DataFrame, path: str, *, compress: bool = False) -> None:
    """Write CSV files with headers to a new directory. Fails if ``path`` exists.

    ``compress`` enables gzip. Gzip is not splittable, so each file is then capped at ``GZIP_RECORDS`` rows.
    """
    compression_options = (
        {**_FAST_GZIP_OPTIONS, "maxRecordsPerFile": GZIP_RECORDS} if compress else {}
    )
    rows.write.options(**CSV_OPTIONS, **compression_options).csv(path, header=True)


def write_csv(rows: DataFrame, folder: str) -> str:
    """Overwrite the CSV output in ``folder``, add a sidecar schema file, and return ``folder``."""
    with replacing(rows.sparkSession, folder) as path:
        save_csv(rows, path)
        (Location(rows.sparkSession, path) / _SCHEMA_FILE).write_text(
            json.dumps(dict(rows.dtypes))
        )
    return folder


def read_saved_schema(spark: SparkSession, folder: str) -> Schema | None:
    """Return the schema that ``write_csv`` saved in ``folder``, or None if there is none."""
    schema_file = Location(spark, folder) / _SCHEMA_FILE
    return json.loads(schema_file.read_text()) if schema_file.exists() else None


def save_export(
    spark: SparkSession, tables: Tables, folder: str, *, compress: bool = False
) -> None:
    """Write clinical tables to ``folder`` under their export file names, which must not already exist."""
    run_concurrently(
        spark,
        lambda name: save_csv(
            tables[name], f"{folder}/{EXPORT_FILES[name]}", compress=compress
        ),
        tables,
    )


def load_export(
    spark: SparkSession,
    folder: str,
    *,
    line_breaks: bool = True,
    number_results: bool = False,
    whole_files: bool = False,
) -> dict[str, DataFrame]:
    """Load the five clinical tables from a CSV export and apply their schemas. Raises if any file is missing.

    With ``number_results``, a missing ``resultid`` column is derived from the outcome file's row order.
    With ``whole_files``, size-based splitting is disabled. This saves three passes over an export
    whose part files are already small enough for one task each.
    """
    split_options = {"split_bytes": math.inf} if whole_files else {}

    def read_export_table(name: str, path: str) -> DataFrame:
        order_column = (
            "resultid" if number_results and name == "apache_result" else None
        )
        return read_csv(
            spark,
            path,
            SCHEMAS[name],
            line_breaks=line_breaks,
            order_as=order_column,
            **split_options,
        )

    return load_dataset(spark, folder, EXPORT_FILES, read_export_table)


def _has_crlf_line_endings(spark: SparkSession, path: str) -> bool:
    return any(
        header.endswith("\r")
        for (header,) in spark.read.text(path, lineSep="\n").take(1)
    )
