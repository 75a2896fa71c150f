"""Read and write directories of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.functions.json_text import KEEP_NULLS_OPTIONS
from wardline.sources.versions import replacing


def write_json(rows: DataFrame, folder: str) -> str:
    """Overwrite the JSON output in ``folder``, preserving null fields, and return ``folder``."""
    with replacing(rows.sparkSession, folder) as path:
        rows.write.options(**KEEP_NULLS_OPTIONS).json(path)
    return folder


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records, failing the job on any line that doesn't conform to ``schema``."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
