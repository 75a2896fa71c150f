"""Scratch storage in the cluster's shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardline.session import default_settings
from wardline.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files aren't needed once a table is written, but would otherwise remain until garbage collection.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SaveFn = Callable[[DataFrame], DataFrame]

_WORKSPACES: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application exits."""
    return (_get_workspace(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}").path


def materialize(df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    ``split_by`` partitions the output by those columns to enable partition pruning.
    """
    path = new_scratch_folder(df.sparkSession, "rows")
    df.write.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_union(spark: SparkSession, dfs: Iterable[DataFrame]) -> DataFrame:
    """Sequentially materialize one or more DataFrames with the same schema into a single table."""
    path = new_scratch_folder(spark, "rows")
    for df in dfs:
        df.write.parquet(path, mode="append")
    return spark.read.parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a variant of ``materialize`` whose tables are deleted when the context exits."""
    with _get_workspace(spark).passing_child("interim") as temp_dir:

        def save(df: DataFrame) -> DataFrame:
            path = (temp_dir / uuid.uuid4().hex).path
            with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONFIG):
                df.write.parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)

        yield save


def _get_workspace(spark: SparkSession) -> Location:
    """Return the scratch directory, cached per application because each micro-batch gets a new session object."""
    cache_key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if cache_key not in _WORKSPACES:
        _WORKSPACES[cache_key] = Location(spark, cache_key[1]).temporary_child().path
    return Location(spark, _WORKSPACES[cache_key])
