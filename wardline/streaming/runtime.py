"""Helpers for starting streaming queries and reading their results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardline.functions.columns import to_struct_ddl
from wardline.schema import SCHEMAS
from wardline.session import default_settings
from wardline.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, str], object]

# State grows with the number of stays, so store it on disk rather than in the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Handle to a job's streaming query. ``read`` returns the current contents of its main output table.

    ``finish`` is an optional callback for work that can only run after all input has been processed.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    finish: Callable[[], object] | None = None

    def wait(self) -> "StreamJob":
        """Block until the query terminates, then call ``finish`` if set. Raise the query's error if it failed."""
        self.query.awaitTermination()
        if self.finish:
            self.finish()
        return self


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the schema for ``table_name``."""
    reader = spark.readStream.schema(
        StructType.fromDDL(to_struct_ddl(SCHEMAS[table_name]))
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Use with ``for_each_batch``.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. A row is new if its first-seen and last-seen batch timestamps are equal.
    """
    grouped = df.withColumn("_seen_at", current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("_seen_at") == F.max("_seen_at")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def for_each_batch(
    df: DataFrame, handle: BatchHandler, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Call ``handle(batch_df, label)`` with each micro-batch's new or updated rows.

    A batch replayed after a restart keeps the same label.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handle(batch_df, f"batch-{batch_id}")
    )
    # Update mode doesn't wait for the watermark, so a no-data micro-batch would have nothing to write.
    with default_settings(
        df.sparkSession, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        return _start_query(df.sparkSession, writer, folder, trigger_interval)


def on_cached_batch(handle: BatchHandler, *, drain: bool = True) -> BatchHandler:
    """Cache and fully evaluate each batch for a handler that reads it repeatedly or only partially.

    Use ``drain=False`` to skip the extra pass if the handler always reads the whole batch, even on replay.
    """

    def wrapper(batch_df: DataFrame, label: str) -> None:
        try:
            batch_df.persist()
            if drain:
                _force_evaluation(batch_df)
            handle(batch_df, label)
        finally:
            batch_df.unpersist()

    return wrapper


def upsert_to_table(
    df: DataFrame, table: StoredTable, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows from a streaming aggregation into a keyed table."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if not table.write(batch_df, label):
            _force_evaluation(batch_df)

    return for_each_batch(df, upsert_batch, table.folder, trigger_interval)


def append_to_files(
    df: DataFrame,
    folder: str,
    trigger_interval: str | None,
    split_by: Sequence[str] = (),
) -> StreamJob:
    """Append each row to the Parquet table in ``folder``, exactly once."""
    writer = (
        df.writeStream.format("parquet").partitionBy(*split_by).option("path", folder)
    )
    spark = df.sparkSession
    return StreamJob(
        _start_query(spark, writer, folder, trigger_interval),
        lambda: spark.read.schema(df.schema).parquet(folder),
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with ``trigger_interval`` (e.g. "1 minute"). If unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, ROCKSDB_STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def _force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate the whole batch. Stateful operators require this to commit their state, even on replay."""
    batch_df.write.format("noop").mode("append").save()
