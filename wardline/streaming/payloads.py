"""Ingest a stream of JSON responses from another site."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from wardline.operators.dedup import keep_last
from wardline.operators.payloads import explode_records
from wardline.schema import FEATURE_SCHEMA, STAY_ID
from wardline.sources.stored import StoredTable
from wardline.streaming.runtime import StreamJob, for_each_batch, on_cached_batch


def take_in_payloads(
    payloads: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert the latest record for each stay into ``output/records``.

    The latest record is the stay's first record in its highest ``payload_id``, regardless of arrival order.
    Payloads without records are quarantined in ``output/set_aside``.
    """
    records_table = StoredTable(
        payloads.sparkSession, f"{output}/records", [STAY_ID], prune=True
    )
    quarantine_table = StoredTable(
        payloads.sparkSession, f"{output}/set_aside", prune=True
    )
    has_no_records = isnull("position")

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_last(df, [STAY_ID], ["payload_id", -col("position")])

    @on_cached_batch
    def merge_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.write(
            batch_df.filter(has_no_records).select(*payloads.columns), label
        )
        records_table.merge(
            batch_df.filter(isnotnull(STAY_ID)).select(
                *FEATURE_SCHEMA, "payload_id", "position"
            ),
            get_latest_records,
            label,
        )

    records_df = explode_records(payloads, FEATURE_SCHEMA, keep_empty=True)
    records_df = records_df.withColumn("payload", when(has_no_records, col("payload")))
    return StreamJob(
        for_each_batch(records_df, merge_batch, output, every),
        lambda: records_table.read().drop("position"),
    )
