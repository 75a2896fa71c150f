"""Compute features from streams of lab results and vital signs."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from wardline.functions.times import interval, period_index, period_start
from wardline.operators.features import ICU_FEATURE_SPEC
from wardline.operators.summaries import State
from wardline.plans.deliveries import LiveFeatureTable
from wardline.plans.features import TABLE_NAME
from wardline.schema import STAY_ID
from wardline.sources.scratch import SaveFn, interim_tables
from wardline.sources.stored import StoredTable
from wardline.sources.tables import Tables
from wardline.streaming.runtime import (
    StreamJob,
    for_each_batch,
    on_cached_batch,
    upsert_to_table,
)

_WINDOW_KEY = (STAY_ID, "window_start")
_WINDOW_STATE = State(sums={"readings": "bigint"}) + ICU_FEATURE_SPEC.vitals.state


def keep_features_live(
    labs: DataFrame,
    vitals: DataFrame,
    tables: Tables,
    output: str,
    every: str | None = None,
    name: str = TABLE_NAME,
) -> StreamJob:
    """Merge both streams into the feature table for the stays in ``tables``, exposed as temp view ``name``.

    The stored table is the only state, so late rows are never dropped.
    """
    feature_table = LiveFeatureTable(labs.sparkSession, output, prune=True)
    feature_table.admit(tables)
    feature_table.features().createOrReplaceTempView(name)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        feature_table.merge_states(batch_df, label)
        feature_table.features().createOrReplaceTempView(name)

    return StreamJob(
        for_each_batch(
            feature_table.row_states(labs, vitals), merge_batch, output, every
        ),
        feature_table.features,
    )


def track_labs(labs: DataFrame, output: str, every: str | None = None) -> StreamJob:
    """Maintain the lab count, flags and latest observation time per stay, including unregistered stays."""
    lab_spec = ICU_FEATURE_SPEC.labs
    state = lab_spec.state + State(maxima={"last_observed_at": "timestamp_ntz"})
    states_df = lab_spec.row_states(
        labs.filter(isnotnull(STAY_ID)),
        [STAY_ID, col("observed_at").alias("last_observed_at")],
    )
    table = StoredTable(labs.sparkSession, output, [STAY_ID], prune=True)
    return StreamJob(
        upsert_to_table(state.merge(states_df, [STAY_ID]), table, every), table.read
    )


def summarize_vitals(
    vitals: DataFrame,
    output: str,
    every: str | None = None,
    window: timedelta = timedelta(hours=6),
    max_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Deduplicate vital signs and aggregate them by stay and ``window`` into ``output/windows``.

    Rows with a null stay ID or observation time, or received more than ``max_delay`` after observation,
    are deduplicated and quarantined in ``output/set_aside`` with a reason. All other rows are aggregated.

    All seen IDs are stored, so deduplication is independent of arrival order. Duplicates share ``received_at``,
    so each batch reads only the stored IDs in its time range. A state store would need an entry per reading,
    at several times the cost, and shuffle all duplicates of a row to one task. Each batch's files are read once.

    During deduplication, a task holds the distinct readings of its input split or shuffle partition. For large
    batches, set ``spark.sql.files.maxPartitionBytes`` to about 8 MB and use one partition per split.
    """
    spark = vitals.sparkSession
    windows_table = StoredTable(spark, f"{output}/windows", _WINDOW_KEY, prune=True)
    quarantine_table, seen_ids_table = (
        StoredTable(spark, f"{output}/{name}", prune=True)
        for name in ("set_aside", "seen_ids")
    )
    reject_reason = (
        when(isnull(STAY_ID), "no_stay")
        .when(isnull("observed_at"), "no_time")
        .when(col("received_at") > col("observed_at") + interval(max_delay), "late")
    )
    window_cols = [
        STAY_ID,
        period_start("observed_at", window).alias("window_start"),
        lit(1).alias("readings"),
    ]
    received_hour = period_index("received_at", timedelta(hours=1)).alias("hour")

    def drop_seen_rows(df: DataFrame, save: SaveFn) -> DataFrame:
        batch_ids = df.select("vitalid", received_hour)
        batch_count, min_hour, max_hour, min_id, max_id = batch_ids.agg(
            count("*"), F.min("hour"), F.max("hour"), F.min("vitalid"), F.max("vitalid")
        ).first()
        seen_ids = seen_ids_table.read().filter(
            col("hour").between(min_hour, max_hour)
            & col("vitalid").between(min_id, max_id)
        )
        if not (seen_count := seen_ids.count()):
            return df
        # Materialize the IDs so Spark knows their size and can broadcast a small set to avoid a shuffle.
        larger_df, smaller_df = (
            (batch_ids, save(seen_ids))
            if seen_count < batch_count
            else (seen_ids, batch_ids)
        )
        duplicate_ids = save(
            larger_df.join(smaller_df, "vitalid", "left_semi").select("vitalid")
        )
        return df.join(duplicate_ids, "vitalid", "left_anti")

    @partial(on_cached_batch, drain=False)
    def process_batch(batch_df: DataFrame, label: str) -> None:
        with interim_tables(spark) as save:
            new_df = (
                drop_seen_rows(batch_df, save) if seen_ids_table.exists() else batch_df
            )
            quarantine_table.write(
                new_df.withColumn("reason", reject_reason).dropna(subset="reason"),
                label,
            )
            states_df = ICU_FEATURE_SPEC.vitals.row_states(
                new_df.filter(reject_reason.isNull()), window_cols
            )
            windows_table.merge(
                states_df, lambda df: _WINDOW_STATE.merge(df, _WINDOW_KEY), label
            )
            # Write the IDs last so a replayed batch doesn't treat its own rows as duplicates.
            seen_ids_table.write(new_df.select("vitalid", received_hour), label)

    query = for_each_batch(
        vitals,
        lambda batch_df, label: process_batch(batch_df.distinct(), label),
        output,
        every,
    )
    return StreamJob(query, lambda: read_vitals_windows(spark, output))


def read_vitals_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the reading count, means and maxima for each stay and window."""
    windows_df = StoredTable(spark, f"{output}/windows").read()
    return windows_df.select(
        *_WINDOW_KEY, "readings", *ICU_FEATURE_SPEC.vitals.feature_columns()
    )
