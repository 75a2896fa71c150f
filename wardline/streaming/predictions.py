"""Serve and monitor mortality predictions from streams of requests and replies.

The static stays table is filtered to each batch's stay IDs before joining. For a small batch this needs
only a scan, whereas an outer join against the full table would shuffle all of it on every batch.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, unix_micros, when

from wardline.functions.columns import safe_divide
from wardline.functions.times import as_utc_timestamp
from wardline.models.calls import CallLimits, Model
from wardline.operators.joins import filter_by_ids, lookup_join
from wardline.operators.outcomes import attach_actual_label, is_correct
from wardline.operators.projection import union_by_name
from wardline.operators.replies import format_factors, parse_responses
from wardline.operators.stages import apply_stage
from wardline.operators.summaries import State
from wardline.plans.prediction import prediction_stage, with_context
from wardline.schema import STAY_ID, UNKNOWN
from wardline.sources.scratch import interim_tables
from wardline.sources.stored import StoredTable
from wardline.streaming.runtime import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    on_cached_batch,
)

_DAY_KEY = ("model", "reply_date")
_DAY_COUNTS = State(
    sums=dict.fromkeys(("replies", "unparsed", "scored", "correct"), "bigint")
)


def serve_predictions(
    requests: DataFrame,
    features: DataFrame,
    model: Model,
    output: str,
    every: str | None = None,
    limits: CallLimits = CallLimits(),
) -> StreamJob:
    """Write one prediction per request, even if the request is late or duplicated.

    ``features`` is read for every batch, so it should be a materialized table rather than a lazy query plan.
    """
    stage = prediction_stage(model, limits)
    predictions_table = StoredTable(requests.sparkSession, output, prune=True)

    @on_cached_batch
    def predict_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = with_context(batch_df, filter_by_ids(features, batch_df, STAY_ID))
        replies_df = parse_responses(apply_stage(enriched_df, stage))
        factors = format_factors().alias("key_factors")
        predictions_table.write(
            replies_df.select(
                "request_id", STAY_ID, "predicted", factors, stage.name, stage.error
            ),
            label,
        )

    deduplicated_df = deduplicate_stream(requests.select("request_id", STAY_ID))
    return StreamJob(
        for_each_batch(deduplicated_df, predict_batch, output, every),
        predictions_table.read,
    )


def score_daily(
    replies: DataFrame, records: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain each model's daily accuracy and parse failure count over deduplicated replies.

    ``records`` holds the stays' outcomes and is read for every batch.
    """
    metrics_table = StoredTable(replies.sparkSession, output, _DAY_KEY, prune=True)

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        totals_df = _DAY_COUNTS.merge(counts_df, _DAY_KEY)
        return totals_df.withColumn("accuracy", safe_divide("correct", "scored"))

    @on_cached_batch
    def merge_batch(batch_df: DataFrame, label: str) -> None:
        has_outcome = col("actual") != UNKNOWN
        counts_df = attach_actual_label(
            batch_df, filter_by_ids(records, batch_df, STAY_ID)
        ).select(
            *_DAY_KEY,
            lit(1).alias("replies"),
            (~col("parsed")).cast("int").alias("unparsed"),
            has_outcome.cast("int").alias("scored"),
            (has_outcome & is_correct()).cast("int").alias("correct"),
        )
        metrics_table.merge(counts_df, aggregate_metrics, label)

    parsed_df = parse_responses(replies).withColumn(
        "reply_date", col("replied_at").cast("date")
    )
    deduplicated_df = deduplicate_stream(
        parsed_df.select("reply_id", *_DAY_KEY, STAY_ID, "parsed", "predicted")
    )
    return StreamJob(
        for_each_batch(deduplicated_df, merge_batch, output, every), metrics_table.read
    )


def match_replies(
    requests: DataFrame,
    replies: DataFrame,
    output: str,
    every: str | None = None,
    timeout: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Upsert one row per request into ``output/waits`` with its earliest reply within ``timeout``, or a timeout flag.

    An unmatched request stays pending (``timed_out`` is null) until the latest reply event time passes its
    deadline or ``StreamJob.wait`` completes. Late data is never dropped: a late request is matched against
    ``output/replies``, and a late-arriving reply timestamped within the deadline updates its request's row.
    """
    spark = requests.sparkSession
    waits_table = StoredTable(spark, f"{output}/waits", ["request_id"], prune=True)
    replies_table = StoredTable(spark, f"{output}/replies", prune=True)
    request_events = requests.select(
        "request_id", _to_unix_micros("requested_at").alias("asked")
    )
    reply_events = replies.select(
        "request_id",
        _to_unix_micros("replied_at").alias("answered"),
        "reply_id",
        "model",
    )
    deadline = col("asked") + timeout // timedelta(microseconds=1)

    def match_batch(batch_df: DataFrame, label: str) -> None:
        replies_table.write(
            batch_df.dropna(subset="answered").select(reply_events.columns), label
        )
        affected_df = batch_df.dropna(subset="asked").select(
            *request_events.columns, lit(True).alias("arrived")
        )
        if waits_table.exists():
            referenced_df = filter_by_ids(
                existing_df := waits_table.read(), batch_df, "request_id"
            )
            affected_df = union_by_name(
                [affected_df, referenced_df, existing_df.filter(isnull("timed_out"))]
            )
        with interim_tables(spark) as save:
            affected_df = save(affected_df)
            (min_request_time,) = affected_df.agg(F.min("asked")).first()
            candidate_replies = replies_table.read().filter(
                col("answered") >= min_request_time
            )
            on_time_reply = when(
                col("answered").between(col("asked"), deadline),
                struct("answered", "reply_id", "model"),
            )
            distinct_requests = affected_df.select(request_events.columns).distinct()
            earliest_replies = (
                lookup_join(
                    candidate_replies, distinct_requests, ["request_id"], "inner"
                )
                .groupBy("request_id")
                .agg(F.min(on_time_reply).alias("best"))
            )
            max_reply_time = candidate_replies.agg(F.max("answered")).scalar()
            results_df = distinct_requests.join(
                earliest_replies, "request_id", "left"
            ).select(
                *request_events.columns,
                "best.reply_id",
                "best.model",
                ((col("best.answered") - col("asked")) / 1e6).alias("wait_seconds"),
                when(isnotnull("best"), False)
                .when(deadline < max_reply_time, True)
                .alias("timed_out"),
            )
            if waits_table.exists():
                results_df = results_df.subtract(
                    affected_df.filter(isnull("arrived")).select(results_df.columns)
                )
            waits_table.write(results_df, label)

    def expire_pending_requests() -> None:
        if waits_table.exists():
            waits_table.write(
                waits_table.read()
                .filter(isnull("timed_out"))
                .withColumn("timed_out", lit(True))
            )

    query = for_each_batch(
        union_by_name([request_events, reply_events]), match_batch, output, every
    )
    return StreamJob(
        query, lambda: waits_table.read().drop("asked"), expire_pending_requests
    )


def _to_unix_micros(timestamp_col: str) -> Column:
    return unix_micros(as_utc_timestamp(timestamp_col))
