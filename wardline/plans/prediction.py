"""LLM mortality prediction: look up a record, drop its outcome columns, call the model and score the response."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from wardline.functions.csv_text import csv_record
from wardline.functions.text import build_stage_prompt
from wardline.models import offline
from wardline.models.calls import CallLimits, Model
from wardline.operators.joins import lookup_join
from wardline.operators.outcomes import drop_outcomes, is_correct, outcome_label
from wardline.operators.payloads import leak_free_context, with_requested_record
from wardline.operators.projection import require_columns
from wardline.operators.replies import format_factors, parse_responses
from wardline.operators.stages import Stage, apply_stage
from wardline.plans.features import read_features
from wardline.schema import STAY_ID, UNKNOWN
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import read_table
from wardline.sources.versions import register_run

INSTRUCTION = (
    'Predict mortality. Reply as {"patient_id": 0, "prediction": "", "key_factors": []}'
)
SYSTEM_PROMPT = (
    "You judge from the record of an intensive-care stay how it will end. Answer with one JSON "
    "object and nothing else. Its prediction is EXPIRED or SURVIVED, and its patient_id is the "
    "record's patientunitstayid."
)


def prediction_stage(model: Model, limits: CallLimits = CallLimits()) -> Stage:
    """Build the stage that generates a model ``reply`` from a record's ``context``."""
    return Stage(
        "reply",
        model,
        "context",
        INSTRUCTION,
        SYSTEM_PROMPT,
        {"max_tokens": 1_000},
        limits=limits,
    )


def with_context(requests_df: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``context`` (the stay's non-outcome features as CSV) and the ``actual`` label to each request.

    Unmatched stays get a null context, which skips the model call.
    """
    require_columns(features, [STAY_ID])
    context_cols = drop_outcomes(features).columns
    records_df = drop_outcomes(features.withColumn("actual", outcome_label(features)))
    return lookup_join(requests_df, records_df, [STAY_ID]).select(
        *requests_df.columns,
        when(isnotnull("actual"), csv_record(context_cols)).alias("context"),
        coalesce("actual", lit(UNKNOWN)).alias("actual"),
    )


def predict_stays(
    features: DataFrame, model: Model, limits: CallLimits = CallLimits()
) -> DataFrame:
    """Run inference on every stay without a join, returning its ``actual`` label and parsed response."""
    context = csv_record(drop_outcomes(features).columns).alias("context")
    records_df = features.select(
        STAY_ID, outcome_label(features).alias("actual"), context
    )
    return parse_responses(apply_stage(records_df, prediction_stage(model, limits)))


def run_predictions(
    requests_df: DataFrame,
    features: DataFrame,
    model: Model,
    output: str,
    limits: CallLimits = CallLimits(),
    *,
    commits: int = 1,
    retry_failed: bool = False,
) -> DataFrame:
    """Incrementally predict and score requests not yet in ``output``, and return all scored rows.

    Raw responses are written to ``output/replies`` and scored rows to ``output/scored``, both tagged
    with the ``run`` number. Increase ``commits`` for long runs, so an interruption loses only the
    calls since the last commit. Failed calls are stored with their error and scored as ``UNKNOWN``;
    set ``retry_failed`` to retry them. A request is also reprocessed if its prompt, model, system
    prompt or parameters differ from those of the stored response.
    """
    spark = requests_df.sparkSession
    responses_table = StoredTable(spark, f"{output}/replies", ["request_id"])
    scored_table = StoredTable(spark, f"{output}/scored", ["request_id"])
    stage = prediction_stage(model, limits)

    pending_df = with_context(
        requests_df.select("request_id", STAY_ID).distinct(), features
    ).withColumn("digest", stage.digest())
    if responses_table.exists():
        completed_df = (
            responses_table.read().filter(isnull(stage.error))
            if retry_failed
            else responses_table.read()
        )
        pending_df = pending_df.join(
            completed_df, ["request_id", "digest"], "left_anti"
        ).select(pending_df.columns)
    pending_df = pending_df.withColumn("run", lit(register_run(spark, output)))
    for batch_df in _split_into_batches(pending_df, commits):
        responses_table.write(apply_stage(batch_df, stage).drop("context"))

    unscored_df = parse_responses(
        scored_table.missing(responses_table.read(), ["request_id", "run"])
    )
    result_cols = [is_correct().alias("correct"), format_factors().alias("key_factors")]
    scored_table.write(
        unscored_df.select(
            "request_id", STAY_ID, "predicted", "actual", *result_cols, "run"
        )
    )
    return scored_table.read()


def predict_from_payloads(
    payloads_df: DataFrame,
    model: Model,
    clean: Callable[[Column], Column] = leak_free_context,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Run inference on JSON payloads and score against the label in the original payload.

    ``clean`` converts the requested record's JSON string to the model input. The model call is
    skipped for rows where it returns null.
    """
    stage = replace(prediction_stage(model, limits), source="record", pre_process=clean)
    predictions_df = parse_responses(
        apply_stage(with_requested_record(payloads_df), stage)
    )
    return predictions_df.select(
        *payloads_df.columns,
        stage.name,
        stage.error,
        "predicted",
        "actual",
        is_correct().alias("correct"),
    )


def run_payload_predictions(
    payloads_df: DataFrame, model: Model, output: str, limits: CallLimits = CallLimits()
) -> DataFrame:
    """Run inference on JSON payloads and save the results, so later reads don't repeat model calls.

    Raw responses and call errors are written to ``output/replies``. Scored rows are written to
    ``output/scored`` and returned, with a ``status`` of ``answered``, ``failed`` or ``no_record``.
    """
    spark = payloads_df.sparkSession
    predictions_df = predict_from_payloads(payloads_df, model, limits=limits)
    responses_df = StoredTable(spark, f"{output}/replies").replace(
        predictions_df.select(
            "payload_id", "patient_id", "reply", "reply_error", "actual"
        )
    )
    status = (
        when(isnotnull("reply"), "answered")
        .when(isnotnull("reply_error"), "failed")
        .otherwise("no_record")
    )
    scored_df = parse_responses(responses_df).withColumns(
        {"status": status, "correct": is_correct()}
    )
    return StoredTable(spark, f"{output}/scored").replace(
        scored_df.select(
            "payload_id",
            "patient_id",
            "status",
            "reply",
            "predicted",
            "key_factors",
            "actual",
            "correct",
        )
    )


def mortality_prediction_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = offline.MORTALITY_RULE_MODEL,
) -> DataFrame:
    """Predict the outcome of every requested stay and score it against the ground truth."""
    requests_df = read_table(spark, data_dir, "prediction_requests")
    output_dir = output or new_scratch_folder(spark, "predictions")
    return run_predictions(
        requests_df, read_features(spark, data_dir), model, output_dir
    ).drop("run")


def payload_prediction_run(
    spark: SparkSession, data_dir: str, model: Model = offline.MORTALITY_RULE_MODEL
) -> DataFrame:
    """Predict the outcome of the requested stay in each raw payload."""
    scored_df = predict_from_payloads(
        read_table(spark, data_dir, "record_payloads"), model
    )
    return scored_df.select("payload_id", "predicted", "actual", "correct")


def payload_prediction_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = offline.RuleBasedMortalityModel(needs_age=True),
) -> DataFrame:
    """Run inference on every raw payload and return the saved responses, key factors and scores."""
    payloads_df = read_table(spark, data_dir, "record_payloads")
    return run_payload_predictions(
        payloads_df, model, output or new_scratch_folder(spark, "payload-predictions")
    )


def prediction_prompts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one prompt per stay for batch submission to a model."""
    records_df = drop_outcomes(read_features(spark, data_dir))
    prompts_df = records_df.select(
        STAY_ID,
        lit(",".join(records_df.columns)).alias("header"),
        sum(isnull(name).cast("int") for name in records_df.columns).alias(
            "empty_fields"
        ),
        build_stage_prompt(INSTRUCTION, csv_record(records_df.columns)).alias("prompt"),
    )
    return StoredTable(spark, output or new_scratch_folder(spark, "prompts")).replace(
        prompts_df
    )


def _split_into_batches(requests_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition requests by ID into ``num_batches`` batches of roughly equal size."""
    if num_batches == 1:
        return [requests_df]
    partitioned_df = materialize(
        requests_df.withColumn("portion", pmod(xxhash64("request_id"), num_batches)),
        split_by=["portion"],
    )
    return [
        partitioned_df.filter(col("portion") == batch_id).drop("portion")
        for batch_id in range(num_batches)
    ]
