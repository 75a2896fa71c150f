"""Examples of single and chained model stages. Each uses an offline model by default."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, regexp_replace

from wardline.models import offline
from wardline.models.calls import Model
from wardline.operators.outcomes import (
    attach_actual_label,
    is_correct,
    summarize_scores,
)
from wardline.operators.projection import union_by_name
from wardline.operators.replies import format_factors, parse_responses
from wardline.operators.saved_stages import run_checkpointed_stages
from wardline.operators.stages import Stage, apply_stage, run_stages
from wardline.plans.blog import BlogModels
from wardline.plans.features import read_features
from wardline.plans.nutrition import assessment_stage, meal_plan_stage
from wardline.plans.prediction import predict_stays
from wardline.recipes.tables import admissions
from wardline.schema import STAY_ID
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.tables import read_table


def assess_notes(
    spark: SparkSession, data_dir: str, model: Model = offline.TEXT
) -> DataFrame:
    """Generate an assessment of each case note (text to text)."""
    return apply_stage(
        read_table(spark, data_dir, "case_notes"), assessment_stage(model)
    ).select("id", "assessment")


def illustrate_briefs(
    spark: SparkSession, data_dir: str, model: Model = offline.IMAGE_MODEL
) -> DataFrame:
    """Generate an image directly from each brief (text to image)."""
    stage = Stage(
        "image",
        model,
        "text",
        "Draw this.",
        params={"size": "1024x1024"},
        media_type="image/png",
    )
    return apply_stage(read_table(spark, data_dir, "topic_briefs"), stage).select(
        "id", "image"
    )


def read_briefs_aloud(
    spark: SparkSession, data_dir: str, model: Model = offline.SPEECH
) -> DataFrame:
    """Convert each brief to speech. The stage has no instruction, so the brief is the entire prompt."""
    stage = Stage(
        "audio",
        model,
        "text",
        params={"voice": BlogModels.voice},
        media_type="audio/mpeg",
    )
    return apply_stage(read_table(spark, data_dir, "topic_briefs"), stage).select(
        "id", "audio"
    )


def assess_without_client_line(
    spark: SparkSession, data_dir: str, model: Model = offline.TEXT
) -> DataFrame:
    """Assess notes with a preprocessing hook that redacts client lines from the prompt, leaving ``text`` unchanged."""

    def redact_client_lines(text: Column) -> Column:
        return regexp_replace(text, r"(?dim)^[ \t]*client:.*", "")

    stage = replace(assessment_stage(model), pre_process=redact_client_lines)
    return apply_stage(read_table(spark, data_dir, "case_notes"), stage).select(
        "id", "text", "assessment"
    )


def assess_then_plan(
    spark: SparkSession, data_dir: str, model: Model = offline.TEXT
) -> DataFrame:
    """Chain the assessment and meal plan stages in a single pass, without checkpointing."""
    stages = [assessment_stage(model), meal_plan_stage(model)]
    return run_stages(read_table(spark, data_dir, "case_notes"), stages).select(
        "id", "assessment", "meal_plan"
    )


def blog_with_branches(
    spark: SparkSession, data_dir: str, models: BlogModels = BlogModels()
) -> DataFrame:
    """Run one stage that fans out to two branches in a single pass, without checkpointing."""
    outputs = run_stages(read_table(spark, data_dir, "topic_briefs"), models.stages())
    return outputs.select("id", "blog", "description", "image", "audio")


def saved_nutrition_outputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = offline.TEXT,
) -> DataFrame:
    """Run the nutrition pipeline with a checkpoint table per stage, and return the successful outputs."""
    notes = read_table(spark, data_dir, "case_notes")
    stages = [assessment_stage(model), meal_plan_stage(model)]
    checkpoints = run_checkpointed_stages(
        notes, "id", stages, output or new_scratch_folder(spark, "stages")
    )
    return union_by_name(
        calls.filter(isnull("error")).select("id", lit(name).alias("stage"), "output")
        for name, calls in checkpoints.items()
    )


def predict_every_stay(
    spark: SparkSession, data_dir: str, model: Model = offline.MORTALITY_RULE_MODEL
) -> DataFrame:
    """Predict the outcome of every stay in the feature table, whether or not it was requested."""
    return predict_stays(read_features(spark, data_dir), model).select(
        STAY_ID, "predicted", "key_factors"
    )


def score_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row of the response log and include the key factors the model cited."""
    responses = read_table(spark, data_dir, "model_replies")
    predictions = parse_responses(responses).select(
        "reply_id", STAY_ID, "predicted", format_factors().alias("key_factors")
    )
    scored = attach_actual_label(predictions, admissions(spark, data_dir))
    return scored.select(
        "reply_id",
        STAY_ID,
        "predicted",
        "actual",
        is_correct().alias("correct"),
        "key_factors",
    )


def model_report_card(
    spark: SparkSession, data_dir: str, model: Model = offline.MORTALITY_RULE_MODEL
) -> DataFrame:
    """Compute a model's confusion matrix and accuracy over all stays."""
    return summarize_scores(predict_stays(read_features(spark, data_dir), model))
