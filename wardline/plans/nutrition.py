"""Two-stage LLM pipeline that generates an assessment from a client's case note, then a meal plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnotnull, isnull

from wardline.functions.text import extract_labelled_value
from wardline.models import offline
from wardline.models.calls import CallLimits, Model
from wardline.operators.saved_stages import run_cached_stage
from wardline.operators.stages import Stage, failed_stages, run_stages
from wardline.sources.scratch import new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import read_table

# Field labels on the intake form.
NOTE_LABELS = (
    "Client",
    "Weight",
    "Health",
    "Current diet",
    "Activity",
    "Allergies",
    "Goals",
    "Preferences",
    "Budget",
)

ASSESSOR_SYSTEM_PROMPT = (
    "You are a dietitian at intake. From a client's note, draw out what bears on their diet: "
    "conditions, eating habits, allergies, goals and tastes, and what to address first."
)
PLANNER_SYSTEM_PROMPT = (
    "You are a dietitian who writes simple meal plans, with breakfast, lunch, dinner and a snack "
    "for each day. Respect every allergy, condition and goal in the assessment."
)


def assessment_stage(model: Model, limits: CallLimits = CallLimits()) -> Stage:
    """Build the stage that generates an ``assessment`` from a note's ``text``."""
    params = {"max_tokens": 1_000}
    return Stage(
        "assessment",
        model,
        "text",
        "Assess this case.",
        ASSESSOR_SYSTEM_PROMPT,
        params,
        limits=limits,
    )


def meal_plan_stage(model: Model, limits: CallLimits = CallLimits()) -> Stage:
    """Build the stage that generates a ``meal_plan`` from an ``assessment``."""
    instruction = "Plan three days of meals."
    params = {"max_tokens": 2_000}
    return Stage(
        "meal_plan",
        model,
        "assessment",
        instruction,
        PLANNER_SYSTEM_PROMPT,
        params,
        limits=limits,
    )


def plan_meals(
    notes_df: DataFrame,
    assessor: Model,
    planner: Model,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Run both stages on batch or streaming notes, adding their outputs, errors and ``failed_stage``."""
    stages = [assessment_stage(assessor, limits), meal_plan_stage(planner, limits)]
    return run_stages(notes_df, stages).withColumn(
        "failed_stage", get(failed_stages(stages), 0)
    )


def run_nutrition_plans(
    notes_df: DataFrame,
    assessor: Model,
    planner: Model,
    output: str,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Write each note's assessment, meal plan and any model call errors to ``output``."""
    plans_df = plan_meals(notes_df.select("id", "text"), assessor, planner, limits)
    return StoredTable(notes_df.sparkSession, output).replace(plans_df.drop("text"))


def nutrition_plan_chain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    assessor: Model = offline.TEXT,
    planner: Model = offline.TEXT,
) -> DataFrame:
    """Generate an assessment and a meal plan for every case note by chaining two models."""
    notes_df = read_table(spark, data_dir, "case_notes")
    plans_df = run_nutrition_plans(
        notes_df, assessor, planner, output or new_scratch_folder(spark, "plans")
    )
    return plans_df.select("id", "assessment", "meal_plan", "failed_stage")


def assessment_reply_cache(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    named_model: tuple[str, Model] = ("offline", offline.TEXT),
) -> DataFrame:
    """Assess all notes with one model call per distinct text. Responses are cached under the model name."""
    model_name, model = named_model
    stage = assessment_stage(model)
    notes_df = read_table(spark, data_dir, "case_notes")
    assessments_df = run_cached_stage(
        notes_df, "id", stage, model_name, output or new_scratch_folder(spark, "cache")
    )
    return assessments_df.select(
        "id", "first_id", "assessment", isnotnull(stage.error).alias("failed")
    )


def case_note_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's nine labelled fields to detect incomplete notes before incurring model costs."""
    fields = {
        label.lower().replace(" ", "_"): extract_labelled_value("text", label)
        for label in NOTE_LABELS
    }
    parsed_df = (
        read_table(spark, data_dir, "case_notes")
        .withColumns(fields)
        .select("id", *fields)
    )
    return parsed_df.withColumn(
        "missing_count", sum(isnull(name).cast("int") for name in fields)
    )
