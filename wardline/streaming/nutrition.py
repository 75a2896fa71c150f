"""Generate meal plans from a stream of case notes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from wardline.models.calls import CallLimits, Model
from wardline.plans.nutrition import plan_meals
from wardline.streaming.runtime import StreamJob, append_to_files


def serve_meal_plans(
    notes: DataFrame,
    assessor: Model,
    planner: Model,
    output: str,
    every: str | None = None,
    limits: CallLimits = CallLimits(),
) -> StreamJob:
    """Write one result per note to ``status=planned``, or to ``status=set_aside`` with a failure reason.

    Both are partitions of the same table, so a single commit determines each note's status.
    """
    error_message = concat(
        "failed_stage",
        lit(" failed: "),
        coalesce("assessment_error", "meal_plan_error"),
    )
    reason = when(isnull("text"), "the note has no text").otherwise(error_message)
    plans_df = plan_meals(notes, assessor, planner, limits)
    results_df = plans_df.select(
        "id", "assessment", "meal_plan", reason.alias("reason")
    )
    status = when(isnull("reason"), "planned").otherwise("set_aside")
    job = append_to_files(
        results_df.withColumn("status", status), output, every, split_by=["status"]
    )
    return StreamJob(
        job.query,
        lambda: job.read().filter(col("status") == "planned").drop("reason", "status"),
    )
