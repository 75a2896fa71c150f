"""Incrementally update stored predictions as records, model settings and actual outcomes change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from wardline.functions.columns import safe_divide
from wardline.functions.csv_text import csv_record
from wardline.models.calls import CallLimits, Model
from wardline.operators.dedup import keep_first, keep_last
from wardline.operators.joins import filter_by_ids, lookup_join
from wardline.operators.outcomes import is_expired, drop_outcomes, is_correct, label
from wardline.operators.projection import require_columns
from wardline.operators.replies import parse_responses
from wardline.operators.stages import apply_stage
from wardline.plans.prediction import prediction_stage
from wardline.schema import STAY_ID
from wardline.sources.scratch import interim_tables
from wardline.sources.stored import StoredTable
from wardline.sources.versions import register_run


def refresh_predictions(
    features: DataFrame, model: Model, store_dir: str, limits: CallLimits = CallLimits()
) -> DataFrame:
    """Call the model only for stays with no stored response for the same prompt, model, mission and parameters.

    Returns ``store_dir/history``, which logs every call with its ``run``, its ``settings`` and whether
    the prediction ``flipped`` from the stay's previous one. ``store_dir/current`` holds the prediction
    for each stay's current record. A failed call leaves that prediction null and is retried on the next run.
    """
    require_columns(features, [STAY_ID])
    spark = features.sparkSession
    stage = prediction_stage(model, limits)
    history = StoredTable(spark, f"{store_dir}/history")

    def read_successful_calls() -> DataFrame:
        return history.read().filter(isnull(stage.error))

    with interim_tables(spark) as save:
        requests = features.select(
            STAY_ID, csv_record(drop_outcomes(features).columns).alias("context")
        )
        pending = requests = save(requests.withColumn("digest", stage.digest()))
        flipped = lit(False)
        if history.exists():
            previous_predictions = keep_last(
                read_successful_calls().select(STAY_ID, "run", "predicted"),
                [STAY_ID],
                ["run"],
            ).toDF(STAY_ID, "last_run", "before")
            pending = requests.join(
                read_successful_calls(), [STAY_ID, "digest"], "left_anti"
            ).join(previous_predictions, STAY_ID, "left")
            flipped = (
                isnotnull("last_run")
                & isnull(stage.error)
                & ~col("predicted").eqNullSafe(col("before"))
            )
        run_metadata = {
            "run": lit(register_run(spark, store_dir)),
            "flipped": flipped,
            "settings": lit(stage.settings),
        }
        responses = parse_responses(apply_stage(pending, stage)).withColumns(
            run_metadata
        )
        history.write(
            responses.select(
                STAY_ID,
                "run",
                "predicted",
                "flipped",
                "key_factors",
                "reply",
                stage.error,
                "settings",
                "digest",
            )
        )

        current = requests.join(
            read_successful_calls(), [STAY_ID, "digest"], "left"
        ).select(STAY_ID, "run", "predicted", "key_factors")
        StoredTable(spark, f"{store_dir}/current").replace(current)
    return history.read()


class IncrementalScorer:
    """Score stored predictions as actual outcomes arrive, and rescore them when an outcome is superseded.

    A stay's ground truth is its outcome row with the lowest ``resultid`` so far. Only these rows are
    retained from a batch. An interrupted merge can be completed by retrying the same batch.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.truths = StoredTable(spark, f"{store_dir}/truths", [STAY_ID])
        self.verdicts = StoredTable(spark, f"{store_dir}/verdicts", ["reply_id"])
        self.standings = StoredTable(spark, f"{store_dir}/standings")

    def admit(self, responses: DataFrame, patients: DataFrame) -> None:
        """Insert new responses for known stays. They remain pending until their stay has an outcome."""
        predictions = (
            parse_responses(responses)
            .select("reply_id", "model", STAY_ID, "predicted")
            .distinct()
        )
        new_predictions = lookup_join(
            self.verdicts.missing(predictions, ["reply_id"]),
            patients.select(STAY_ID),
            [STAY_ID],
            "left_semi",
        )
        if self.truths.exists():
            new_predictions = lookup_join(
                new_predictions, self.truths.read().select(STAY_ID, "actual"), [STAY_ID]
            )
        else:
            new_predictions = new_predictions.withColumn(
                "actual", lit(None).cast("string")
            )
        self.verdicts.write(
            _score_predictions(
                new_predictions.withColumn("revised_in", lit(None).cast("int"))
            )
        )

    def merge_outcomes(self, results: DataFrame, batch_id: int) -> bool:
        """Upsert a batch of outcome rows and record each model's metrics. Return False if it was already merged."""
        batch_name = f"delivery-{batch_id}"
        if self.standings.has_applied(batch_name):
            return False
        predictions = self.verdicts.read()
        incoming_labels = results.dropna(subset=STAY_ID).select(
            STAY_ID, "resultid", label(is_expired()).alias("actual")
        )
        upserts = keep_first(incoming_labels, [STAY_ID], ["resultid"]).withColumn(
            "delivery", lit(batch_id)
        )
        if self.truths.exists():
            existing_labels = filter_by_ids(
                self.truths.read(), incoming_labels, STAY_ID
            )
            upserts = keep_first(
                upserts.unionByName(existing_labels), [STAY_ID], ["resultid"]
            ).filter(col("delivery") == batch_id)
        self.truths.write(upserts, batch_name)

        updated_labels = (
            self.truths.read()
            .filter(col("delivery") == batch_id)
            .select(STAY_ID, "actual")
        )
        affected = lookup_join(
            predictions.withColumnRenamed("actual", "before"),
            updated_labels,
            [STAY_ID],
            "inner",
        )
        changed = affected.filter(~col("before").eqNullSafe(col("actual")))
        self.verdicts.write(
            _score_predictions(
                changed.withColumn("revised_in", when(isnotnull("before"), batch_id))
            ),
            batch_name,
        )

        metrics = (
            self.verdicts.read()
            .groupBy(lit(batch_id).alias("delivery"), "model")
            .agg(
                count_if(isnull("actual")).alias("pending"),
                count("actual").alias("scored"),
                count_if("correct").alias("correct"),
                count_if(col("revised_in") == batch_id).alias("revised"),
            )
        )
        return self.standings.write(
            metrics.withColumn("accuracy", safe_divide("correct", "scored")), batch_name
        )


def _score_predictions(predictions: DataFrame) -> DataFrame:
    correct = when(isnotnull("actual"), is_correct()).alias("correct")
    return predictions.select(
        "reply_id", "model", STAY_ID, "predicted", "actual", correct, "revised_in"
    )
