"""Score logged model responses against actual stay outcomes.

Ground truth always comes from the requested stay, regardless of any id in the response.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim, when

from wardline.functions.columns import safe_divide
from wardline.functions.text import ascii_lower
from wardline.operators.bootstrap import bootstrap_proportion
from wardline.operators.dedup import keep_last
from wardline.operators.features import build_stay_records
from wardline.operators.outcomes import attach_actual_label, is_expired, is_correct
from wardline.operators.replies import parse_responses
from wardline.schema import EXPIRED, STAY_ID, SURVIVED, UNKNOWN
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.stored import StoredTable
from wardline.sources.tables import load_tables, read_table


def score_responses(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Return each distinct response with its ``predicted`` and ``actual`` labels and a ``correct`` flag."""
    predictions = (
        parse_responses(responses)
        .select("reply_id", "model", STAY_ID, "predicted")
        .distinct()
    )
    scored = attach_actual_label(predictions, records)
    return scored.select(*predictions.columns, "actual", is_correct().alias("correct"))


def score_stays(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Return one record per known stay and model, with total (``trials``) and correct (``hits``) response counts.

    Responses are aggregated before the join, so a frequently requested stay can't cause skew.
    """
    predictions = (
        parse_responses(responses)
        .select("reply_id", "model", STAY_ID, "predicted")
        .distinct()
    )
    counts = predictions.groupBy(STAY_ID, "model").agg(
        count("*").alias("trials"),
        count_if(col("predicted") == EXPIRED).alias("said_expired"),
        count_if(col("predicted") == SURVIVED).alias("said_survived"),
    )
    hits = when(is_expired(), col("said_expired")).otherwise(col("said_survived"))
    return records.join(counts, STAY_ID).select(
        *records.columns, "model", "trials", hits.alias("hits")
    )


def reply_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every logged response and write the result."""
    scored = score_responses(*_load_responses_and_records(spark, data_dir))
    return StoredTable(spark, output or new_scratch_folder(spark, "scored")).replace(
        scored
    )


def score_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with each cell's count and share of its actual label."""
    scored = score_responses(*_load_responses_and_records(spark, data_dir))
    # Labels are free text, so a model may have too many cells for a single window partition.
    cells = materialize(
        scored.groupBy("model", "actual", "predicted").agg(count("*").alias("replies"))
    )
    totals = cells.groupBy("model", "actual").agg(F.sum("replies").alias("total"))
    return cells.join(totals, ["model", "actual"]).select(
        *cells.columns, safe_divide("replies", "total").alias("share")
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, sensitivity and specificity from its latest response per request."""
    responses, records = _load_responses_and_records(spark, data_dir)
    parsed = parse_responses(responses).select(
        "request_id", "model", "replied_at", "reply_id", STAY_ID, "predicted"
    )
    latest_predictions = keep_last(
        parsed, ["request_id", "model"], ["replied_at", "reply_id"]
    )
    actual = col("actual")

    def compute_accuracy(condition: Column) -> Column:
        return safe_divide(count_if(condition & is_correct()), count_if(condition))

    by_model = attach_actual_label(latest_predictions, records).groupBy("model")
    return by_model.agg(
        count("*").alias("answers"),
        count_if(actual == UNKNOWN).alias("unknown_truth"),
        compute_accuracy(actual != UNKNOWN).alias("accuracy"),
        compute_accuracy(actual == EXPIRED).alias("sensitivity"),
        compute_accuracy(actual == SURVIVED).alias("specificity"),
    )


def accuracy_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy by gender and age band, alongside its overall accuracy."""
    gender = ascii_lower(trim("gender"))
    age = col("age")
    gender_group = when(gender.isin("female", "male"), gender).otherwise("other")
    age_band = (
        when(age < 45, "under_45")
        .when(age < 65, "45_to_64")
        .when(age < 80, "65_to_79")
        .when(age >= 80, "80_plus")
        .otherwise("unknown")
    )
    stays = score_stays(*_load_responses_and_records(spark, data_dir))
    subgroup_counts = stays.groupBy(
        "model", gender_group.alias("gender_group"), age_band.alias("age_band")
    ).agg(F.sum("trials").alias("replies"), F.sum("hits").alias("hits"))
    model_window = Window.partitionBy("model")
    return subgroup_counts.withColumns(
        {
            "accuracy": safe_divide("hits", "replies"),
            "overall_accuracy": safe_divide(
                F.sum("hits").over(model_window), F.sum("replies").over(model_window)
            ),
        }
    ).drop("hits")


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's accuracy, resampling stays with all their responses."""
    stays = score_stays(*_load_responses_and_records(spark, data_dir))
    return bootstrap_proportion(stays, "model").withColumnsRenamed(
        {"clusters": "stays", "share": "accuracy"}
    )


def _load_responses_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = load_tables(spark, data_dir, ["patient", "apache_result"])
    return read_table(spark, data_dir, "model_replies"), build_stay_records(tables)
