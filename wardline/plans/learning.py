"""Statistical models of mortality and length of stay, as baselines for the language models."""

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    lower,
    percentile_approx,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from wardline.functions.columns import safe_divide
from wardline.operators.linear_model import LinearModel, fit_and_save
from wardline.operators.logistic import fit_logistic, logistic
from wardline.operators.outcomes import label
from wardline.operators.scaling import z_scores
from wardline.plans.features import read_features
from wardline.plans.scoring import score_stays
from wardline.schema import (
    PLAUSIBLE_RANGES,
    CRITICAL_LABS,
    EXPIRED_FLAG,
    MORTALITY,
    STAY_ID,
    LENGTH_OF_STAY,
)
from wardline.sources.scratch import materialize, new_scratch_folder
from wardline.sources.tables import read_table, create_small_table

log = logging.getLogger(__name__)

ODDS_FEATURES = (
    "age",
    "lab_count",
    "has_lactate",
    "heartrate_mean",
    "systemicsystolic_mean",
    "temperature_mean",
)

# Cap the argument to exp() to avoid overflowing a double.
_LARGEST_EXPONENT = 709.0


def clinical_terms() -> dict[str, list[Column]]:
    """Encode each non-outcome feature as a list of non-null linear model terms.

    Scaling uses fixed clinical ranges rather than dataset statistics, so no information leaks
    from the test set. Values outside the plausible range are treated as missing.
    """
    terms = {}
    for name, (lower_bound, typical, upper_bound) in PLAUSIBLE_RANGES.items():
        value = col(name)
        scaled = when(
            value.between(lower_bound, upper_bound),
            (value - typical) / ((upper_bound - lower_bound) / 10),
        )
        terms[name] = [coalesce(scaled, lit(0.0)), scaled.isNull()]
    terms["lab_count"] = [log1p(coalesce("lab_count", lit(0))), isnull("lab_count")]
    terms["gender"] = [lower(trim("gender")).eqNullSafe("female")]
    return terms | {
        f"has_{keyword}": [col(f"has_{keyword}")] for keyword in CRITICAL_LABS
    }


def data_role(is_labelled: Column) -> Column:
    """Assign labelled stays to ``test`` if their ID is divisible by five, otherwise to ``train``."""
    is_test = col(STAY_ID) % 5 == 0
    return when(is_labelled, when(is_test, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def mortality_logistic_fit(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression and return each feature's mortality odds ratio per standard deviation.

    The fit minimises the mean logistic loss plus ``penalty`` times the squared coefficients (L2
    regularisation). The result is empty unless both classes are present.
    """
    labelled_df = materialize(
        read_features(spark, data_dir)
        .filter(isnotnull(MORTALITY))
        .select(EXPIRED_FLAG, *ODDS_FEATURES)
    )
    stay_count, death_count = labelled_df.agg(
        count("*"), count_if(EXPIRED_FLAG)
    ).first()
    has_both_classes = 0 < death_count < stay_count
    weights = (
        fit_logistic(
            labelled_df,
            col(EXPIRED_FLAG),
            z_scores(labelled_df, ODDS_FEATURES),
            penalty,
        )
        if has_both_classes
        else []
    )
    rows = [
        (term, math.exp(weight), stay_count)
        for term, weight in zip([*ODDS_FEATURES, "intercept"], weights)
    ]
    return create_small_table(
        spark, rows, {"term": "string", "odds_ratio": "double", "stays": "bigint"}
    )


def mortality_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a mortality risk model on the non-outcome features, save it and score every stay."""
    scored_df, _ = _train_risk_model(spark, data_dir, output)
    log.info("Mortality risk on the test stays: %s", evaluate_risk_model(scored_df))
    return scored_df.select(STAY_ID, "data_role", EXPIRED_FLAG, "risk")


def risk_key_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three factors in each stay's risk score, plus a ``reply`` in the LLM's JSON format.

    Features are ranked by their contribution toward the predicted class, relative to the average
    training stay.
    """
    scored_df, model = _train_risk_model(spark, data_dir, output)
    is_high_risk = col("risk") > 0.5
    factors = array().cast("array<string>")
    if model:
        effects = model.effects(scored_df.filter(col("data_role") == "train"))
        # The sort is ascending, so make effects that support the prediction negative to rank them first.
        sign = when(is_high_risk, -1).otherwise(1)
        sort_keys = transform(array(*effects.values()), lambda effect: effect * sign)
        named_effects = arrays_zip(
            sort_keys.alias("against"), lit(list(effects)).alias("name")
        )
        factors = F.slice(sort_array(named_effects), 1, 3)["name"]
    explanations_df = scored_df.select(
        STAY_ID,
        "risk",
        label(is_high_risk).alias("prediction"),
        factors.alias("key_factors"),
    )
    reply = to_json(
        struct(col(STAY_ID).alias("patient_id"), "prediction", "key_factors")
    )
    return explanations_df.withColumn("reply", reply)


def models_against_baselines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each LLM's accuracy with the risk model and a baseline that always predicts survival.

    All three are evaluated on the same samples: the LLM's responses for stays in the test set.
    """
    scored_df, _ = _train_risk_model(spark, data_dir, output)
    stay_scores_df = score_stays(
        read_table(spark, data_dir, "model_replies"),
        scored_df.filter(col("data_role") == "test"),
    )

    def compute_accuracy(predicts_death: Column) -> Column:
        return safe_divide(
            F.sum(
                when(predicts_death == col(EXPIRED_FLAG), col("trials")).otherwise(0)
            ),
            F.sum("trials"),
        )

    return stay_scores_df.groupBy("model").agg(
        count("*").alias("stays"),
        F.sum("trials").alias("replies"),
        safe_divide(F.sum("hits"), F.sum("trials")).alias("accuracy"),
        compute_accuracy(col("risk") > 0.5).alias("risk_score_accuracy"),
        compute_accuracy(lit(False)).alias("always_survived_accuracy"),
    )


def length_of_stay_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a length-of-stay model on the non-outcome features, save it and score every stay.

    The model is a linear regression on log-transformed days, so it predicts the typical stay and
    is less sensitive to a few very long ones.
    """
    stays_df = materialize(
        read_features(spark, data_dir).withColumn(
            "data_role", data_role(col(LENGTH_OF_STAY) > 0)
        )
    )
    train_df = stays_df.filter(col("data_role") == "train")
    model_dir = output or new_scratch_folder(spark, "stay-model")
    model = fit_and_save(
        train_df, clinical_terms(), F.log(LENGTH_OF_STAY), "gaussian", model_dir
    )
    predicted_days = (
        exp(least(model.score(), lit(_LARGEST_EXPONENT)))
        if model
        else lit(None).cast("double")
    )
    predictions_df = stays_df.select(
        STAY_ID, "data_role", LENGTH_OF_STAY, predicted_days.alias("predicted_days")
    )
    log.info(
        "Length of stay on the test stays: %s",
        evaluate_length_of_stay_model(predictions_df),
    )
    return predictions_df


def evaluate_risk_model(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the stay count, death rate, mean ``risk`` and ROC AUC for the test set."""
    test_df = scored_df.filter(col("data_role") == "test").select(
        col(EXPIRED_FLAG).cast("double").alias("label"), "risk"
    )
    metrics_df = test_df.agg(
        count("*").alias("stays"),
        avg("label").alias("death_rate"),
        avg("risk").alias("mean_risk"),
    )
    metrics = metrics_df.first().asDict()
    has_both_classes = metrics["death_rate"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return metrics | {
        "area_under_roc": evaluator.evaluate(test_df) if has_both_classes else None
    }


def evaluate_length_of_stay_model(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the stay count and the mean and approximate median absolute error, in days, for the test set."""
    abs_error = F.abs(col("predicted_days") - col(LENGTH_OF_STAY))
    metrics_df = predictions_df.filter(col("data_role") == "test").agg(
        count("*").alias("stays"),
        percentile_approx(abs_error, 0.5).alias("median_error"),
        avg(abs_error).alias("mean_error"),
    )
    return metrics_df.first().asDict()


def _train_risk_model(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, LinearModel | None]:
    stays_df = materialize(
        read_features(spark, data_dir).withColumn(
            "data_role", data_role(isnotnull(MORTALITY))
        )
    )
    train_df = stays_df.filter(col("data_role") == "train")
    model_dir = output or new_scratch_folder(spark, "risk-model")
    model = fit_and_save(
        train_df, clinical_terms(), col(EXPIRED_FLAG), "binomial", model_dir
    )
    return (
        stays_df.withColumn("risk", logistic(model.score()) if model else lit(0.5)),
        model,
    )
