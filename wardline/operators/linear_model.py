"""Generalised linear models fitted with Spark ML and scored with native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, lit

from wardline.sources.versions import replacing

# Maps each feature name to the non-null numeric or boolean columns that encode it.
Terms = Mapping[str, Sequence[Column]]

# Enough regularisation to keep coefficients finite when a term is constant or perfectly separates the labels.
_PENALTY = 1e-3
# The trailing digits of a coefficient depend on task completion order. Rounding makes runs reproducible.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, represented as an intercept and per-feature contributions."""

    intercept: float
    contributions: dict[str, Column]

    def score(self) -> Column:
        """Return the linear predictor for each row, without applying a link function."""
        return sum(self.contributions.values(), lit(self.intercept))

    def effects(self, baseline_df: DataFrame) -> dict[str, Column]:
        """Return each feature's contribution relative to its mean contribution in ``baseline_df``."""
        means = baseline_df.agg(*map(avg, self.contributions.values())).first()
        return {
            name: contribution - round(mean, _COEFFICIENT_DECIMALS)
            for (name, contribution), mean in zip(self.contributions.items(), means)
        }


def fit_and_save(
    train_df: DataFrame, terms: Terms, target: Column, family: str, model_dir: str
) -> LinearModel | None:
    """Fit a model, save it to ``model_dir`` and return the reloaded model, or ``None`` if ``train_df`` is empty.

    Iteratively reweighted least squares takes a few passes over the data, and only one for ``gaussian``.
    """
    if train_df.isEmpty():
        return None
    features = array(
        *(term.cast("double") for feature in terms.values() for term in feature)
    )
    examples_df = train_df.select(
        target.cast("double").alias("label"),
        array_to_vector(features).alias("features"),
    )
    model = GeneralizedLinearRegression(family=family, regParam=_PENALTY).fit(
        examples_df
    )
    with replacing(train_df.sparkSession, model_dir) as path:
        model.save(path)
    return load_model(train_df.sparkSession, terms, model_dir)


def load_model(spark: SparkSession, terms: Terms, model_dir: str) -> LinearModel:
    """Load the model last saved to ``model_dir`` by ``fit_and_save``. ``terms`` must match those used in training."""
    model = GeneralizedLinearRegressionModel.load(model_dir)
    if model.numFeatures != sum(map(len, terms.values())):
        raise ValueError(f"The model in {model_dir} was fitted on other terms")
    weights = iter(model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist())
    contributions = {
        name: sum(term.cast("double") * next(weights) for term in feature)
        for name, feature in terms.items()
    }
    return LinearModel(round(model.intercept, _COEFFICIENT_DECIMALS), contributions)
