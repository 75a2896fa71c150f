"""L2-regularised logistic regression with high-precision, reproducible coefficients."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame, label: Column, features: Sequence[Column], penalty: float
) -> list[float]:
    """Fit a logistic regression on a small feature set and return the coefficients, followed by the intercept.

    The objective is the mean logistic loss plus ``penalty`` times the sum of squared feature coefficients.
    Spark ML's line search stalls at about eight digits of precision, beyond which results depend on row order.
    A final Newton step refines the remaining digits at the cost of one extra aggregation.
    """
    terms = [f"x{index}" for index in range(len(features) + 1)]
    train_df = df.select(label.cast("double"), *features, lit(1.0)).toDF(
        "label", *terms
    )
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-13, maxIter=500
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*terms[:-1])))
    )
    weights = np.append(model.coefficients.toArray(), model.intercept)

    risk = logistic(
        sum(col(term) * weight for term, weight in zip(terms, weights.tolist()))
    )
    gradient_expr = array(*(expr(f"avg((risk - label) * {term})") for term in terms))
    hessian_expr = array(
        *(expr(f"avg(risk * (1 - risk) * ({a} * {b}))") for a in terms for b in terms)
    )
    gradient, hessian = map(
        np.array,
        train_df.withColumn("risk", risk).agg(gradient_expr, hessian_expr).first(),
    )
    ridge = np.diag([2 * penalty] * len(features) + [0.0])
    return (
        weights
        - np.linalg.solve(
            hessian.reshape(ridge.shape) + ridge, gradient + ridge @ weights
        )
    ).tolist()
