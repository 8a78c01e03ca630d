"""Regression models fitted with Spark ML and applied as plain column expressions.

Each function returns the prediction as an expression over ``features``, or null if there are too
few rows or the label is constant. A small ridge penalty keeps the fit well defined when features
are constant or collinear.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, expr, lit

from streetpulse.workspace import cached

_RIDGE_PENALTY = 1e-3

# Round for reproducibility: further digits depend on the order of summation across tasks.
_DECIMALS = 6


def fit_linear(df: DataFrame, label: Column, features: Sequence[Column]) -> Column:
    """Fit a linear regression and return the least-squares prediction of ``label``."""
    return F.round(_linear_predictor(df, label, features, "gaussian"), _DECIMALS)


def fit_logistic(df: DataFrame, label: Column, features: Sequence[Column]) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true."""
    log_odds = _linear_predictor(df, label, features, "binomial")
    return F.round(1 / (1 + exp(-log_odds)), _DECIMALS)


def _linear_predictor(
    df: DataFrame, label: Column, features: Sequence[Column], family: str
) -> Column:
    numeric_features = [feature.cast("double") for feature in features]
    training_df = df.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*numeric_features)).alias("features"),
    )
    with cached(training_df):
        is_trainable = f"count(*) > {len(features)} AND min(label) < max(label)"
        if not training_df.agg(expr(is_trainable)).first()[0]:
            return lit(None).cast("double")
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, tol=1e-3
        ).fit(training_df)
    terms = (
        feature * weight
        for feature, weight in zip(numeric_features, model.coefficients.tolist())
    )
    return sum(terms, lit(model.intercept))
