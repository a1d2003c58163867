"""MLlib linear and logistic regression, returned as plain weights so that scoring is a column expression."""

import math
from collections.abc import Sequence
from enum import Enum

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log

INTERCEPT = "intercept"

# Ridge (L2) penalty, in units of observations. It stabilizes fits on small datasets and is negligible on large ones.
_PENALTY = 2.0


class LinkFunction(Enum):
    """Link between the predicted mean and the linear predictor: identity or logit (log odds)."""

    IDENTITY = LinearRegression
    LOGIT = LogisticRegression

    def to_sum(self, mean: Column) -> Column:
        return log(mean / (1 - mean)) if self is LinkFunction.LOGIT else mean

    def to_mean(self, linear_predictor: Column) -> Column:
        return (
            1 / (1 + exp(-linear_predictor))
            if self is LinkFunction.LOGIT
            else linear_predictor
        )


def fit_weights(
    train_df: DataFrame, features: Sequence[str], link: LinkFunction
) -> dict[str, float]:
    """Fit a regression that predicts `label` and return the feature weights and intercept.

    If the labels are constant or missing, return an intercept-only model with all feature weights set to zero.
    """
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        label = min_label or 0.0
        intercept = (
            math.log((count * label + 1) / (count * (1 - label) + 1))
            if link is LinkFunction.LOGIT
            else label
        )
        return dict.fromkeys(features, 0.0) | {INTERCEPT: intercept}
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = link.value(regParam=_PENALTY / count, tol=1e-4).fit(
        assembled.select("features", "label")
    )
    return dict(zip(features, model.coefficients.toArray().tolist())) | {
        INTERCEPT: model.intercept
    }


def weighted_sum(weights: dict[str, float]) -> Column:
    """Return the linear predictor: the intercept plus each feature times its weight."""
    return sum(
        lit(weight) if name == INTERCEPT else col(name) * weight
        for name, weight in weights.items()
    )
