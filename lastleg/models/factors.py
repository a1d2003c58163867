"""Regression on target-encoded categorical factors of any cardinality, such as PIN or requestor.

Each level is encoded by its mean label, shrunk towards the global mean when it has few examples. A regression
then fits one weight per factor. That step uses out-of-fold encodings to avoid leaking an example's own label
into its features.

The model is a single table with the `effect` of each `factor` and `level`. It is joined to the rows being scored
and, unlike MLlib's target encoder, is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64

from lastleg.models.regression import INTERCEPT, LinkFunction, fit_weights
from lastleg.operators.joins import join_lookup
from lastleg.sources.scratch import materialize

_FOLDS = 5


@dataclass(frozen=True)
class FactorModel:
    """A regression model over target-encoded factors.

    `factors` maps each column to its smoothing prior: the example count at which a level's own mean gets half
    the weight.
    """

    factors: dict[str, float]
    link: LinkFunction

    def fit(self, train_df: DataFrame) -> DataFrame:
        """Fit and return the model table. `train_df` must have `order_id`, the factor columns and `label`."""
        fold = pmod(xxhash64("order_id"), lit(_FOLDS)).cast("int")
        train_df = materialize(
            train_df.select(
                *self.factors, fold.alias("fold"), col("label").cast("double")
            )
        )
        global_mean = self._overall_mean(train_df)
        encodings = materialize(self._records(train_df, global_mean))
        encoded = self._with_entries(
            train_df, encodings, [f"without_{fold}" for fold in range(_FOLDS)]
        )
        features = [
            expr(
                f"array({', '.join(f'{factor}_without_{fold}' for fold in range(_FOLDS))})[fold] AS {factor}"
            )
            for factor in self.factors
        ]
        weights = fit_weights(
            materialize(encoded.select("label", *features).fillna(0)),
            list(self.factors),
            self.link,
        )
        effects = encodings.select(
            "factor",
            "level",
            (col("record") * _value_for_factor(weights)).alias("effect"),
        )
        intercept = train_df.sparkSession.range(1).select(
            lit(INTERCEPT), lit(""), lit(weights[INTERCEPT])
        )
        return effects.union(intercept)

    def predict(self, df: DataFrame, model: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as `output_column`. Null and unseen levels have zero effect."""
        intercept = model.filter(col("factor") == INTERCEPT).select("effect").scalar()
        linear_predictor = intercept + sum(
            coalesce(f"{factor}_effect", lit(0.0)) for factor in self.factors
        )
        with_effects = self._with_entries(materialize(df), model, ["effect"])
        return with_effects.select(
            *df.columns, self.link.to_mean(linear_predictor).alias(output_column)
        )

    def _overall_mean(self, train_df: DataFrame) -> float:
        count, total = train_df.agg(
            F.count("*"), coalesce(F.sum("label"), lit(0.0))
        ).first()
        return (
            (total + 1) / (count + 2)
            if self.link is LinkFunction.LOGIT
            else total / max(count, 1)
        )

    def _records(self, train_df: DataFrame, global_mean: float) -> DataFrame:
        """Compute each level's full and out-of-fold encodings, as offsets from the global mean on the link scale."""
        prior = _value_for_factor(self.factors)

        def target_encode(label: Column) -> Column:
            smoothed_mean = (coalesce(F.sum(label), lit(0.0)) + prior * global_mean) / (
                F.count(label) + prior
            )
            return self.link.to_sum(smoothed_mean) - self.link.to_sum(lit(global_mean))

        label, fold = col("label"), col("fold")
        levels = [col(name).cast("string") for name in self.factors]
        return (
            train_df.unpivot(["fold", "label"], levels, "factor", "level")
            .filter(col("level").isNotNull())
            .groupBy("factor", "level")
            .agg(
                target_encode(label).alias("record"),
                *(
                    target_encode(when(fold != k, label)).alias(f"without_{k}")
                    for k in range(_FOLDS)
                ),
            )
        )

    def _with_entries(
        self, df: DataFrame, lookup: DataFrame, columns: list[str]
    ) -> DataFrame:
        """Join `lookup` on each factor's level, adding the given columns as `<factor>_<column>`."""
        for factor in self.factors:
            factor_lookup = lookup.filter(col("factor") == factor).select(
                col("level").try_cast(df.schema[factor].dataType).alias(factor),
                *(col(column).alias(f"{factor}_{column}") for column in columns),
            )
            df = join_lookup(df, factor_lookup, [factor])
        return df


def _value_for_factor(values: dict[str, float]) -> Column:
    return coalesce(
        *(when(col("factor") == factor, value) for factor, value in values.items())
    )
