"""Decompose a metric into partner and PIN effects using ridge regression.

Given the PIN effects, each partner's effect depends only on that partner's rows. Spark uses this to eliminate
any number of partners from the normal equations. The reduced system (the Schur complement) has one equation
per PIN, so the exact solution takes a fixed number of passes over the data.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt

from lastleg.operators.cooccurrence import pin_products
from lastleg.operators.joins import join_lookup
from lastleg.sources.scratch import materialize


def partner_effects(df: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Return each partner's number of `observations`, their `total` and the partner's `effect` on `value`.

    The partner and PIN effects jointly minimise the residual sum of squares plus `penalty` times the
    sum of squared effects. Neither `partner_id` nor `pin_code` may be null.
    """
    if penalty <= 0:
        raise ValueError(
            "without a positive penalty the effects of partners and PINs cannot be told apart"
        )
    partner_window = Window.partitionBy("partner_id")
    partner_pin_stats = materialize(
        df.groupBy("partner_id", "pin_code")
        .agg(count("*").alias("observations"), F.sum(value).alias("total"))
        .withColumn("stiffness", F.sum("observations").over(partner_window) + penalty)
        .withColumn(
            "raw_effect", F.sum("total").over(partner_window) / F.col("stiffness")
        )
    )
    residual_sum = F.sum(F.col("total") - F.col("observations") * F.col("pin_effect"))
    return (
        join_lookup(
            partner_pin_stats,
            _solve_pin_effects(partner_pin_stats, penalty),
            ["pin_code"],
        )
        .groupBy("partner_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("total").alias("total"),
            (residual_sum / F.max("stiffness")).alias("effect"),
        )
    )


def _solve_pin_effects(
    partner_pin_stats: DataFrame, penalty: float, tolerance: float = 1e-13
) -> DataFrame:
    """Solve for the PIN effects. The system has only one equation per PIN, so it fits in a single task."""

    def solve_conjugate_gradient(
        pins: pd.DataFrame, pairs: pd.DataFrame
    ) -> pd.DataFrame:
        row_idx, col_idx = (
            pd.Index(pins["pin_code"]).get_indexer(pairs[col])
            for col in ("pin_code", "other_pin")
        )
        diagonal = pins["diagonal"].to_numpy(float)
        products = pairs["product"].to_numpy()
        effects = np.zeros(len(pins))
        residual = pins["constant"].to_numpy()
        direction = residual / diagonal
        norm_sq = residual @ direction
        threshold = norm_sq * tolerance**2
        while norm_sq > threshold:
            matvec = diagonal * direction - np.bincount(
                row_idx, products * direction[col_idx], len(pins)
            )
            step = norm_sq / (direction @ matvec)
            effects = effects + step * direction
            residual = residual - step * matvec
            norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
            direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        return pd.DataFrame({"pin_code": pins["pin_code"], "pin_effect": effects})

    pins = partner_pin_stats.groupBy("pin_code").agg(
        (F.sum("observations") + penalty).alias("diagonal"),
        F.sum(F.col("total") - F.col("observations") * F.col("raw_effect")).alias(
            "constant"
        ),
    )
    pairs = pin_products(partner_pin_stats, F.col("observations") / sqrt("stiffness"))
    equations = pins.groupBy().cogroup(pairs.groupBy())
    return equations.applyInPandas(
        solve_conjugate_gradient, "pin_code bigint, pin_effect double"
    )
