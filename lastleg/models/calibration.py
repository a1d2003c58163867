"""Calibration checks for a risk model against outcomes observed after training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
)


def reliability_table(
    scored: DataFrame, outcome_column: str, bands: int = 20
) -> DataFrame:
    """Return the predicted and observed rate of a boolean outcome for each `risk` band.

    `flagged_share` is the fraction of all rows in this band or higher, and `caught_share` is the fraction of all
    positives they contain (recall). Together they show the cost and benefit of using that risk as a threshold.
    """
    band = least(floor(col("risk") * bands), lit(bands - 1)) / bands
    band_stats = scored.groupBy(
        lit(outcome_column).alias("outcome"), band.alias("risk_from")
    ).agg(
        count("*").alias("scored"),
        count_if(outcome_column).alias("happened"),
        avg("risk").alias("predicted_share"),
    )
    by_outcome = Window.partitionBy("outcome")
    by_risk_desc = by_outcome.orderBy(desc("risk_from"))
    return band_stats.withColumns(
        {
            "observed_share": col("happened") / col("scored"),
            "flagged_share": F.sum("scored").over(by_risk_desc)
            / F.sum("scored").over(by_outcome),
            "caught_share": try_divide(
                F.sum("happened").over(by_risk_desc), F.sum("happened").over(by_outcome)
            ),
        }
    )
