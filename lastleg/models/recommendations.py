"""Recommend new PINs to partners using item-based collaborative filtering on PIN co-occurrence.

A candidate's score is the conditional probability of serving it given one of the partner's current PINs, averaged
over those PINs with more weight on the ones where the partner has more orders.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from lastleg.operators.cooccurrence import pin_products
from lastleg.operators.events import events_before, order_events
from lastleg.operators.joins import broadcast_if_small
from lastleg.reports.territories import served_pins
from lastleg.sources.scratch import materialize


def recommend_pins(events: DataFrame, cutoff: date, top_n: int = 5) -> DataFrame:
    """Return the `top_n` PINs for each partner, excluding those they served before the cutoff.

    Partners with too few co-occurring PINs fall back to the most popular unserved PINs, with a score of 0.
    """
    served = materialize(served_pins(order_events(events_before(events, cutoff))))
    cooccurrence = materialize(pin_products(served, lit(1)))
    conditional_prob = col("product") / F.max("product").over(
        Window.partitionBy("pin_code")
    )
    neighbours = broadcast_if_small(
        cooccurrence.select("pin_code", "other_pin", conditional_prob.alias("chance"))
    )
    weight = sqrt("orders") / F.sum(sqrt("orders")).over(
        Window.partitionBy("partner_id")
    )
    # The join fans out rows, which are then aggregated within the same partition. An explicit partition count
    # stops adaptive query execution from coalescing partitions based on their small pre-join size.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = (
        served.repartition(num_partitions, "partner_id")
        .withColumn("weight", weight)
        .join(neighbours, "pin_code")
        .groupBy("partner_id", "other_pin")
        .agg(
            # Round so that equal scores tie regardless of floating-point summation order.
            F.round(F.sum(col("weight") * col("chance")), 9).alias("score"),
            bool_or(col("pin_code") == col("other_pin")).alias("is_served"),
        )
        .filter(~col("is_served"))
        .select(
            "partner_id",
            col("other_pin").alias("pin_code"),
            "score",
            lit(0).alias("popularity"),
        )
    )
    candidates = (
        _top_candidates(scored, top_n)
        .unionByName(
            _popular_unserved_pins(served, cooccurrence, top_n),
            allowMissingColumns=True,
        )
        .groupBy("partner_id", "pin_code")
        .agg(F.max("score").alias("score"), F.min("popularity").alias("popularity"))
    )
    return _top_candidates(candidates, top_n).select(
        "partner_id", "place", "pin_code", "score"
    )


def _top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("partner_id").orderBy(
        desc("score"), "popularity", "pin_code"
    )
    return candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def _popular_unserved_pins(
    served: DataFrame, cooccurrence: DataFrame, top_n: int
) -> DataFrame:
    """Return each partner's `top_n` unserved PINs, ranked by partner count.

    Both collected arrays are bounded by the number of PINs.
    """
    pins = cooccurrence.filter(col("pin_code") == col("other_pin"))
    ranking = pins.agg(
        sort_array(collect_list(struct(-col("product"), "pin_code")))["pin_code"]
    ).scalar()
    partner_pins = served.groupBy("partner_id").agg(
        collect_list("pin_code").alias("own")
    )
    unserved = partner_pins.select(
        "partner_id", F.slice(array_except(ranking, "own"), 1, top_n).alias("others")
    )
    exploded = unserved.select(
        "partner_id", posexplode("others").alias("popularity", "pin_code")
    )
    return exploded.withColumn("score", lit(0.0))
