"""Dispatch territories: groups of PINs that are served by the same partners.

The log is aggregated into a graph with one node per PIN, so graph size depends on the number of PINs rather than
the number of events. Community detection is seeded with the existing zones and processes cities in parallel.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from lastleg.functions.status import has_status
from lastleg.functions.text import is_not_blank
from lastleg.operators.communities import improve_communities
from lastleg.operators.cooccurrence import pin_products
from lastleg.operators.events import with_status
from lastleg.schema import Status
from lastleg.sources.scratch import materialize


def served_pins(events: DataFrame) -> DataFrame:
    """Count the distinct `orders` that each partner delivered in each PIN."""
    return (
        with_status(events)
        .filter(
            has_status(Status.Delivered)
            & is_not_blank("partner_id")
            & col("pin_code").isNotNull()
        )
        .groupBy("partner_id", "pin_code")
        .agg(count_distinct("order_id").alias("orders"))
    )


def service_territories(
    events: DataFrame, areas: DataFrame, resolution: float = 4, min_orders: int = 2
) -> DataFrame:
    """Return each served PIN's partner count, weighted degree and territory ID (the territory's smallest PIN).

    A partner serves a PIN after delivering `min_orders` there, and an edge's weight is the number of partners
    serving both PINs. Modularity is at least that of the existing zones, and moving a single PIN cannot improve it.
    """
    cooccurrences = pin_products(
        served_pins(events).filter(col("orders") >= min_orders), lit(1)
    )
    pin_pairs = materialize(
        cooccurrences.select(
            "pin_code", "other_pin", col("product").cast("long").alias("partners")
        )
    )
    is_edge = col("pin_code") != col("other_pin")
    pins = pin_pairs.groupBy("pin_code").agg(
        F.max("partners").alias("partners"),
        F.sum(when(is_edge, col("partners")).otherwise(0)).alias("link_weight"),
    )
    edges = pin_pairs.filter(is_edge).toDF("node", "other", "weight")
    territories = improve_communities(
        _initial_communities(pins, edges, areas), edges, resolution
    )
    return pins.join(
        territories.selectExpr("node AS pin_code", "community AS territory_id"),
        "pin_code",
    )


def _initial_communities(
    pins: DataFrame, edges: DataFrame, areas: DataFrame
) -> DataFrame:
    """Seed one community per zone, and a singleton community for each PIN without a zone.

    A PIN missing from `areas` starts in the city of its most strongly connected listed neighbor.
    """
    closest_cities = (
        edges.join(areas, col("other") == col("pin_code"))
        .groupBy(col("node").alias("pin_code"))
        .agg(max_by("city_name", struct("weight", "other")).alias("closest_city"))
    )
    zone_window = Window.partitionBy(
        "district", "zone_name", when(col("zone_name").isNull(), col("pin_code"))
    )
    return (
        pins.join(areas, "pin_code", "left")
        .join(closest_cities, "pin_code", "left")
        .withColumn("district", xxhash64(coalesce("city_name", "closest_city")))
        .withColumn("community", F.min("pin_code").over(zone_window))
        .withColumnsRenamed({"pin_code": "node", "link_weight": "degree"})
    )
