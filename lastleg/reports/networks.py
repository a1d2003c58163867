"""Graph analysis of the relationships between requestors, partners and PINs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    substr,
    when,
)

from lastleg.functions.clock import MINUTE
from lastleg.functions.status import has_status
from lastleg.functions.text import is_not_blank
from lastleg.operators.components import connected_components
from lastleg.operators.effects import partner_effects
from lastleg.operators.events import apply_per_order, with_status
from lastleg.operators.joins import join_lookup
from lastleg.operators.pagerank import pagerank
from lastleg.operators.stages import RIDE, stage_times
from lastleg.reports.partners import changes_of_partner
from lastleg.schema import Status
from lastleg.sources.scratch import materialize

# Node id prefixes. Requestors sort first, so a component's smallest node is its smallest requestor id.
_REQUESTOR, _PARTNER = "1", "2"


def failure_rings(events: DataFrame, min_orders: int = 2) -> DataFrame:
    """Find connected components (rings) of requestors and partners linked by repeated failed deliveries.

    A requestor and a partner share an edge when they have at least `min_orders` failed orders in common. Each
    ring is identified by its smallest requestor id.
    """
    edges = (
        with_status(events)
        .filter(
            has_status(Status.DeliveryFailed)
            & is_not_blank("requestor_id")
            & is_not_blank("partner_id")
        )
        .groupBy(
            concat(lit(_REQUESTOR), "requestor_id").alias("a"),
            concat(lit(_PARTNER), "partner_id").alias("b"),
        )
        .agg(count_distinct("order_id").alias("orders"))
        .filter(col("orders") >= min_orders)
    )
    members = connected_components(edges.select("a", "b"))
    is_partner = col("node").startswith(_PARTNER)
    component_sizes = members.groupBy("root").agg(
        count_if(~is_partner).alias("ring_requestors"),
        count_if(is_partner).alias("ring_partners"),
    )
    return join_lookup(members, component_sizes, ["root"]).select(
        when(is_partner, "partner").otherwise("requestor").alias("member_kind"),
        substr("node", lit(2)).alias("member_id"),
        substr("root", lit(2)).alias("ring_id"),
        "ring_requestors",
        "ring_partners",
    )


def handover_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each partner's outgoing and incoming handover counts and PageRank in the handover graph."""
    handovers = apply_per_order(events, changes_of_partner)
    edges = handovers.selectExpr(
        "from_partner_id AS source", "to_partner_id AS target", "1 AS weight"
    )
    return pagerank(edges, damping).toDF(
        "partner_id", "given_count", "taken_count", "reliance"
    )


def adjusted_pace(events: DataFrame, penalty: float = 20) -> DataFrame:
    """Compute each partner's mean ride duration, both raw and adjusted to an average PIN.

    Durations are decomposed into a partner effect and a PIN effect. The regularization `penalty` shrinks the
    effects of partners and PINs with few rides towards zero.
    """
    rides = materialize(
        stage_times(events, RIDE)
        .filter(is_not_blank("partner_id") & col("pin_code").isNotNull())
        .select("partner_id", "pin_code", "seconds")
    )
    global_mean = (rides.agg(avg("seconds")).first()[0] or 0.0) / MINUTE
    return partner_effects(
        rides, col("seconds") / MINUTE - global_mean, penalty
    ).select(
        "partner_id",
        col("observations").alias("rides"),
        (global_mean + col("total") / col("observations")).alias("mean_minutes"),
        (global_mean + col("effect")).alias("adjusted_minutes"),
    )
