"""Predict the risk of order cancellation or delivery failure early enough to intervene."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, struct, when

from lastleg.functions.clock import HOUR, add_seconds, start_of_day
from lastleg.functions.status import has_status, event_time_if_status
from lastleg.functions.text import blank_to_null
from lastleg.models.factors import FactorModel
from lastleg.models.regression import LinkFunction
from lastleg.operators.events import events_before, timed_events, with_status
from lastleg.schema import Status

# Orders more recent than this at the cutoff may not have a final outcome yet, so they are excluded from training.
_LABEL_MATURITY_SECONDS = 2 * HOUR


@dataclass(frozen=True)
class OrderRisk:
    """Risk model for the `mishap` status, using only features from an order's first event with status `moment`."""

    moment: Status
    moment_column: str
    mishap: Status
    mishap_column: str
    counts_earlier_mishaps: bool
    model: FactorModel

    def train(self, events: DataFrame, cutoff: date) -> DataFrame:
        """Train on events before the cutoff."""
        is_label_mature = add_seconds(
            self.moment_column, _LABEL_MATURITY_SECONDS
        ) < start_of_day(cutoff)
        orders = self._orders(events_before(events, cutoff)).filter(is_label_mature)
        return self.model.fit(orders.withColumnRenamed(self.mishap_column, "label"))

    def score(self, events: DataFrame, model: DataFrame, since: date) -> DataFrame:
        """Return the `risk` and observed outcome of each order that first reached `moment` on or after `since`."""
        orders = self._orders(events).filter(
            col(self.moment_column) >= start_of_day(since)
        )
        scored = self.model.predict(orders, model, "risk")
        return scored.select("order_id", self.moment_column, self.mishap_column, "risk")

    def _orders(self, events: DataFrame) -> DataFrame:
        event = struct("event_ts", "partner_id", "pin_code", "requestor_id")
        is_in_label_window = lit(self.counts_earlier_mishaps) | (
            col("mishap_at") >= col("first.event_ts")
        )
        return (
            with_status(timed_events(events))
            .filter(has_status(self.moment, self.mishap))
            .groupBy("order_id")
            .agg(
                F.min(when(has_status(self.moment), event)).alias("first"),
                F.max(event_time_if_status(self.mishap)).alias("mishap_at"),
            )
            .select(
                "order_id",
                col("first.event_ts").alias(self.moment_column),
                (col("mishap_at").isNotNull() & is_in_label_window).alias(
                    self.mishap_column
                ),
                "first.pin_code",
                hour("first.event_ts").alias("hour_of_day"),
                *(
                    blank_to_null(f"first.{name}").alias(name)
                    for name in ("requestor_id", "partner_id")
                ),
            )
        )


CANCELLATION = OrderRisk(
    moment=Status.PendingAssignment,
    moment_column="pending_at",
    mishap=Status.Cancelled,
    mishap_column="was_cancelled",
    counts_earlier_mishaps=True,
    model=FactorModel(
        {"pin_code": 30, "hour_of_day": 100, "requestor_id": 12}, LinkFunction.LOGIT
    ),
)

FAILURE = OrderRisk(
    moment=Status.PickedUp,
    moment_column="picked_up_at",
    mishap=Status.DeliveryFailed,
    mishap_column="did_fail",
    counts_earlier_mishaps=False,
    model=FactorModel(
        {"pin_code": 60, "partner_id": 60, "requestor_id": 12}, LinkFunction.LOGIT
    ),
)
