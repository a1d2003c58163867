"""Order statuses and the schemas of all input and summary tables."""

from enum import Enum, IntEnum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class Status(IntEnum):
    """Order statuses, spelled as in the log. The first eight form the normal path; the rest are exceptions."""

    PendingAssignment = 1
    Accepted = 2
    HeadingforPickup = 3
    ArrivedatPickup = 4
    PickedUp = 5
    OutforDelivery = 6
    ArrivedatDoorStep = 7
    Delivered = 8
    Dropped = 9
    DelayedatPickup = 10
    DeliveryFailed = 11
    ReturningtoStore = 12
    Returned = 13
    Cancelled = 14


NORMAL_PATH = tuple(status for status in Status if status <= Status.Delivered)
FINAL_STATUSES = (Status.Delivered, Status.Returned, Status.Cancelled)


class Rules(Enum):
    """The rule set used to compute a summary.

    CODED is the legacy calculation, kept for consistency with published figures. It counts an event once for
    every stage that its partner completed, so its status totals are not true counts.
    DOCUMENTED follows the written business rules: every event and stage counts once, in the month in which
    the order first became pending.
    """

    CODED = "coded"
    DOCUMENTED = "documented"


# Maps each status to its total column in the partner summary.
STATUS_TOTALS = {
    Status.PendingAssignment: "total_pending_assignment",
    Status.Accepted: "total_accepted",
    Status.HeadingforPickup: "total_heading_for_pickup",
    Status.ArrivedatPickup: "total_arrived_at_pickup",
    Status.PickedUp: "total_picked_up",
    Status.OutforDelivery: "total_out_for_delivery",
    Status.ArrivedatDoorStep: "total_arrived_at_doorstep",
    Status.Delivered: "total_delivered",
    Status.Dropped: "total_dropped",
    Status.DelayedatPickup: "total_delayed_at_pickup",
    Status.DeliveryFailed: "total_delivery_failed",
    Status.ReturningtoStore: "total_returning_to_store",
    Status.Returned: "total_returned",
    Status.Cancelled: "total_cancelled",
}

# Maximum length in characters of each ID in a data store with fixed-width columns.
ID_WIDTHS = {"requestor_id": 255, "order_id": 255, "partner_id": 100}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()
_MINUTES = DecimalType(10, 2)
_PERCENT = DecimalType(5, 2)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_EVENT_FIELD_TYPES = {
    "requestor_id": _TEXT,
    "order_id": _TEXT,
    "partner_id": _TEXT,
    "pin_code": _LONG,
    "order_status": _TEXT,
    "event_ts": _TIME,
}
EVENT_COLUMNS = tuple(_EVENT_FIELD_TYPES)
EVENT_KEY = ("order_id", "order_status", "event_ts")

EVENTS = _build_schema(**_EVENT_FIELD_TYPES)
FEED = _build_schema(
    arrival_id=_LONG, load_no=_INT, received_at=_TIME, **_EVENT_FIELD_TYPES
)
UPLOAD_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
PIN_AREAS = _build_schema(pin_code=_LONG, zone_name=_TEXT, city_name=_TEXT)
STATUS_CATALOG = _build_schema(
    status_name=_TEXT, status_rank=_INT, is_final=BooleanType()
)
ALLOWED_MOVES = _build_schema(from_status=_TEXT, to_status=_TEXT)

STAGING = _build_schema(**_EVENT_FIELD_TYPES, load_no=_INT, file_name=_TEXT)

PARTNER_KEY = ("pin_code", "partner_id", "month_of_order", "year_of_order")
DELIVERY_STATISTICS = _build_schema(
    pin_code=_LONG,
    partner_id=_TEXT,
    month_of_order=_INT,
    year_of_order=_INT,
    total_orders=_INT,
    **dict.fromkeys(STATUS_TOTALS.values(), _INT),
    time_to_accept=_MINUTES,
    time_to_pickup=_MINUTES,
    time_to_arrive_at_doorstep=_MINUTES,
    time_to_deliver=_MINUTES,
)

REQUESTOR_KEY = ("requestor_id", "month_of_order", "year_of_order")
REQUESTOR_STATISTICS = _build_schema(
    requestor_id=_TEXT,
    month_of_order=_INT,
    year_of_order=_INT,
    total_orders_placed=_INT,
    total_delivered=_INT,
    total_cancelled=_INT,
    total_delivery_failed=_INT,
    cancellation_rate=_PERCENT,
    failure_rate=_PERCENT,
    avg_time_to_deliver=_MINUTES,
    most_used_pin=_LONG,
    most_frequent_partner_id=_TEXT,
)
