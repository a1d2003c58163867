"""Tests against hand-calculated stage metrics and summaries for ten orders, each covering one business rule."""

from datetime import datetime
from decimal import Decimal

import pytest

from lastleg.operators.partner_summary import delivery_statistics
from lastleg.operators.requestor_summary import requestor_statistics, top_requestors
from lastleg.operators.stages import stage_metrics
from lastleg.schema import STATUS_TOTALS, Rules
from tests.builders import Event, event, make_df
from tests.compare import assert_same_rows


def make_order_events(requestor, order_id, pin, day, *steps):
    """Build an order's events from (partner, status, time) steps, using `day` when a time has no date."""
    dated_steps = [
        (partner, status, time if "-" in time else f"{day} {time}")
        for partner, status, time in steps
    ]
    return [
        Event(requestor, order_id, partner, pin, status, datetime.fromisoformat(ts))
        for partner, status, ts in dated_steps
    ]


NORMAL = make_order_events(
    *("R1", "O1", 1, "2025-01-10"),
    ("", "PendingAssignment", "10:00"),
    ("P1", "Accepted", "10:02"),
    ("P1", "HeadingforPickup", "10:03"),
    ("P1", "ArrivedatPickup", "10:08"),
    ("P1", "PickedUp", "10:12"),
    ("P1", "OutforDelivery", "10:13"),
    ("P1", "ArrivedatDoorStep", "10:27"),
    ("P1", "Delivered", "10:30"),
)
CANCELLED_LATE = make_order_events(
    *("R1", "O2", 1, "2025-01-11"),
    ("", "PendingAssignment", "10:00"),
    ("P1", "Accepted", "10:10"),
    ("P1", "DelayedatPickup", "10:20"),
    ("P1", "Cancelled", "10:25"),
)
REASSIGNED = make_order_events(
    *("R1", "O3", 2, "2025-01-12"),
    ("", "PendingAssignment", "09:00"),
    ("P2", "Accepted", "09:01"),
    ("P2", "Dropped", "09:05"),
    ("", "PendingAssignment", "09:06"),
    ("P3", "Accepted", "09:10"),
    ("P3", "PickedUp", "09:21"),
    ("P3", "Delivered", "09:40:01"),
)
OVER_NEW_YEAR = make_order_events(
    *("R2", "O4", 3, "2025-01-01"),
    ("", "PendingAssignment", "2024-12-31 23:50"),
    ("P4", "Accepted", "2024-12-31 23:55"),
    ("P4", "PickedUp", "00:05"),
    ("P4", "Delivered", "00:20"),
)
NEVER_ASSIGNED = make_order_events(
    "R2",
    "O5",
    3,
    "2025-01-15",
    ("", "PendingAssignment", "08:00"),
    ("", "Cancelled", "08:09"),
)
RETURNED = make_order_events(
    *("R2", "O6", 4, "2025-01-16"),
    ("P5", "PendingAssignment", "12:00"),
    (None, "Accepted", "12:01"),
    ("P5", "PickedUp", "12:11"),
    ("P5", "DeliveryFailed", "12:30"),
    ("P5", "ReturningtoStore", "12:31"),
    ("P5", "Returned", "12:50"),
)
DELIVERED_TWICE = make_order_events(
    *("R3", "O7", 5, "2025-01-17"),
    ("", "PendingAssignment", "14:00"),
    ("P7", "Delivered", "14:20"),
    ("P6", "Delivered", "14:50"),
)
DELIVERED_BEFORE_PENDING = make_order_events(
    "R4",
    "O8",
    6,
    "2025-01-31",
    ("P8", "Delivered", "23:55"),
    ("", "PendingAssignment", "2025-02-01 00:05"),
)
WITHOUT_PIN = make_order_events(
    "R5",
    "O9",
    None,
    "2025-01-20",
    ("P9", "accepted", "16:00"),
    ("", "PendingAssignment", "16:00"),
)
WHITESPACE_IDS = [
    *make_order_events(" ", "O10", 7, "2025-01-21", ("", "PendingAssignment", "11:00")),
    *make_order_events(" ", "O10", 8, "2025-01-21", (" ", "Accepted", "11:03")),
]
EVENTS = [
    *(NORMAL + CANCELLED_LATE + REASSIGNED + OVER_NEW_YEAR + NEVER_ASSIGNED + RETURNED),
    *(DELIVERED_TWICE + DELIVERED_BEFORE_PENDING + WITHOUT_PIN + WHITESPACE_IDS),
]


def floats_to_decimals(rows):
    return [
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, EVENTS)


def test_stage_metrics(events):
    expected = [
        ("O1", 1, "P1", 1, 2025, "ACCEPT", 2),
        ("O1", 1, "P1", 1, 2025, "PICKUP", 10),
        ("O1", 1, "P1", 1, 2025, "DOORSTEP", 15),
        ("O1", 1, "P1", 1, 2025, "DELIVER", 30),
        ("O2", 1, "P1", 1, 2025, "ACCEPT", 10),
        ("O3", 2, "P2", 1, 2025, "ACCEPT", 1),
        ("O3", 2, "P3", 1, 2025, "PICKUP", 20),
        ("O3", 2, "P3", 1, 2025, "DELIVER", 40.02),
        ("O4", 3, "P4", 12, 2024, "ACCEPT", 5),
        ("O4", 3, "P4", 12, 2024, "PICKUP", 10),
        ("O4", 3, "P4", 12, 2024, "DELIVER", 30),
        ("O6", 4, "P5", 1, 2025, "PICKUP", 10),
        ("O7", 5, "P7", 1, 2025, "DELIVER", 20),
        ("O9", None, "P9", 1, 2025, "ACCEPT", 0),
        ("O10", 7, " ", 1, 2025, "ACCEPT", 3),
    ]
    assert_same_rows(stage_metrics(events).collect(), floats_to_decimals(expected))


def test_partner_summary_with_coded_rules(events):
    expected = [
        (
            1,
            "P1",
            1,
            2025,
            2,
            0,
            5,
            4,
            4,
            4,
            4,
            4,
            4,
            0,
            1,
            0,
            0,
            0,
            1,
            4.4,
            10,
            15,
            30,
        ),
        (
            2,
            "P2",
            1,
            2025,
            1,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            1,
            None,
            None,
            None,
        ),
        (
            2,
            "P3",
            1,
            2025,
            1,
            0,
            2,
            0,
            0,
            2,
            0,
            0,
            2,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            20,
            None,
            40.02,
        ),
        (
            3,
            "P4",
            12,
            2024,
            1,
            0,
            3,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            5,
            10,
            None,
            30,
        ),
        (
            3,
            "P4",
            1,
            2025,
            1,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
        (
            4,
            "P5",
            1,
            2025,
            1,
            1,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            1,
            1,
            1,
            0,
            None,
            10,
            None,
            None,
        ),
        (
            5,
            "P6",
            1,
            2025,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
        (
            5,
            "P7",
            1,
            2025,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            20,
        ),
        (
            6,
            "P8",
            1,
            2025,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
        (
            None,
            "P9",
            1,
            2025,
            1,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
        (
            8,
            " ",
            1,
            2025,
            1,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
            None,
            None,
        ),
    ]
    assert_same_rows(
        delivery_statistics(events).collect(), floats_to_decimals(expected)
    )


def test_partner_summary_with_documented_rules_counts_events_once_by_anchor_pin_and_month(
    events,
):
    columns = [
        "pin_code",
        "partner_id",
        "month_of_order",
        "total_accepted",
        "total_delivered",
        "time_to_accept",
    ]
    result_df = delivery_statistics(events, Rules.DOCUMENTED).filter(
        "partner_id IN ('P1', 'P4', 'P9', ' ')"
    )
    expected = [
        (1, "P1", 1, 2, 1, 6),
        (3, "P4", 12, 1, 1, 5),
        (None, "P9", 1, 1, 0, 0),
        (7, " ", 1, 1, 0, 3),
    ]
    assert_same_rows(result_df.select(columns).collect(), expected)


def test_requestor_summary_with_coded_rules(events):
    expected = [
        ("R1", 1, 2025, 3, 2, 1, 0, 33.33, 0, 35.01, 1, "P1"),
        ("R2", 12, 2024, 1, 1, 0, 0, 0, 0, 30, 3, "P4"),
        ("R2", 1, 2025, 2, 0, 1, 1, 50, 50, None, 3, None),
        ("R3", 1, 2025, 1, 1, 0, 0, 0, 0, 50, 5, "P7"),
        ("R4", 1, 2025, 1, 1, 0, 0, 0, 0, -10, 6, "P8"),
        ("R5", 1, 2025, 1, 0, 0, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(
        requestor_statistics(events).collect(), floats_to_decimals(expected)
    )


def test_requestor_summary_with_documented_rules_uses_first_delivery_after_anchor(
    events,
):
    result_df = requestor_statistics(events, Rules.DOCUMENTED).filter(
        "requestor_id IN ('R3', 'R4')"
    )
    rows = result_df.select(
        "requestor_id", "month_of_order", "avg_time_to_deliver"
    ).collect()
    assert_same_rows(rows, [("R3", 1, 20), ("R4", 2, None)])


def test_top_requestors_are_sorted_by_order_count_descending(events):
    top_rows = top_requestors(requestor_statistics(events), count=4).collect()
    assert [(row.requestor_id, row.month_of_order) for row in top_rows] == [
        ("R1", 1),
        ("R2", 1),
        ("R2", 12),
        ("R3", 1),
    ]


def test_duplicate_events_double_only_status_totals(spark, events):
    duplicated_df = make_df(spark, EVENTS * 2)
    expected = [
        tuple(
            2 * value if name in STATUS_TOTALS.values() else value
            for name, value in row.asDict().items()
        )
        for row in delivery_statistics(events).collect()
    ]
    assert_same_rows(delivery_statistics(duplicated_df).collect(), expected)
    assert_same_rows(
        requestor_statistics(duplicated_df).collect(),
        requestor_statistics(events).collect(),
    )


def test_most_used_pin_allows_null_but_prefers_non_null_on_ties(spark):
    pins = {"R1": [None, None, 5], "R2": [None, 5]}
    rows = [
        event(f"O{n}", "Accepted", 0, requestor=requestor, pin=pin)
        for requestor in pins
        for n, pin in enumerate(pins[requestor])
    ]
    result_df = requestor_statistics(make_df(spark, rows)).select(
        "requestor_id", "most_used_pin"
    )
    assert dict(result_df.collect()) == {"R1": None, "R2": 5}
