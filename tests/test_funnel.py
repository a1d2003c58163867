"""Test funnel milestones and their prerequisites against a linear scan of each order's events."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lastleg.operators import hot_keys
from lastleg.operators.funnel import DELIVERY_FUNNEL, find_milestones
from lastleg.operators.hot_keys import HotKeys
from lastleg.settings import HOT_KEY_ROWS
from tests.builders import event, make_df

EVENTS = st.lists(
    st.builds(
        event,
        order=st.sampled_from(["A", "B", "C", None]),
        status=st.sampled_from(
            [milestone.statuses[0].name for milestone in DELIVERY_FUNNEL]
        ),
        time=st.none() | st.integers(0, 5),
        partner=st.sampled_from([None, "", "P1", "P2"]),
        pin=st.sampled_from([None, 1, 2]),
    ),
    min_size=30,
    max_size=80,
)


def search(events, order_id):
    def sort_key(row):
        return (
            row.event_ts,
            row.partner_id is not None,
            row.partner_id or "",
            row.pin_code or 0,
        )

    timeline = sorted(
        (row for row in events if row.order_id == order_id and row.event_ts),
        key=sort_key,
    )
    reached = {}
    for milestone in DELIVERY_FUNNEL:
        if milestone.gate is None or milestone.gate.name in reached:
            for row in timeline:
                prerequisite_met = (
                    milestone.gate is None
                    or row.event_ts >= reached[milestone.gate.name][0]
                )
                if prerequisite_met and row.order_status == milestone.statuses[0].name:
                    reached.setdefault(
                        milestone.name, (row.event_ts, row.partner_id, row.pin_code)
                    )
    return reached


@pytest.mark.parametrize("hot_rows", [1000, 8], ids=["ordinary", "hot"])
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(events=EVENTS)
def test_milestone_is_first_matching_event_at_or_after_prerequisite(
    spark, configure, hot_rows, events
):
    configure(HOT_KEY_ROWS.key, hot_rows)
    actual = {
        row.order_id: {
            milestone.name: (reached.event_ts, reached.partner_id, reached.pin_code)
            for milestone in DELIVERY_FUNNEL
            if (reached := row[milestone.name])
        }
        for row in find_milestones(make_df(spark, events), DELIVERY_FUNNEL).collect()
    }
    assert actual == {
        order_id: search(events, order_id)
        for order_id in "ABC"
        if search(events, order_id)
    }


def test_sampling_detects_null_hot_key(spark):
    skewed_df = spark.range(1_200_000).selectExpr(
        "if(id % 3 = 0, NULL, id div 8) AS key"
    )
    assert HotKeys.find(skewed_df, "key") == HotKeys("key", has_null=True)


@pytest.mark.parametrize("most", [5000, 10])
def test_non_skewed_orders_use_default_plan_regardless_of_hot_key_count(
    spark, configure, monkeypatch, most
):
    configure(HOT_KEY_ROWS.key, 2)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most)
    order_ids = [f"O{i}" for i in (*range(3000), *range(1500))]
    events_df = make_df(
        spark,
        [
            event(order_id, status, 0)
            for order_id in order_ids
            for status in ("PendingAssignment", "Accepted")
        ],
    )
    assert HotKeys.find(events_df, "order_id").among(events_df).count() == 4 * min(
        most, 1500
    )
    assert (
        find_milestones(events_df, DELIVERY_FUNNEL)
        .filter("accepted IS NOT NULL")
        .count()
        == 3000
    )
