"""Test that repeated statuses are detected without creating an aggregation group per event."""

from lastleg.reports.quality import repeated_statuses
from tests.builders import at, event, make_df
from tests.compare import assert_same_rows


def test_repeated_statuses_prefilters_by_event_count_before_aggregating(spark, explain):
    log = [
        *(
            event("stuck", status, minute)
            for minute, status in enumerate(["PickedUp", "PICKEDUP", "PickedUp"])
        ),
        *[event("no partner", "Accepted", None, partner=None)] * 3,
        *(event("busy", status, 0) for status in ("Accepted", "Accepted", "Delivered")),
        *(event("shared", "Accepted", 0, partner) for partner in ("P1", "P1", "P2")),
        *[event("unknown", "Napping", 0), event(None, "Accepted", 0)] * 3,
    ]
    result = repeated_statuses(make_df(spark, log), min_rows=3)
    assert "LeftSemi" in explain(result).partition("partial_count")[2]
    expected = [
        ("stuck", "P1", "PickedUp", 3, at(0), at(2)),
        ("no partner", None, "Accepted", 3, None, None),
    ]
    assert_same_rows(result.collect(), expected)
