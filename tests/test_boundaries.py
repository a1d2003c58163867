"""Test report boundary conditions against hand-calculated expected values."""

from datetime import date, datetime, timedelta

from lastleg.plans import areas, lifecycle, partners, requestors
from tests.builders import NOON, at, event, write_dataset
from tests.compare import assert_same_rows

SECOND = timedelta(seconds=1)
MIDNIGHT = datetime(2025, 1, 16)


def held(order_id, start, end, partner="P1"):
    return [
        event(order_id, "Accepted", start, partner),
        event(order_id, "Delivered", end, partner),
    ]


def test_lookback_window_includes_start_and_excludes_end(spark, tmp_path):
    now = NOON + timedelta(days=30)
    before_window = NOON - SECOND
    log = [
        event("too early", "Cancelled", before_window),
        event("too early", "DeliveryFailed", NOON),
        event("just in", "PendingAssignment", NOON),
        event("just in", "Cancelled", now),
        event("now", "PendingAssignment", now),
        event("also now", "PendingAssignment", now),
    ]
    expected = [
        ("R1", "too early", before_window, 0, 0, 0, None),
        ("R1", "just in", NOON, 1, 1, 0, before_window),
        ("R1", "now", now, 1, 0, 1, NOON),
        ("R1", "also now", now, 1, 0, 1, NOON),
    ]
    assert_same_rows(
        requestors.requestor_trailing_history(
            spark, write_dataset(tmp_path, log)
        ).collect(),
        expected,
    )


def test_backlog_excludes_order_at_its_close_time(spark, tmp_path):
    def make_order_events(order_id, pin, opened_at, closed_at=None):
        return [
            event(order_id, "PendingAssignment", opened_at, pin=pin),
            event(order_id, "Cancelled", closed_at, pin=pin),
        ]

    log = [
        *make_order_events("closes as the next opens", 1, 0, 10),
        *make_order_events("the next", 1, 10, 20),
        *make_order_events("closes a second later", 2, 0, at(10) + SECOND),
        *make_order_events("overlaps it", 2, 10, 20),
        *make_order_events("closes at once", 3, 0, 0),
        *make_order_events("never ends", 4, 0),
        *make_order_events("three hours on", 4, 180, 190),
        *make_order_events("never ends either", 5, 0),
        *make_order_events("a second short of three hours", 5, at(180) - SECOND, 190),
    ]
    peaks = {
        1: (2, 1, NOON),
        2: (2, 2, at(10)),
        3: (1, 0, NOON),
        4: (2, 1, NOON),
        5: (2, 2, at(180) - SECOND),
    }
    expected = [(pin, NOON.date(), *peak) for pin, peak in peaks.items()]
    assert_same_rows(
        areas.area_backlog_peaks(spark, write_dataset(tmp_path, log)).collect(),
        expected,
    )


def test_adjacent_and_zero_length_intervals_do_not_overlap(spark, tmp_path):
    log = [
        *held("A", 0, 10),
        *held("B", 10, 20),
        *held("C", at(20) - SECOND, 30),
        *held("D", 5, 5),
    ]
    log += held("E", 0, 30, partner="P2")
    result_df = partners.partner_overlapping_orders(spark, write_dataset(tmp_path, log))
    assert result_df.collect() == [("P1", "B", "C", at(20) - SECOND, 1)]


def test_midnight_splits_interval_and_belongs_to_new_day(spark, tmp_path):
    log = [
        *held("across", MIDNIGHT - 600 * SECOND, MIDNIGHT + 60 * SECOND),
        *held("up to", MIDNIGHT - 100 * SECOND, MIDNIGHT),
        *held("right after", MIDNIGHT + 60 * SECOND, MIDNIGHT + 90 * SECOND),
        *held("alone up to", MIDNIGHT - SECOND, MIDNIGHT, partner="P2"),
        *held("alone from", MIDNIGHT, MIDNIGHT + SECOND, partner="P3"),
    ]
    expected = [
        ("P1", date(2025, 1, 15), 2, 600, 100, 2),
        ("P1", date(2025, 1, 16), 2, 90, 0, 1),
        ("P2", date(2025, 1, 15), 1, 1, 0, 1),
        ("P3", date(2025, 1, 16), 1, 1, 0, 1),
    ]
    assert_same_rows(
        partners.partner_busy_time(spark, write_dataset(tmp_path, log)).collect(),
        expected,
    )


def test_survival_breaks_ties_by_acceptance_and_counts_censored_orders_at_risk_in_last_minute(
    spark, tmp_path
):
    log = [event(order_id, "PendingAssignment", 0) for order_id in "ABCDE"] + [
        event("A", "Accepted", 0),
        event("B", "Cancelled", 1),
        event("B", "Accepted", 1),
        event("C", "Cancelled", at(2) - SECOND),
        event("C", "Accepted", 2),
        event("D", "Accepted", NOON - SECOND),
        event("D", "Dropped", 2),
        event("E", "Accepted", 2),
    ]
    result_df = lifecycle.acceptance_survival(
        spark, write_dataset(tmp_path, log, areas=[(1, "North", "Ash")])
    )
    expected = [
        ("Ash", 0, 5, 1, 0, 0.8),
        ("Ash", 1, 4, 1, 1, 0.6),
        ("Ash", 2, 2, 1, 1, 0.3),
    ]
    assert_same_rows(result_df.collect(), expected)
