"""Test that streaming output is consistent regardless of input order, batching and restarts."""

import shutil
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lastleg.catalog import get_plans_by_topic
from lastleg.schema import FEED
from lastleg.settings import BATCH_BYTES
from lastleg.sources.dataset import stream_parquet
from lastleg.sources.table import Table
from lastleg.streaming import alerts, rides, sessions, windows
from lastleg.streaming.live import Sink
from tests.builders import make_arrow_table, at, event

STREAMS = get_plans_by_topic()["streams"]


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, configure):
    configure(BATCH_BYTES.key, 1)
    (tmp_path / "delivery_feed.parquet").mkdir()
    for file_index in range(3):
        feed_rows = [
            (file_index, 1, at(0), *event("O1", "Accepted", minute))
            for minute in (0, file_index)
        ]
        pq.write_table(
            make_arrow_table(feed_rows, FEED),
            tmp_path / "delivery_feed.parquet" / f"{file_index}.parquet",
        )
    assert (
        STREAMS["stream_event_dedup"](spark, str(tmp_path), str(tmp_path)).count() == 3
    )
    assert len(Table(spark, f"{tmp_path}/distinct_events").folders()) == 3


def test_table_rejects_writes_from_different_checkpoint(spark, messy_dir, tmp_path):
    STREAMS["stream_event_dedup"](spark, messy_dir, str(tmp_path / "first"))
    shutil.copytree(
        tmp_path / "first" / "distinct_events", tmp_path / "second" / "distinct_events"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        STREAMS["stream_event_dedup"](spark, messy_dir, str(tmp_path / "second"))


@pytest.fixture
def follow(spark, tmp_path):
    """Yield a factory that starts a job on an empty feed and returns a function to send events and collect output."""
    feed_dir, active_streams = tmp_path / "feed", []
    feed_dir.mkdir()

    def start(job):
        stream = job(
            stream_parquet(spark, str(feed_dir), FEED),
            Sink(spark, str(tmp_path), every="100 milliseconds"),
        )
        active_streams.append(stream)

        def send(received_minute, *events):
            file_index = len(list(feed_dir.iterdir()))
            pq.write_table(
                make_arrow_table(
                    [(file_index, 1, at(received_minute), *row) for row in events], FEED
                ),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(feed_dir / f"{file_index}.parquet")
            for query in stream.queries:
                query.processAllAvailable()
            return sorted(map(tuple, stream.read().collect()))

        return send

    yield start
    for stream in active_streams:
        stream.stop()


def test_alert_fires_after_timeout_and_is_retracted_by_late_acceptance(follow):
    send = follow(alerts.unassigned_alerts)
    assert send(10, event("O1", "PendingAssignment", 0)) == []
    assert send(11, event(None, None, None)) == [("O1", 1, at(0), at(10))]
    assert send(900, event("O1", "Accepted", 10)) == []


def test_late_event_merges_two_sessions(follow):
    send = follow(sessions.partner_sessions)
    separate_sessions = [("P1", at(0), at(0), 1, 0), ("P1", at(120), at(120), 1, 1)]
    assert (
        send(120, event("O1", "Accepted", 0), event("O1", "Delivered", 120))
        == separate_sessions
    )
    assert send(900, event("O2", "Accepted", 60)) == [("P1", at(0), at(120), 2, 1)]


def test_pickup_is_unmatched_until_delivery_within_window_arrives(follow):
    send = follow(rides.match_rides)
    assert send(0, event("O1", "PickedUp", 0), event("O1", "Delivered", 91)) == [
        ("O1", at(0), None, None)
    ]
    assert send(900, event("O1", "Delivered", 90)) == [("O1", at(0), at(90), 5400)]


def test_late_and_null_timestamp_events_are_routed_to_late_events_table(
    spark, tmp_path, follow
):
    send = follow(windows.status_windows)
    counts = send(
        61,
        event("in time", "Accepted", 1),
        event("late", "Accepted", 0),
        event("undated", "Accepted", None),
    )
    assert counts == [(1, at(0), 1, 0, 1, 0, 0, 0)]
    assert {
        row.order_id for row in Table(spark, f"{tmp_path}/late_events").read().collect()
    } == {"late", "undated"}
