"""Test that a batch reads only the affected partitions, regardless of history size."""

import re
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from lastleg.maintenance.incremental import (
    PartnerSummary,
    RequestorSummary,
    StageMetrics,
)
from lastleg.maintenance.rewrite import events_for_backfill
from lastleg.operators.events import with_status
from lastleg.schema import EVENTS, REQUESTOR_KEY, Rules
from lastleg.sources.dataset import read_log, stream_parquet
from lastleg.sources.keyed_table import KeyedTable
from lastleg.sources.periods import month_period
from lastleg.sources.table import Batch, Table
from lastleg.streaming.alerts import UnassignedAlerts
from lastleg.streaming.live import Sink
from lastleg.streaming.rides import Rides
from lastleg.streaming.sessions import PartnerSessions
from tests.builders import NOON, make_arrow_table, at, event, make_df, write_dataset
from tests.compare import assert_same_rows

TODAY = {"days": [20250115]}
MONTH = timedelta(days=31)


@pytest.mark.parametrize(
    ("make", "known"),
    [
        (StageMetrics, TODAY),
        (partial(PartnerSummary, rules=Rules.DOCUMENTED), TODAY),
        (RequestorSummary, TODAY),
        (partial(UnassignedAlerts, minutes=10), TODAY),
        (partial(Rides, max_minutes=90), {}),
        (partial(PartnerSessions, max_pause_minutes=60), {}),
    ],
    ids=["stages", "partners", "requestors", "alerts", "rides", "sessions"],
)
def test_single_event_batch_reads_no_files_from_earlier_months(
    spark, tmp_path, monkeypatch, make, known
):
    def make_batch_df(rows):
        return with_status(make_df(spark, rows)).selectExpr(
            "*", "event_ts AS received_at"
        )

    steps = enumerate(["PendingAssignment", "Accepted", "PickedUp"])
    history = [
        event(f"O{months_ago}", status, at(minute) - months_ago * MONTH)
        for minute, status in steps
        for months_ago in range(10)
    ]
    table = make(spark, f"{tmp_path}/table")
    table.apply(make_batch_df(history), Batch("test", 0))

    input_files, original_read = [], Table.read

    def spy_read(*args):
        df = original_read(*args)
        input_files.extend(
            file
            for file in df.inputFiles()
            if not re.search("/table_(watched|clock)/", file)
        )
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    table.apply(
        make_batch_df([event("O0", "Delivered", 30)]), Batch("test", 1), **known
    )
    assert input_files and all(
        re.search(r"/period=(202501|20250115|20103)/", file) for file in input_files
    )


def test_sink_passes_event_days_only_for_orders_in_batch(spark, tmp_path):
    calls = []

    class SpyTable:
        def apply(self, events, batch, days):
            calls.append((events.count(), sorted(days)))

        def read(self):
            return None

    first_batch = [
        event("O1", "Accepted", event_ts) for event_ts in (NOON - MONTH, None)
    ] + [event("O2", "Accepted", NOON + MONTH)]
    (tmp_path / "feed").mkdir()
    for batch_id, rows in enumerate(
        [
            first_batch,
            [event("O1", "Delivered", 0), event(None, "Delivered", NOON + MONTH)],
        ]
    ):
        pq.write_table(
            make_arrow_table(rows, EVENTS), tmp_path / "feed" / f"{batch_id}.parquet"
        )
        feed_df = stream_parquet(spark, str(tmp_path / "feed"), EVENTS)
        Sink(spark, str(tmp_path)).maintain_by_order(
            "table", feed_df, lambda *_: SpyTable()
        ).wait()
    assert calls == [(3, [0, 20241215, 20250215]), (2, [0, 20241215, 20250115])]


def test_lookup_pushes_down_partition_and_key_range_filters(spark, tmp_path, explain):
    keys_df = (
        spark.range(1, 13)
        .selectExpr("concat('R', id)", "int(id)", "2025")
        .toDF(*REQUESTOR_KEY)
    )
    table = KeyedTable(spark, str(tmp_path), REQUESTOR_KEY, period=month_period())
    table.upsert(keys_df, Batch("test"))
    matched_df = table.matching(keys_df.filter("month_of_order = 3"), month_period())
    assert re.search(
        r"PartitionFilters: \[[^]]*= 202503.*GreaterThanOrEqual\(requestor_id,R3\)",
        explain(matched_df),
    )
    assert matched_df.collect() == [("R3", 3, 2025)]


def test_backfill_selects_only_events_needed_for_target_month(spark, tmp_path, explain):
    expected_events = [
        event("anchored before", "PendingAssignment", NOON - MONTH),
        event("anchored before", "Delivered", 0),
        event("delivered after", "PendingAssignment", 0),
        event("delivered after", "Delivered", NOON + MONTH),
        event(None, "Accepted", 0),
    ]
    excluded_events = [
        event("anchored before", "Accepted", NOON - MONTH),
        event("delivered after", "Returned", NOON + MONTH),
        event("delivered after", "Accepted", None),
        event("all before", "PendingAssignment", NOON - MONTH),
        event("all after", "Delivered", NOON + MONTH),
        event(None, "PendingAssignment", NOON - MONTH),
    ]
    result_df = events_for_backfill(
        read_log(spark, write_dataset(tmp_path, expected_events + excluded_events)),
        2025,
        1,
    )
    assert re.search(
        r"GreaterThanOrEqual\(event_ts,2025-01-01.*LessThan\(event_ts,2025-02-01",
        explain(result_df),
    )
    assert_same_rows(result_df.collect(), expected_events)
