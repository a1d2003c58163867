"""Test that refreshes and merges are idempotent, resumable, and rewrite only the affected data."""

from datetime import datetime
from functools import partial

import pytest

from lastleg.maintenance.history import EventHistory
from lastleg.maintenance.incremental import (
    PartnerSummary,
    RequestorSummary,
    StageMetrics,
)
from lastleg.maintenance.refresh import (
    PARTNER_SUMMARY,
    REQUESTOR_SUMMARY,
    full_refresh,
    refresh_delivery_statistics,
    refresh_requestor_statistics,
    summary_table,
)
from lastleg.maintenance.rewrite import backfill_month
from lastleg.maintenance.staging import StagingLog
from lastleg.operators.keys import KeyViolation
from lastleg.plans import loading
from lastleg.schema import Rules
from lastleg.sources.declared import SchemaMismatch
from lastleg.sources.table import Batch, Table
from tests.builders import event, make_df
from tests.compare import assert_matches_reference_sql
from tests.stops import run_with_crashes

DECEMBER = datetime(2024, 12, 31, 23, 50)


def test_refresh_removes_stale_groups_and_reports_group_count(spark, tmp_path):
    refresh_delivery_statistics(
        make_df(spark, [event("O1", "Accepted", DECEMBER, partner="old")]),
        str(tmp_path),
    )
    result = refresh_delivery_statistics(
        make_df(spark, [event("O2", "Accepted", 0, partner="new")]), str(tmp_path)
    )
    assert ([row.partner_id for row in result.rows.collect()], result.groups) == (
        ["new"],
        1,
    )


def test_undated_orders_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    events_df = make_df(
        spark,
        [
            event("O1", "Accepted", 0),
            event("O2", "Accepted", None, requestor="undated"),
        ],
    )
    result = refresh_requestor_statistics(events_df, str(tmp_path))
    assert (result.groups, result.set_aside) == (1, 1)
    assert (
        Table(spark, f"{tmp_path}/requestor_statistics_undated")
        .read()
        .first()
        .requestor_id
        == "undated"
    )
    with pytest.raises(KeyViolation, match="undated"):
        refresh_requestor_statistics(
            events_df.filter("order_id = 'O2'"), str(tmp_path), strict=True
        )
    assert (
        summary_table(spark, str(tmp_path), REQUESTOR_SUMMARY)
        .read()
        .first()
        .requestor_id
        == "R1"
    )


def test_full_refresh_can_rebuild_single_summary(spark, tmp_path):
    log_df = make_df(spark, [event("O1", "Accepted", 0)])
    counts_df = full_refresh(
        spark, None, str(tmp_path), log_df, summaries=["requestor_statistics"]
    )
    assert {row.table_name for row in counts_df.collect()} == {
        "staging",
        "requestor_statistics",
    }
    assert Table(spark, f"{tmp_path}/top_requestors").read().count() == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    load_df = make_df(spark, [event("O1", "Accepted", 0)])
    with pytest.raises(SchemaMismatch):
        StagingLog(spark, str(tmp_path)).append(
            load_df.withColumn("pin_code", load_df.order_id), Batch("load 1")
        )


def test_backfill_rewrites_only_target_month(spark, tmp_path):
    events = [event("O1", "Accepted", DECEMBER), event("O2", "Accepted", 0)]
    refresh_delivery_statistics(make_df(spark, events), str(tmp_path))
    table = summary_table(spark, str(tmp_path), PARTNER_SUMMARY)
    files_before = set(table.files())
    result_df = backfill_month(make_df(spark, events * 2), str(tmp_path), 2024, 12)
    assert dict(result_df.select("month_of_order", "total_accepted").collect()) == {
        12: 2,
        1: 1,
    }
    assert list(files_before & set(table.files())) == table.files([202501])


@pytest.mark.parametrize(
    "make",
    [RequestorSummary, StageMetrics, partial(PartnerSummary, rules=Rules.DOCUMENTED)],
    ids=["requestors", "stages", "partners"],
)
def test_late_anchor_event_changes_order_month_and_committed_batch_is_skipped(
    spark, tmp_path, make
):
    table = make(spark, f"{tmp_path}/table")
    table.apply(
        make_df(
            spark, [event("O1", "PendingAssignment", 0), event("O1", "Accepted", 1)]
        ),
        Batch("test", 0),
    )
    table.apply(
        make_df(spark, [event("O1", "PendingAssignment", DECEMBER)]), Batch("test", 1)
    )
    table.apply(
        make_df(
            spark, [event("O2", "PendingAssignment", 0), event("O2", "Accepted", 1)]
        ),
        Batch("test", 1),
    )
    assert [row.month_of_order for row in table.read().collect()] == [12]


def test_history_compaction_preserves_all_batches(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), max_batches=2)
    for batch_id in (0, 1, 2, 2):
        history.record(
            make_df(spark, [event("O1", "Accepted", batch_id)]), Batch("test", batch_id)
        )
    assert len(Table(spark, str(tmp_path)).folders()) == 1
    assert history.matching(make_df(spark, [("O1",)], "order_id string")).count() == 3


def test_incremental_load_writes_only_affected_groups(spark, tmp_path):
    summary = PartnerSummary(spark, f"{tmp_path}/summary", Rules.CODED)
    summary.apply(
        make_df(
            spark, [event(f"O{n}", "Accepted", 0, partner=f"P{n}") for n in range(9)]
        ),
        Batch("test", 0),
    )
    summary.apply(
        make_df(spark, [event("O3", "Delivered", 9, partner="P3")]), Batch("test", 1)
    )
    latest_df = spark.read.parquet(Table(spark, f"{tmp_path}/summary").folders()[-1])
    assert {row.partner_id for row in latest_df.collect()} == {"P3"}
    assert summary.read().count() == 9


def test_full_refresh_loads_each_file_once_across_repeated_crashes(
    spark, messy_dir, tmp_path
):
    counts_df = run_with_crashes(
        lambda: loading.full_refresh_run(spark, messy_dir, str(tmp_path)), [2, 2, 4]
    )
    assert_matches_reference_sql(counts_df, "full_refresh_run", messy_dir)
