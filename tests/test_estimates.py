"""Test approximate aggregations and sampling against exact results."""

from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from lastleg.plans import estimates, events
from tests.compare import assert_same_rows, run_reference_sql


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def drop_blank_ids(ids):
    return ids[ids.notna() & (ids.str.strip(" ") != "")]


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_area_reach_is_within_tolerance_at_every_grouping_level(spark, data_dir):
    log = run_reference_sql("event_scan", data_dir).dropna(
        subset=["pin_code", "event_ts"]
    )
    months = log.event_ts.dt.to_period("M").dt.start_time.dt.date
    groups = dict(list(log.groupby([log.pin_code, months]))) | {(None, None): log}
    groups |= {(pin, None): group for pin, group in log.groupby("pin_code")}
    groups |= {(None, month): group for month, group in log.groupby(months)}
    actual = estimates.approx_area_reach(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row.pin_code, row.event_month]
        assert row.event_rows == len(group)
        assert_close(row.order_count, drop_blank_ids(group.order_id).nunique())
        assert_close(row.requestors, drop_blank_ids(group.requestor_id).nunique())
        assert_close(row.partners, drop_blank_ids(group.partner_id).nunique())


def test_approx_active_requestors_are_within_tolerance_for_every_day(spark, data_dir):
    log = run_reference_sql("requestor_events", data_dir).dropna(subset=["event_ts"])
    activity = log.assign(day=log.event_ts.dt.date).drop_duplicates(
        ["day", "requestor_id"]
    )
    actual = (
        estimates.approx_active_requestors(spark, data_dir)
        .orderBy("activity_day")
        .collect()
    )
    assert [row.activity_day for row in actual] == list(
        pd.date_range(activity.day.min(), activity.day.max()).date
    )
    for row in actual:
        for days in (1, 7, 28):
            in_window = activity.day.between(
                row.activity_day - timedelta(days - 1), row.activity_day
            )
            assert_close(
                row[f"active_{days}d"], activity.requestor_id[in_window].nunique()
            )


def test_approx_stage_quantiles_are_observed_durations_within_rank_tolerance(
    spark, data_dir
):
    stages = run_reference_sql("completed_stages", data_dir)
    groups = stages.seconds.groupby(
        [stages.pending_at.dt.to_period("M").dt.start_time.dt.date, stages.stage_type]
    )
    actual = estimates.approx_stage_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        durations = groups.get_group((row.order_month, row.stage_type))
        assert row.stage_count == len(durations)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_seconds"]
            tolerance = 0.002 * len(durations) + 1
            assert (durations == value).any()
            min_rank = (durations < value).sum() + 1
            max_rank = (durations <= value).sum()
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(durations)
                <= max_rank + tolerance
            )


def test_approx_heavy_keys_include_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    log = run_reference_sql("event_scan", data_dir)
    columns = ("requestor_id", "partner_id", "pin_code")
    exact_counts = {
        (name, str(value)): count
        for name in columns
        for value, count in log[name].value_counts().items()
    }
    approx_counts = {
        (name, value): count
        for name, value, count in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(log)
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= 0.005 * len(log) >= abs(count - exact_counts[key])


def test_sample_contains_complete_orders_and_is_subset_of_larger_sample(
    spark, data_dir
):
    log = [
        row
        for row in events.event_scan(spark, data_dir).collect()
        if row.order_id is not None
    ]
    sample = events.order_sample(spark, data_dir).collect()
    sampled_ids = {row.order_id for row in sample}
    num_orders = len({row.order_id for row in log})
    assert_same_rows(sample, [row for row in log if row.order_id in sampled_ids])
    assert abs(len(sampled_ids) - 0.05 * num_orders) <= num_orders**0.5
    assert sampled_ids < {
        row.order_id for row in events.order_sample(spark, data_dir, rate=0.2).collect()
    }


def test_preview_returns_subset_of_log_rows(spark, messy_dir):
    preview = Counter(events.event_preview(spark, messy_dir, rows=5).collect())
    assert preview.total() == 5
    assert preview <= Counter(events.event_scan(spark, messy_dir).collect())
