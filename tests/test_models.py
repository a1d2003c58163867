"""Evaluate models on holdout data after the training cutoff and on synthetic data with known effects."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lastleg.models import loyalty
from lastleg.models.calibration import reliability_table
from lastleg.plans import models
from lastleg.schema import NORMAL_PATH
from tests.builders import NOON, Event, at, event, make_df, write_dataset
from tests.compare import assert_same_rows, run_reference_sql

CUTOFF = datetime(2025, 2, 21)


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_delivery_time_prediction_beats_median_baseline(spark, medium_dir):
    milestones = run_reference_sql("order_milestones", medium_dir).set_index("order_id")
    minutes = (milestones.delivered_at - milestones.pending_at).dt.total_seconds() / 60
    result = (
        models.delivery_time_prediction(spark, medium_dir)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    actual = minutes[milestones.pending_at >= CUTOFF].sort_index()
    pd.testing.assert_series_equal(result.actual_minutes, actual, check_names=False)
    median = minutes[milestones.delivered_at < CUTOFF].median()
    assert (actual - result.predicted_minutes).abs().mean() < 0.85 * (
        actual - median
    ).abs().mean()


@pytest.mark.parametrize(
    ("plan", "outcome", "least_area", "greatest_bias"),
    [
        (models.cancellation_risk, "was_cancelled", 0.65, 0.03),
        (models.delivery_failure_risk, "did_fail", 0.65, 0.02),
        (models.requestor_churn_risk, "churned", 0.75, 0.05),
    ],
)
def test_risk_models_meet_auc_and_bias_thresholds(
    spark, medium_dir, plan, outcome, least_area, greatest_bias
):
    result = plan(spark, medium_dir).toPandas()
    assert result.risk.between(0, 1).all()
    assert area_under_curve(result[outcome], result.risk) >= least_area
    assert abs(result.risk.mean() - result[outcome].mean()) <= greatest_bias


@pytest.mark.parametrize(
    ("plan", "moment", "mishap"),
    [
        (models.cancellation_risk, "PendingAssignment", "Cancelled"),
        (models.delivery_failure_risk, "PickedUp", "DeliveryFailed"),
    ],
)
def test_each_holdout_order_is_scored_once_with_correct_label(
    spark, messy_dir, plan, moment, mishap
):
    expected = []
    for order_id, events in run_reference_sql("timed_events", messy_dir).groupby(
        "order_id"
    ):
        reached_at, failures = (
            events.event_ts[events.status == moment].min(),
            events.event_ts[events.status == mishap],
        )
        if reached_at >= CUTOFF:
            expected.append(
                (
                    order_id,
                    reached_at,
                    any(mishap == "Cancelled" or ts >= reached_at for ts in failures),
                )
            )
    assert_same_rows(plan(spark, messy_dir).drop("risk").collect(), expected)


def test_churn_and_segment_features_match_reference(spark, messy_dir):
    orders = run_reference_sql("placed_orders", messy_dir)
    churn, features = [], []
    for requestor, group in orders.groupby("requestor_id"):
        recent_count, future_count = (
            int(
                group.placed_at.between(
                    CUTOFF + timedelta(start), CUTOFF + timedelta(end), inclusive="left"
                ).sum()
            )
            for start, end in ((-56, 0), (0, 28))
        )
        churn += [(requestor, recent_count, future_count == 0)] if recent_count else []
        rates = [
            np.mean([name in statuses for statuses in group.statuses])
            for name in ("Cancelled", "DeliveryFailed")
        ]
        features.append(
            (
                requestor,
                len(group),
                *rates,
                (orders.placed_at.max().date() - group.placed_at.max().date()).days,
            )
        )
    assert_same_rows(
        models.requestor_churn_risk(spark, messy_dir).drop("risk").collect(), churn
    )
    assert_same_rows(
        models.requestor_segments(spark, messy_dir).drop("segment").collect(), features
    )


def test_cancellation_risk_learns_requestor_rates_and_uses_base_rate_for_unseen_requestors(
    spark, tmp_path
):
    log = []
    for i in range(400):
        requestor = f"R{i % 10}"
        log.append(event(f"O{i}", "PendingAssignment", 0, requestor=requestor))
        if (requestor in ("R0", "R1")) != (i // 10 % 10 == 0):
            log.append(event(f"O{i}", "Cancelled", 5, requestor=requestor))
    log += [
        event(f"for {key}", "PendingAssignment", CUTOFF, requestor=key)
        for key in ("R0", "R5", "new", " ", None)
    ]
    risks = dict(
        models.cancellation_risk(spark, write_dataset(tmp_path, log))
        .select("order_id", "risk")
        .collect()
    )
    assert (risks["for R0"], risks["for R5"]) == pytest.approx((0.9, 0.1), abs=0.05)
    assert (
        risks["for new"]
        == risks["for  "]
        == risks["for None"]
        == pytest.approx(0.26, abs=0.05)
    )


def test_demand_forecast_reproduces_weekly_seasonality(spark, tmp_path):
    days = [CUTOFF + timedelta(day) for day in range(-70, 14)]
    log = [
        event(f"{day}-{n}", "PendingAssignment", day)
        for day in days
        for n in range(10 + 5 * day.weekday())
    ]
    result = models.area_demand_forecast(
        spark, write_dataset(tmp_path, log * 2)
    ).toPandas()
    assert len(result) == 14
    assert list(result.forecast_orders) == pytest.approx(
        list(result.actual_orders), rel=0.02
    )


@pytest.mark.parametrize(
    ("plan", "visible", "key"),
    [
        (models.delivery_time_prediction, "PendingAssignment", ["order_id"]),
        (models.cancellation_risk, "PendingAssignment", ["order_id"]),
        (models.delivery_failure_risk, "PickedUp", ["order_id"]),
        (models.requestor_churn_risk, None, ["requestor_id"]),
        (models.area_demand_forecast, None, ["pin_code", "order_day"]),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, messy_dir, tmp_path, plan, visible, key
):
    spellings = run_reference_sql("status_spellings", messy_dir)
    visible_statuses = set(spellings.order_status[spellings.status_name == visible])
    log = [
        Event(**row)
        for row in pq.read_table(f"{messy_dir}/delivery_log.parquet").to_pylist()
    ]
    truncated_log = [
        row
        for row in log
        if row.event_ts
        and (row.event_ts < CUTOFF or row.order_status in visible_statuses)
    ]
    full_df, truncated_df = (
        plan(spark, data_dir)
        for data_dir in (messy_dir, write_dataset(tmp_path, truncated_log))
    )
    predictions = full_df.select(*key, full_df.columns[-1]).collect()
    assert predictions and all(
        np.isfinite(row[-1]) and row[-1] >= 0 for row in predictions
    )
    assert_same_rows(
        truncated_df.select(*key, full_df.columns[-1]).collect(), predictions
    )


@pytest.mark.parametrize("plan", [models.cancellation_risk, models.requestor_segments])
def test_saved_model_scores_without_retraining(spark, messy_dir, tmp_path, plan):
    with pytest.raises(FileNotFoundError):
        plan(spark, messy_dir, str(tmp_path), train=False)
    expected = plan(spark, messy_dir, str(tmp_path)).collect()
    assert_same_rows(
        plan(spark, messy_dir, str(tmp_path), train=False).collect(), expected
    )


def test_reliability_table_reports_metrics_per_threshold(spark):
    scored_df = make_df(
        spark,
        [(0.1, False), (0.2, False), (0.3, True), (1.0, True)],
        "risk double, late boolean",
    )
    expected = [
        ("late", 0.0, 3, 1, 0.2, 1 / 3, 1.0, 1.0),
        ("late", 0.5, 1, 1, 1.0, 1.0, 0.25, 0.5),
    ]
    assert_same_rows(reliability_table(scored_df, "late", bands=2).collect(), expected)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    anchors = run_reference_sql("order_anchor", medium_dir).dropna()
    counts = (
        anchors.groupby([anchors.pin_code, anchors.pending_at.dt.date]).size().to_dict()
    )
    result = models.area_demand_forecast(spark, medium_dir).collect()
    assert len(result) == 14 * anchors.pin_code[anchors.pending_at < CUTOFF].nunique()
    error = naive_error = 0
    for pin, day, actual, forecast in result:
        assert actual == counts.get((pin, day), 0)
        last_week = CUTOFF.date() + timedelta((day - CUTOFF.date()).days % 7 - 7)
        error += (actual - forecast) ** 2
        naive_error += (actual - counts.get((pin, last_week), 0)) ** 2
    assert error < 0.6 * naive_error


def test_five_segments_explain_most_of_the_variance(spark, medium_dir):
    result = models.requestor_segments(spark, medium_dir).toPandas()
    features = result.assign(order_count=np.log(result.order_count)).drop(
        columns=["requestor_id", "segment"]
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert (residuals**2).sum().sum() < 0.45 * (features**2).sum().sum()


def test_recommendations_exclude_served_pins_and_beat_popularity_baseline(
    spark, medium_dir
):
    log = run_reference_sql("timed_events", medium_dir).dropna(
        subset=["partner_id", "pin_code"]
    )
    deliveries = log[
        (log.status == "Delivered") & (log.partner_id.str.strip(" ") != "")
    ]
    periods = deliveries.groupby(deliveries.event_ts >= CUTOFF)
    train, holdout = (
        rows.groupby("partner_id").pin_code.agg(set) for _, rows in periods
    )
    popular = train.explode().value_counts().index
    result = (
        models.partner_area_recommendations(spark, medium_dir)
        .orderBy("place")
        .toPandas()
    )
    assert set(result.partner_id) == set(train.index)
    hits = baseline_hits = 0
    for partner, rows in result.groupby("partner_id"):
        assert (
            list(rows.place) == [1, 2, 3, 4, 5] and rows.score.is_monotonic_decreasing
        )
        assert len(set(rows.pin_code) & set(popular) - train[partner]) == 5
        hits += len(set(rows.pin_code) & holdout.get(partner, set()))
        baseline_hits += len(
            set(popular.difference(train[partner], sort=False)[:5])
            & holdout.get(partner, set())
        )
    assert hits > 2 * baseline_hits


def test_recommendations_fall_back_to_popular_unserved_pins_for_isolated_partner(
    spark, tmp_path
):
    served_pins = {"alone": [1], "P1": [2, 3], "P2": [3]}
    log = [
        event("O1", "Delivered", 0, partner, pin=pin)
        for partner in served_pins
        for pin in served_pins[partner]
    ]
    result = (
        models.partner_area_recommendations(spark, write_dataset(tmp_path, log))
        .drop("score")
        .collect()
    )
    assert_same_rows(
        result,
        [("alone", 1, 3), ("alone", 2, 2), ("P1", 1, 1), ("P2", 1, 2), ("P2", 2, 1)],
    )


def test_only_injected_anomalies_get_positive_scores(spark, tmp_path):
    rng = Random(0)
    path = [status.name for status in NORMAL_PATH]
    log = [
        event(f"O{n}", name, 5 * step + rng.random())
        for n in range(400)
        for step, name in enumerate(path)
    ]
    log += [event("faked", name, step / 60) for step, name in enumerate(path)]
    log += [
        event("stalled", name, 5 * step + 600 * (step > 4))
        for step, name in enumerate(path)
    ]
    log += [
        event("skipped", name, 5 * step)
        for step, name in enumerate([path[0], path[-1]])
    ]
    result = models.order_anomaly_scores(spark, write_dataset(tmp_path, log)).where(
        "anomaly_score > 0"
    )
    expected = {"faked": "too_fast", "stalled": "too_slow", "skipped": "rare_move"}
    assert dict(result.select("order_id", "reason").collect()) == expected


def test_prior_and_future_order_counts_match_brute_force(spark, as_if_huge):
    rng = Random(0)
    orders = [
        (rng.choice(["guest", "guest", "R1", "R2"]), at(720 * rng.randrange(60)))
        for _ in range(90)
    ]
    log = [
        event(f"O{i}", status, ts + timedelta(minutes=wait), requestor=requestor)
        for i, (requestor, ts) in enumerate(orders)
        for status, wait in (("PendingAssignment", 0), ("Accepted", i))
    ]
    window = timedelta(days=3)
    timestamps = [ts for _, ts in orders]
    expected = []
    for i, (requestor, ts) in enumerate(orders):
        requestor_timestamps = [
            other_ts
            for other_requestor, other_ts in orders
            if other_requestor == requestor
        ]
        prior_count = sum(
            ts - window <= other_ts < ts for other_ts in requestor_timestamps
        )
        future_count = sum(
            ts < other_ts <= ts + window for other_ts in requestor_timestamps
        )
        if min(timestamps) + window <= ts <= max(timestamps) - window:
            expected.append(
                (
                    requestor,
                    1,
                    ts.hour,
                    1 << prior_count.bit_length() >> 1,
                    float(i),
                    future_count,
                )
            )
    assert_same_rows(
        loyalty.waits_and_future_orders(make_df(spark, log), days=3).collect(), expected
    )


def test_wait_effect_is_recovered_despite_confounding_by_area(spark):
    log = [
        event(name, "Cancelled", NOON + timedelta(days), requestor="edge")
        for name, days in (("A", -40), ("Z", 40))
    ]
    for i, (pin, extra_wait, noise, _) in enumerate(
        product([1, 2], [0, 10], [-1, 0, 1], range(50))
    ):
        reorder_days = range(1, 1 + 5 * pin - extra_wait // 5 + noise)
        steps = [(0, "PendingAssignment", 0), (0, "Accepted", 20 * pin + extra_wait)]
        steps += [
            (day, "PendingAssignment", NOON + timedelta(day)) for day in reorder_days
        ]
        log += [
            event(f"O{i}-{n}", status, ts, requestor=f"R{i}", pin=pin)
            for n, status, ts in steps
        ]
    overall = (
        loyalty.wait_effect(make_df(spark, log))
        .where("prior_orders_from IS NULL")
        .first()
    )
    assert overall.order_count == 600 and overall.raw_effect > 0
    assert overall.effect == pytest.approx(-0.2)
    assert -0.22 < overall.effect_low < -0.2 < overall.effect_high < -0.18


@pytest.mark.parametrize(
    ("plan", "rows"),
    [
        (models.delivery_time_prediction, 1),
        (models.cancellation_risk, 1),
        (models.delivery_failure_risk, 1),
        (models.risk_calibration, 2),
        (models.requestor_churn_risk, 0),
        (models.area_demand_forecast, 0),
        (models.requestor_segments, 1),
        (models.order_anomaly_scores, 1),
        (models.partner_area_recommendations, 0),
        (models.wait_effect_on_loyalty, 0),
    ],
)
def test_models_handle_single_order_without_history(spark, tmp_path, plan, rows):
    log = [
        event("O1", status.name, CUTOFF + timedelta(minutes=status))
        for status in NORMAL_PATH
    ]
    result = plan(spark, write_dataset(tmp_path, log)).toPandas()
    assert len(result) == rows
    assert (
        result.filter(["risk", "predicted_minutes", "segment", "anomaly_score"])
        .notna()
        .all(axis=None)
    )
