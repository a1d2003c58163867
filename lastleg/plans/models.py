"""Model training and scoring.

A plan trains on the events before its cutoff, saves the model under `<output>/models` and scores with the saved
model. With `train=False` it skips training and loads the model saved by an earlier run in the same output folder.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastleg.models import (
    anomalies,
    churn,
    delivery_time,
    demand,
    loyalty,
    recommendations,
    segments,
)
from lastleg.models.calibration import reliability_table
from lastleg.models.order_risks import CANCELLATION, FAILURE
from lastleg.reports.requestors import requestor_habits
from lastleg.sources.dataset import read_catalog, read_log
from lastleg.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lastleg.sources.table import Table

CUTOFF = date(2025, 2, 21)


def _load_or_fit_model(
    spark: SparkSession,
    output: str | None,
    name: str,
    train: bool,
    fit: Callable[[], DataFrame],
) -> DataFrame:
    table = Table(spark, f"{output or create_scratch_folder(spark)}/models/{name}")
    if train:
        with scratch_scope():
            table.replace(fit())
    return table.read()


def delivery_time_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Predict each order's delivery time in minutes at the time it is placed."""
    events = read_log(spark, data_dir)
    model = _load_or_fit_model(
        spark,
        output,
        "delivery_time",
        train,
        lambda: delivery_time.train(events, cutoff),
    )
    return delivery_time.score(events, model, cutoff)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Score each new order's cancellation risk, so that dispatch can prioritise high-risk orders."""
    events = read_log(spark, data_dir)
    model = _load_or_fit_model(
        spark, output, "cancellation", train, lambda: CANCELLATION.train(events, cutoff)
    )
    return CANCELLATION.score(events, model, cutoff)


def delivery_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Score delivery failure risk at pickup, so that the address can be verified before delivery."""
    events = read_log(spark, data_dir)
    model = _load_or_fit_model(
        spark, output, "failure", train, lambda: FAILURE.train(events, cutoff)
    )
    return FAILURE.score(events, model, cutoff)


def risk_calibration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Compare both risk scores with actual outcomes after the cutoff, for threshold selection and drift detection."""
    cancellations = reliability_table(
        cancellation_risk(spark, data_dir, output, cutoff, train), "was_cancelled"
    )
    failures = reliability_table(
        delivery_failure_risk(spark, data_dir, output, cutoff, train), "did_fail"
    )
    return cancellations.unionByName(failures)


def requestor_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Score each recently active requestor's risk of churn, defined as no orders in the next four weeks."""
    events = read_log(spark, data_dir)
    return churn.score(
        events,
        _load_or_fit_model(
            spark, output, "churn", train, lambda: churn.train(events, cutoff)
        ),
        cutoff,
    )


def area_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Forecast daily orders per PIN over a two-week horizon, for partner capacity planning."""
    events = read_log(spark, data_dir)
    return demand.score(
        events,
        _load_or_fit_model(
            spark, output, "demand", train, lambda: demand.train(events, cutoff)
        ),
        cutoff,
    )


def requestor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, train: bool = True
) -> DataFrame:
    """Cluster requestors into five segments by order frequency, recency, cancellations and failures."""
    features = requestor_habits(read_log(spark, data_dir))
    return segments.score(
        features,
        _load_or_fit_model(
            spark, output, "segments", train, lambda: segments.train(features)
        ),
    )


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, train: bool = True
) -> DataFrame:
    """Compute an anomaly score for each order from a model of typical status transitions."""
    transitions = anomalies.order_transitions(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )
    if train:
        transitions = materialize(transitions)
    return anomalies.score(
        transitions,
        _load_or_fit_model(
            spark, output, "anomalies", train, lambda: anomalies.train(transitions)
        ),
    )


def partner_area_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five PINs that each partner has not served yet, based on where similar partners deliver."""
    return recommendations.recommend_pins(read_log(spark, data_dir), cutoff)


def wait_effect_on_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate future orders lost per extra minute of wait time, controlling for area, hour and ordering behaviour."""
    return loyalty.wait_effect(read_log(spark, data_dir))
