"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from lastleg.operators.bloom import apply_bloom_filter
from lastleg.operators.joins import (
    broadcast_if_small,
    filter_by_keys,
    join_salted,
    join_lookup,
)
from lastleg.plans import events, lifecycle, partners, quality, stages, summaries
from lastleg.schema import Status
from lastleg.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.builders import event, write_dataset


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (events.order_sample, 0),
        (events.order_timeline, 1),
        (stages.stage_metrics, 1),
        (lifecycle.lifecycle_conformance, 1),
        (summaries.delivery_statistics_dry_run, 2),
        (summaries.top_requestors, 3),
        (quality.delivery_statistics_reconciliation, 3),
    ],
)
def test_plan_scans_log_once_with_expected_shuffle_count(
    spark, small_dir, explain, plan, shuffles
):
    plan_text = explain(plan(spark, small_dir))
    assert plan_text.count("delivery_log.parquet") == 1
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_outcome_odds_shuffle_by_order_id_once(spark, small_dir, explain):
    plan_text = explain(lifecycle.order_outcome_odds(spark, small_dir))
    assert (
        plan_text.count("delivery_log.parquet")
        == plan_text.count("Exchange hashpartitioning(order_id")
        == 1
    )


def test_skewed_null_order_ids_are_aggregated_without_join(
    spark, tmp_path, configure, explain
):
    configure(HOT_KEY_ROWS.key, 50)
    log = [event(None, "Delivered", 0)] * 99 + [
        event("O1", "PendingAssignment", 0),
        event("O1", "Delivered", 30),
    ]
    summary = summaries.delivery_statistics_dry_run(spark, write_dataset(tmp_path, log))
    plan_text = explain(summary)
    assert (
        plan_text.count("FileScan"),
        len(re.findall(r"\bExchange ", plan_text)),
        "Join" in plan_text,
    ) == (2, 3, False)
    assert summary.select(
        "total_orders", "total_delivered", "time_to_deliver"
    ).collect() == [(1, 100, 30)]


def test_status_totals_use_filtered_aggregates(spark, tmp_path, explain):
    log = [
        event("O1", "PendingAssignment", 0),
        event("O1", "Delivered", 30),
        event("O1", None, 31),
    ]
    summary = summaries.delivery_statistics_dry_run(spark, write_dataset(tmp_path, log))
    filters = re.findall(
        r"partial_count\(1\) FILTER \(WHERE \(status#\d+ = (\d+)\)", explain(summary)
    )
    assert set(map(int, filters)) == {status.value for status in Status}
    assert summary.select(
        "total_accepted", "total_delivered", "time_to_deliver"
    ).collect() == [(0, 1, 30)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan_text = explain(stages.stage_metrics(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(event_ts\)", plan_text)
    assert "requestor_id" not in plan_text


def test_rankings_apply_limit_before_shuffle(spark, small_dir, explain):
    assert "TakeOrderedAndProject" in explain(
        summaries.top_requestors(spark, small_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain(partners.partner_leaderboard(spark, small_dir)),
    )


def test_broadcast_depends_on_in_memory_size_not_disk_size(spark, configure, explain):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.key, 200_000)
    for width, is_broadcast in [(1, True), (1000, False)]:
        right = spark.range(0, 1000, numPartitions=1).selectExpr(
            "id", f"repeat('x', {width}) AS text"
        )
        assert (
            "BroadcastHashJoin"
            in explain(spark.range(10).join(broadcast_if_small(right), "id"))
        ) == is_broadcast


def test_large_lookup_join_keeps_hot_key_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.key, 20_000)
    configure(HOT_KEY_ROWS.key, 1000)
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    result = join_lookup(
        skewed_df, spark.range(30_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    result = result.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result) == 30_000 and (result.value == -result.key).all()
    assert result.task[result.key == 0].nunique() == 6


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 64)
    configure(HOT_KEY_ROWS.key, 10)
    left, right = (
        spark.range(300).selectExpr("if(id < 200, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        join_salted(left, right, ["key"])
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(pairs) == len(pairs[["a", "b"]].drop_duplicates()) == 200 * 200 + 100
    assert pairs.task.value_counts().max() < len(pairs) / 3


def test_filter_by_keys_stays_exact_with_bloom_filter_when_keys_exceed_broadcast_limit(
    spark, configure
):
    configure(BROADCAST_BYTES.key, 20_000)
    df = spark.range(100_000).selectExpr("nullif(string(id), '0') AS key", "id")
    keys_df = df.where("id < 5000").select("key")
    assert 5000 <= apply_bloom_filter(df, keys_df, max_bytes=20_000).count() < 6000
    assert apply_bloom_filter(df, keys_df, max_bytes=2000) is None
    assert sorted(row.id for row in filter_by_keys(df, keys_df).collect()) == list(
        range(5000)
    )
