"""Test that refreshes bound the shuffle read size per task and preserve the session configuration."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lastleg.maintenance.refresh import refresh_requestor_statistics, refresh_summaries
from lastleg.operators import orders
from lastleg.plans import figures, quality, summaries
from lastleg.plans.orders import order_facts
from lastleg.settings import SPLIT_BYTES
from lastleg.sources import files, scratch
from lastleg.sources.published import PublishedSummary
from tests.builders import at, event, make_df, write_dataset
from tests.compare import assert_matches_reference_sql

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def sizes(monkeypatch):
    """Record the AQE advisory partition sizes in effect while summaries are written."""
    advisory_sizes = set()
    original_write = PublishedSummary.write

    def spy_write(table, df, folder):
        advisory_sizes.add(df.sparkSession.conf.get(ADVISORY_SIZE_SETTING, None))
        original_write(table, df, folder)
        advisory_sizes.add(df.sparkSession.conf.get(ADVISORY_SIZE_SETTING, None))

    monkeypatch.setattr(PublishedSummary, "write", spy_write)
    return advisory_sizes


@pytest.mark.parametrize("refresh", [refresh_requestor_statistics, refresh_summaries])
def test_refresh_temporarily_lowers_advisory_partition_size(
    spark, tmp_path, sizes, refresh
):
    refresh(make_df(spark, [event("O1", "Accepted", 0)]), str(tmp_path))
    assert (
        sizes == {str(SPLIT_BYTES.default)}
        and spark.conf.get(ADVISORY_SIZE_SETTING, None) is None
    )


def test_explicit_advisory_partition_size_is_respected(
    spark, tmp_path, sizes, configure
):
    configure(ADVISORY_SIZE_SETTING, "8m")
    refresh_requestor_statistics(
        make_df(spark, [event("O1", "Accepted", 0)]), str(tmp_path)
    )
    assert sizes == {"8m"} and spark.conf.get(ADVISORY_SIZE_SETTING) == "8m"


def test_requestor_report_temporarily_lowers_advisory_partition_size(
    spark, tmp_path, monkeypatch
):
    data_dir = write_dataset(tmp_path, [event("O1", "Delivered", 0)])
    advisory_sizes = []
    original_write = scratch._write_and_read

    def spy_write(*args):
        advisory_sizes.append(spark.conf.get(ADVISORY_SIZE_SETTING, None))
        return original_write(*args)

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    assert_matches_reference_sql(
        summaries.requestor_report(spark, data_dir), "requestor_report", data_dir
    )
    assert (
        advisory_sizes == [str(SPLIT_BYTES.default)]
        and spark.conf.get(ADVISORY_SIZE_SETTING, None) is None
    )


def test_second_refresh_uses_same_advisory_partition_size(spark, tmp_path, sizes):
    data_dir = write_dataset(
        tmp_path,
        [event("O1", "Accepted", 0)],
        [(1, 1, at(9), *event("O1", "Delivered", 5))],
    )
    republished = summaries.requestor_statistics_republished(spark, data_dir)
    assert_matches_reference_sql(
        republished, "requestor_statistics_republished", data_dir
    )
    assert sizes == {str(SPLIT_BYTES.default)}


@pytest.fixture
def shares(monkeypatch, configure):
    """Record post-shuffle order counts per task, with the session set to one shuffle partition and tiny splits."""
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    configure(SPLIT_BYTES.key, 2048)
    orders_per_task = []
    original_combine = orders.combine_progress

    def spy_combine(views):
        progress = original_combine(views)
        orders_per_task.extend(
            progress.withColumn("task", spark_partition_id())
            .toPandas()
            .task.value_counts()
        )
        return progress

    monkeypatch.setattr(orders, "combine_progress", spy_combine)
    return orders_per_task


def write_orders_dataset(folder, order_count):
    log = [
        event(f"O{n}", "Accepted", 0, requestor=f"R{n % 7}") for n in range(order_count)
    ]
    return write_dataset(folder, log, [(1, 1, at(9), *event("O1", "Delivered", 5))])


@pytest.mark.parametrize(
    ("plan", "order_count"),
    [
        (summaries.requestor_statistics_republished, 1000),
        (summaries.requestor_statistics_republished, 3000),
        (summaries.requestor_report, 3000),
        (summaries.top_requestors, 3000),
        (summaries.row_counts, 3000),
        (figures.requestor_totals, 3000),
        (quality.summary_key_violations, 3000),
        (order_facts, 3000),
    ],
)
def test_orders_per_task_stay_bounded_as_log_grows(
    spark, tmp_path, shares, plan, order_count
):
    data_dir = write_orders_dataset(tmp_path, order_count)
    assert_matches_reference_sql(plan(spark, data_dir), plan.__name__, data_dir)
    assert max(shares) < 400
    assert (
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None
        and spark.conf.get("spark.sql.shuffle.partitions") == "1"
    )


def test_explicit_initial_partition_count_is_respected(
    spark, tmp_path, shares, configure
):
    configure(INITIAL_PARTITIONS_SETTING, 2)
    summaries.requestor_statistics(spark, write_orders_dataset(tmp_path, 1000))
    assert len(shares) == 2 and spark.conf.get(INITIAL_PARTITIONS_SETTING) == "2"


def test_get_input_bytes_counts_only_scanned_files(spark, tmp_path):
    data_dir = write_orders_dataset(folder := tmp_path / "50% of a+b", 10)
    log = spark.read.parquet(f"{data_dir}/delivery_log.parquet")
    assert (
        files.get_input_bytes(log.groupBy("order_id").count())
        == (folder / "delivery_log.parquet").stat().st_size
    )
    assert files.get_input_bytes(spark.range(10)) == 0
