"""Test that events are read in bounded input splits regardless of the session's maxPartitionBytes."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from lastleg.maintenance.erasure import erase_inactive_requestors
from lastleg.maintenance.staging import StagingLog
from lastleg.settings import SPLIT_BYTES
from lastleg.sources.dataset import read_log
from lastleg.sources.splits import read_in_small_splits
from tests.builders import event, make_df


@pytest.mark.parametrize("is_staged", [False, True])
def test_events_are_read_in_small_splits_without_changing_session_config(
    spark, tmp_path, configure, is_staged
):
    log = make_df(spark, [event(f"O{n}", "Accepted", 0) for n in range(60)])
    log.repartition(6).write.parquet(f"{tmp_path}/delivery_log.parquet")
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.maxPartitionBytes", "1g")
    configure(SPLIT_BYTES.key, 2**20)
    events = read_log(spark, str(tmp_path))
    if is_staged:
        staging = StagingLog(spark, str(tmp_path))
        staging.open_with(events)
        events = staging.events()
    rows_per_partition = [
        row_count
        for _, row_count in events.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(rows_per_partition), sum(rows_per_partition)) == (6, 60)
    assert (
        events.sparkSession is spark
        and spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    )


def test_read_in_small_splits_uses_current_session_config(spark, configure):
    def read(session):
        return session.range(int(session.conf.get("fs.example.retries")))

    for retries in (1, 2):
        configure("fs.example.retries", retries)
        assert read_in_small_splits(spark, read).count() == retries


def test_erasure_rewrites_log_without_coalescing_files(spark, tmp_path, configure):
    staging = StagingLog(spark, str(tmp_path))
    staging.open_with(
        make_df(spark, [event(f"O{n}", "Accepted", 0) for n in range(60)]).repartition(
            6
        )
    )
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.maxPartitionBytes", "1g")
    configure(SPLIT_BYTES.key, 2**20)
    erase_inactive_requestors(spark, str(tmp_path), date(2025, 2, 1))
    assert len(staging.events().inputFiles()) == 6
    assert staging.events().filter("requestor_id IS NULL").count() == 60
