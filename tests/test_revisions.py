"""Test that incremental loads find the orders in affected groups without materializing their events."""

import pytest
from lastleg.maintenance.refresh import full_refresh, summary_table
from lastleg.maintenance.revisions import append_loads
from lastleg.operators.joins import prefilter_by_keys
from lastleg.settings import BROADCAST_BYTES
from lastleg.sources import scratch
from lastleg.sources.dataset import read_feed, read_log
from tests.builders import at, event, write_dataset
from tests.compare import assert_matches_reference_sql


def measure_largest_copy_during_load(spark, tmp_path, monkeypatch, summary_name):
    log = [event(f"O{n % 4}", "Accepted", n) for n in range(200)]
    log += [
        event(None, "Accepted", 0),
        *(event(order, "Delivered", 0, "P2", "R2") for order in ("other", None)),
    ]
    data_dir = write_dataset(
        tmp_path / "data", log, [(1, 1, at(9), *event("new", "Delivered", 5))]
    )
    output_dir = str(tmp_path / "tables")
    row_counts = []
    original_write = scratch._write_and_read
    full_refresh(spark, None, output_dir, read_log(spark, data_dir), [summary_name])

    def spy_write(*args):
        df = original_write(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    append_loads(read_feed(spark, data_dir), output_dir, [summary_name])
    assert_matches_reference_sql(
        summary_table(spark, output_dir, summary_name).read(),
        f"{summary_name}_upsert",
        data_dir,
    )
    return max(row_counts)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**20])
def test_prefilter_keeps_all_requested_keys_and_only_complete_groups(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    df = spark.range(60_000).selectExpr("nullif(string(id div 3), '0') AS key", "id")
    key_counts = dict(
        prefilter_by_keys(df, df.filter("id < 3000").select("key"))
        .groupBy("key")
        .count()
        .collect()
    )
    assert {None, *map(str, range(1, 1000))} <= set(key_counts)
    assert set(key_counts.values()) == {3} and len(key_counts) < 2000


def test_load_avoids_materializing_partner_events_and_counts_null_order_events_once(
    spark, tmp_path, monkeypatch
):
    assert (
        measure_largest_copy_during_load(
            spark, tmp_path, monkeypatch, "delivery_statistics"
        )
        < 10
    )
