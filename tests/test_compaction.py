"""Test that log compaction shuffles each event only once, except for hot keys."""

import re

import pytest

from lastleg.maintenance import rewrite
from lastleg.plans.loading import log_compaction
from lastleg.settings import HOT_KEY_ROWS
from lastleg.sources.table import Table
from tests.builders import event, write_dataset
from tests.compare import assert_matches_reference_sql


@pytest.mark.parametrize(("hot_key_rows", "shuffles"), [(1000, 1), (50, 2)])
def test_only_hot_keys_are_shuffled_twice(
    spark, tmp_path, monkeypatch, configure, explain, hot_key_rows, shuffles
):
    configure(HOT_KEY_ROWS.key, hot_key_rows)
    monkeypatch.setattr(rewrite, "_EVENTS_PER_TASK", 40)
    shuffle_counts = []
    original_change = Table._change

    def spy_change(table, current, df, retained, batch, audit, rebalance=True):
        shuffle_counts.append(len(re.findall(r"\bExchange ", explain(df))) + rebalance)
        original_change(table, current, df, retained, batch, audit, rebalance)

    monkeypatch.setattr(Table, "_change", spy_change)
    log = [
        event(f"O{n}", status, n * 3000)
        for n in range(30)
        for status in ("Accepted", "ACCEPTED")
    ]
    log += [event("stuck", "PickedUp", 0), event(None, None, None)] * 70
    data_dir = write_dataset(tmp_path / "data", log)
    assert_matches_reference_sql(
        log_compaction(spark, data_dir, str(tmp_path / "tables")),
        "log_compaction",
        data_dir,
    )
    assert shuffle_counts == [shuffles]
