"""Tests for table maintenance: publishing, ID corrections and file cleanup."""

import shutil
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lastleg.maintenance import corrections
from lastleg.maintenance.refresh import (
    PARTNER_SUMMARY,
    REQUESTOR_SUMMARY,
    SUMMARIES,
    full_refresh,
    refresh_delivery_statistics,
    refresh_summaries,
    summary_table,
)
from lastleg.maintenance.revisions import append_loads
from lastleg.operators.keys import KeyViolation
from lastleg.schema import DELIVERY_STATISTICS, FEED
from lastleg.sources.files import Location
from lastleg.sources.table import Table
from tests.builders import at, event, make_df
from tests.stops import Stop, reset_file_ownership

DECEMBER = datetime(2024, 12, 31, 23, 50)


def orders(spark, num_orders):
    return make_df(
        spark,
        [event(f"O{n}", "Accepted", 0, f"P{n}", f"R{n}") for n in range(num_orders)],
    )


def read_parquet_rows(folder):
    return [
        row
        for file in Path(folder).rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def test_published_folder_contains_only_last_successful_refresh(spark, tmp_path):
    def read_published(name):
        return pq.read_table(tmp_path / "published" / name)

    refresh_summaries(orders(spark, 2), str(tmp_path))
    with pytest.raises(KeyViolation):
        refresh_summaries(
            make_df(spark, [event("O1", "Accepted", None, "")]),
            str(tmp_path),
            strict=True,
        )
    assert (
        len(read_published("requestor_statistics"))
        == spark.table("requestor_statistics").count()
        == 2
    )
    assert (
        len(read_published("delivery_statistics")),
        spark.table("delivery_statistics").count(),
    ) == (0, 0)
    assert (
        read_published("delivery_statistics").column_names == DELIVERY_STATISTICS.names
    )
    assert [
        summary_table(spark, str(tmp_path), name).stored_rows() for name in SUMMARIES
    ] == [0, 2]
    assert not (tmp_path / "retired").exists()


def test_refresh_deletes_own_stale_files_and_reports_those_from_previous_run(
    spark, tmp_path
):
    refresh_delivery_statistics(orders(spark, 5), str(tmp_path))
    reset_file_ownership()
    second_run, third_run = (
        refresh_delivery_statistics(orders(spark, size), str(tmp_path))
        for size in (3, 1)
    )
    assert [(run.freed.rows, run.left.rows) for run in (second_run, third_run)] == [
        (0, 5),
        (3, 5),
    ]
    assert third_run.freed.size > 0 and third_run.left.size > 0
    assert (
        len(read_parquet_rows(tmp_path / "retired")),
        len(read_parquet_rows(tmp_path)),
    ) == (5, 6)


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_publish_keeps_table_consistent_and_resumes_on_next_run(
    spark, tmp_path, monkeypatch, moves
):
    def make_two_month_events(partner):
        return make_df(
            spark,
            [
                event("O1", "Accepted", DECEMBER, partner),
                event("O2", "Accepted", 0, partner),
            ],
        )

    def move_or_crash(
        location, path, call_counter=count(), original_move=Location.move_to
    ):
        if next(call_counter) >= moves:
            raise Stop
        original_move(location, path)

    refresh_delivery_statistics(make_two_month_events("old"), str(tmp_path))
    reset_file_ownership()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_to", move_or_crash)
        full_refresh(
            spark, None, str(tmp_path), make_two_month_events("new"), [PARTNER_SUMMARY]
        )
    table = summary_table(spark, str(tmp_path), PARTNER_SUMMARY)
    assert [row.partner_id for row in table.read().collect()] == ["new", "new"]

    append_loads(make_df(spark, [], FEED), str(tmp_path), [PARTNER_SUMMARY])
    assert pq.read_table(table.path)["partner_id"].to_pylist() == ["new", "new"]


def test_id_matching_ignores_unicode_case_and_accents_but_not_whitespace(spark):
    ids = [
        "Rene",
        "RENÉ",
        "rené",
        "rené",
        "rene ",
        "ΟΔΌΣ",
        "οδοσ",
        "Ёж",
        "еж",
        " ",
        "한",
        "하",
        None,
    ]
    result_df = corrections.find_id_corrections(
        make_df(spark, [event("O1", "Accepted", 0, requestor=name) for name in ids])
    )
    expected = {"Rene": "rené", "RENÉ": "rené", "οδοσ": "ΟΔΌΣ", "еж": "Ёж"}
    assert dict(result_df.select("spelling", "kept").collect()) == expected
