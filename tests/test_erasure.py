"""Test customer data erasure, including on a warehouse modified by separate processes. All ids are synthetic."""

import os
import shutil
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lastleg.maintenance.erasure import (
    IncompleteErasureError,
    erase_inactive_requestors,
)
from lastleg.maintenance.refresh import full_refresh
from lastleg.maintenance.revisions import append_loads
from lastleg.maintenance.staging import StagingLog
from lastleg.schema import FEED
from tests.builders import at, event, make_df
from tests.stops import reset_file_ownership

LONG_AGO = datetime(2024, 11, 30, 23, 50)
CUTOFF = date(2025, 1, 1)


def find_files_containing(root_dir, substring):
    def read_content(file):
        return repr(
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )

    return [
        file
        for file in Path(root_dir).rglob("*")
        if file.is_file() and substring in read_content(file).lower()
    ]


def test_erasure_fails_until_stale_folders_are_deleted_and_is_not_undone_by_late_events(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    old_events = [
        event("O1", "Accepted", LONG_AGO, requestor=name)
        for name in ("gone", "returns")
    ]
    full_refresh(
        spark,
        None,
        output_dir,
        make_df(spark, [*old_events, event("O2", "Accepted", 0)]),
    )
    reset_file_ownership()
    for _ in range(2):
        with pytest.raises(IncompleteErasureError) as exc_info:
            erase_inactive_requestors(spark, output_dir, CUTOFF)
    for folder_uri in exc_info.value.folders:
        shutil.rmtree(
            tmp_path / Path(folder_uri.removeprefix("file:")).relative_to(tmp_path)
        )
    assert erase_inactive_requestors(spark, output_dir, CUTOFF).customers == 0

    incoming_events = [old_events[0], event("O3", "Accepted", 0, requestor="returns")]
    append_loads(
        make_df(
            spark, [(n, 1, at(0), *row) for n, row in enumerate(incoming_events)], FEED
        ),
        output_dir,
    )
    assert (
        find_files_containing(tmp_path, "gone") == []
        and StagingLog(spark, output_dir).events().count() == 5
    )
    assert sorted(
        row.requestor_id for row in spark.table("requestor_statistics").collect()
    ) == ["R1", "returns"]


def test_erasure_raises_when_log_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        erase_inactive_requestors(spark, str(tmp_path), CUTOFF)
