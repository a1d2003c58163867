"""Tests for reading and loading CSV exports. All malformed lines are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import xxhash64

from lastleg.maintenance.staging import StagingLog
from lastleg.plans import loading
from lastleg.schema import EVENT_COLUMNS, UPLOAD_LINES
from lastleg.sources.csv_lines import parse_lines
from lastleg.sources.uploads import (
    MalformedExport,
    UploadFolder,
    read_exports,
    write_exports,
)
from tests.builders import event, make_df, write_dataset
from tests.compare import assert_same_rows

TIMESTAMP_TEXT = "2025-03-09 02:30:00"
TIMESTAMP = datetime.fromisoformat(TIMESTAMP_TEXT)


def line(order_id):
    return f"R1,{order_id},P1,1,Accepted,{TIMESTAMP_TEXT}"


def write_export(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        "".join(f"{text}\r\n" for text in ["header", *lines]).encode()
    )


def parse(spark, raw_lines):
    lines_df = make_df(
        spark,
        [("f", line_no, text) for line_no, text in enumerate(raw_lines, start=2)],
        UPLOAD_LINES,
    )
    return parse_lines(lines_df).orderBy("line_no")


def test_parser_preserves_field_values(spark):
    expected = {
        f'"a,""b""", x ,,+007,"",{TIMESTAMP_TEXT}': (
            'a,"b"',
            " x ",
            "",
            7,
            "",
            TIMESTAMP,
        ),
        r"\N,\N,\N,\N,\N,\N": (None,) * 6,
        f'a"b,NULL,\\n,"-2147483648",雨,"{TIMESTAMP_TEXT}"': (
            'a"b',
            "NULL",
            "\\n",
            -(2**31),
            "雨",
            TIMESTAMP,
        ),
        f'R,O,P,1,"{"long, " * 20_000}",{TIMESTAMP_TEXT}': (
            "R",
            "O",
            "P",
            1,
            "long, " * 20_000,
            TIMESTAMP,
        ),
    }
    parsed_df = parse(spark, expected).select(*EVENT_COLUMNS, "reason")
    assert [tuple(row) for row in parsed_df.collect()] == [
        (*values, None) for values in expected.values()
    ]


def test_malformed_line_reports_first_validation_error(spark):
    expected = {
        'R,"O,P': "quoting",
        f'R,"O"x,P,1,S,{TIMESTAMP_TEXT}': "quoting",
        f'R,"O"",P,1,S,{TIMESTAMP_TEXT}': "quoting",
        "": "field_count",
        f"R,O,P,1,S,{TIMESTAMP_TEXT},": "field_count",
        "R,O,P,,S,": "pin_code",
        f"R,O,P, 1,S,{TIMESTAMP_TEXT}": "pin_code",
        f"R,O,P,1.0,S,{TIMESTAMP_TEXT}": "pin_code",
        f"R,O,P,١٢,S,{TIMESTAMP_TEXT}": "pin_code",
        f"R,O,P,2147483648,S,{TIMESTAMP_TEXT}": "pin_code",
        "R,O,P,1,S,": "event_ts",
        "R,O,P,1,S,2025-02-29 10:00:00": "event_ts",
        "R,O,P,1,S,2025-01-01 24:00:00": "event_ts",
        "R,O,P,1,S,2025-01-01 23:59:60": "event_ts",
        "R,O,P,1,S,2025-01-01T10:00:00": "event_ts",
    }
    assert (
        dict(parse(spark, expected).select("line_text", "reason").collect()) == expected
    )


def test_exports_round_trip_when_files_are_split_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = make_df(
        spark,
        [
            (name, line_no, "" if line_no % 50 == 0 else line(f"O{line_no}"))
            for name, line_count in {"long.csv": 400, "a/b %41+{é}*.csv": 20}.items()
            for line_no in range(1, line_count + 1)
        ],
        UPLOAD_LINES,
    )
    write_exports(lines_df.orderBy(xxhash64("line_no")), str(tmp_path / "up loads"))
    assert (
        max(
            len(list(export.glob("part-*")))
            for export in (tmp_path / "up loads").glob("export=*")
        )
        > 3
    )
    expected = parse_lines(lines_df).collect()
    assert_same_rows(
        UploadFolder(spark, str(tmp_path / "up loads")).parse_all().collect(), expected
    )

    remaining = UploadFolder(
        spark,
        str(tmp_path / "up loads"),
        lines_df.filter("file_name != 'long.csv'"),
        files_per_scan=3,
    )
    assert_same_rows(
        remaining.parse_all().collect(),
        [row for row in expected if row.file_name == "long.csv"],
    )


def test_upload_folder_does_not_read_skipped_files_or_files_added_after_listing(
    spark, tmp_path
):
    names = ["a+b %2B.csv", "雨 #1?[x]😀.csv"]
    for name in names:
        write_export(tmp_path, name, line("O1"))
    (tmp_path / "no bytes.csv").touch()
    # Deliberately invalid gzip file, so any attempt to read it would fail.
    (tmp_path / "loaded.csv.gz").write_bytes(b"broken")
    folder = UploadFolder(
        spark, str(tmp_path), skip=spark.sql("SELECT 'loaded.csv.gz' AS file_name")
    )
    write_export(tmp_path, "late.csv", line("O2"))
    assert sorted(row.file_name for row in folder.names().collect()) == sorted(
        [*names, "no bytes.csv"]
    )
    assert_same_rows(
        folder.parse_all().select("file_name", "line_no").collect(),
        [(name, 2) for name in names],
    )


def test_csv_ingest_returns_event_or_reject_reason_for_each_line(spark, tmp_path):
    write_export(tmp_path, "a.csv", line("O1"), "oops", line("O1"))
    valid_row = ("R1", "O1", "P1", 1, "Accepted", TIMESTAMP, None, None)
    expected = [
        ("a.csv", 2, *valid_row),
        ("a.csv", 3, *[None] * 6, "field_count", "oops"),
        ("a.csv", 4, *valid_row),
    ]
    assert_same_rows(
        loading.csv_ingest(spark, "no dataset", uploads=str(tmp_path)).collect(),
        expected,
    )
    with pytest.raises(MalformedExport, match="line 3 of a.csv"):
        loading.csv_ingest(spark, "no dataset", uploads=str(tmp_path), strict=True)


def test_staging_load_handles_arbitrary_file_names(spark, tmp_path):
    names = ["n" * 250, "n" * 2000, "%=:/ é" * 60, "", ".", "_hidden", "a\0b"]
    lines = [
        (name, *record)
        for n, name in enumerate(names)
        for record in ((1, "header"), (2, line(f"O{n}")))
    ]
    write_export(tmp_path / "uploads", "not asked for.csv", line("O99"))
    loading.csv_load_staging(
        spark, write_dataset(tmp_path, lines=lines), str(tmp_path / "tables")
    )
    loaded_df = (
        StagingLog(spark, str(tmp_path / "tables"))
        .read()
        .select("file_name", "order_id")
    )
    assert_same_rows(
        loaded_df.collect(), [(name, f"O{n}") for n, name in enumerate(names)]
    )


def test_preload_checks_report_file_status_duplicates_and_rejects(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [event("O1", "Accepted", TIMESTAMP)])
    upload_dir = tmp_path / "incoming"
    write_export(upload_dir, "a.csv", line("O1"), line("O2"), line("O1"))
    write_export(upload_dir, "b.csv", line("O1"), line("O2"), line("O1"))
    write_export(upload_dir, "c.csv", line("O1"), '"', "oops")
    write_export(upload_dir, "d.csv")
    assert sorted(
        loading.upload_folder_check(spark, data_dir, uploads=str(upload_dir)).collect()
    ) == [
        ("a.csv", "ready", 3, 0, None, None, None, 2),
        ("b.csv", "duplicate", 3, 0, None, None, "a.csv", 2),
        ("c.csv", "refused", 3, 2, 3, "quoting", None, 1),
        ("d.csv", "empty", 0, 0, None, None, None, 0),
    ]
    assert loading.duplicate_uploads(spark, data_dir, str(upload_dir)).collect() == [
        ("b.csv", "a.csv", 3)
    ]
    rejects = loading.csv_reject_report(
        spark, data_dir, uploads=str(upload_dir)
    ).collect()
    assert sorted(rejects) == [
        ("c.csv", 3, "quoting", '"'),
        ("c.csv", 4, "field_count", "oops"),
    ]


def test_empty_folder_returns_no_events(spark, tmp_path):
    assert read_exports(spark, str(tmp_path)).select(*EVENT_COLUMNS).collect() == []


def test_strict_read_reports_malformed_line(spark, tmp_path):
    write_export(
        tmp_path, "a.csv", line("O1"), "R1,O2,P1,abc,Accepted," + TIMESTAMP_TEXT
    )
    with pytest.raises(MalformedExport, match="line 3 of a.csv has a bad pin_code"):
        read_exports(spark, str(tmp_path))


def test_file_with_lf_line_endings_is_rejected_instead_of_read_as_empty(
    spark, tmp_path
):
    (tmp_path / "unix.csv").write_bytes(f"header\n{line('O1')}\n".encode())
    with pytest.raises(MalformedExport, match="line 1 of unix.csv"):
        read_exports(spark, str(tmp_path))


def test_load_is_idempotent_and_accepts_rejected_export_once_corrected(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    staging = StagingLog(spark, str(tmp_path / "tables"))
    write_export(upload_dir, "good.csv", line("O1"), line("O1"))
    write_export(upload_dir, "bad.csv", line("O2"), "oops")
    staging.load_folder(str(upload_dir))
    assert [row.order_id for row in staging.events().collect()] == ["O1", "O1"]
    assert_same_rows(
        staging.rejected_lines().collect(), [("bad.csv", 3, "field_count", "oops", 0)]
    )

    write_export(upload_dir, "bad.csv", line("O2"))
    write_export(upload_dir, "empty.csv")
    staging.load_folder(str(upload_dir))
    staging.load_folder(str(upload_dir))
    assert sorted(row.order_id for row in staging.events().collect()) == [
        "O1",
        "O1",
        "O2",
    ]
    assert_same_rows(
        staging.verdicts().select("file_name", "upload_no", "is_loaded").collect(),
        [
            ("good.csv", 0, True),
            ("bad.csv", 0, False),
            ("bad.csv", 1, True),
            ("empty.csv", 1, True),
        ],
    )
