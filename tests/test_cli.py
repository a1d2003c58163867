"""Test the CLI and check that both it and the README list every plan."""

from pathlib import Path

import pytest

from lastleg.catalog import get_all_plans
from lastleg.cli import main


def test_cli_and_readme_list_every_plan(capsys):
    main(["list"])
    cli_output = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in get_all_plans()
        if name not in cli_output or f"`{name}`" not in readme
    ] == []


def test_plan_accepts_parameters_as_cli_options(spark, messy_dir, tmp_path):
    main(
        ["event_preview", messy_dir, "--rows", "3", "--save", str(tmp_path / "preview")]
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_refresh_builds_summaries_from_csv_uploads(spark, tmp_path, capsys):
    lines = [
        "header",
        "R1,O1,,1,PendingAssignment,2025-01-10 10:00:00",
        "R1,O1,P1,1,Delivered,2025-01-10 10:30:00",
    ]
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "day.csv").write_bytes("\r\n".join(lines).encode())
    main(
        [
            "refresh",
            str(tmp_path / "tables"),
            "--uploads",
            str(tmp_path / "uploads"),
            "--rules",
            "documented",
        ]
    )
    assert "requestor_statistics" in capsys.readouterr().out
    published_df = spark.read.parquet(
        f"{tmp_path}/tables/published/delivery_statistics_documented"
    )
    assert published_df.first().time_to_deliver == 30
    main(
        [
            "sql",
            str(tmp_path / "tables"),
            "SELECT time_to_deliver FROM delivery_statistics_documented",
        ]
    )
    assert "30.00" in capsys.readouterr().out


def test_user_error_exits_with_one_line_message(spark, messy_dir, tmp_path):
    with pytest.raises(
        SystemExit, match="lastleg: no table has been written at .*models/churn"
    ):
        main(
            ["requestor_churn_risk", messy_dir, "--output", str(tmp_path), "--no-train"]
        )
