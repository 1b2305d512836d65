from __future__ import annotations

from datetime import date, timedelta

import pytest

from dunlake.cli import build_parser, main
from dunlake.commands import COMMANDS
from dunlake.sources.parquet import read_table
from tests.support import assert_rows_equal, write_files


def test_options_are_derived_from_job_signatures():
    def parse(command_line):
        return vars(build_parser().parse_args(command_line.split()))

    assert parse("collection_worklist here --cutoff 2025-06-30 --quiet-days 10") == {
        "job": "collection_worklist",
        "source": "here",
        "cutoff": date(2025, 6, 30),
        "quiet_days": 10,
        "output": None,
    }
    assert parse("refresh_and_publish lake --retry-delay 1.5")[
        "retry_delay"
    ] == timedelta(seconds=1.5)
    assert parse("deduplicate_bronze lake --tables a b")["tables"] == ["a", "b"]
    assert parse("ingest_raw_folder raw lake --multi-line")["multi_line"] is True


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(f"  {name} " in help_text for name in COMMANDS)


def test_refresh_requires_lake_root():
    with pytest.raises(SystemExit):
        main(["refresh_lake"])


def test_report_runs_on_refreshed_lake(spark, lake_root, tmp_path, capsys):
    main(["refresh_lake", lake_root])
    assert "kpi_deuda_categoria" in capsys.readouterr().out

    main(
        [
            "top_debtors_by_category",
            lake_root,
            "--top",
            "1",
            "--output",
            f"{tmp_path}/top",
        ]
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/top"),
        [
            ("CRÉDITO", 1, 1, "Cliente_1", 75.0, 1),
            ("TARJETA", 1, 1, "Cliente_1", 200.0, 1),
            (None, 1, 5, "Cliente_5", 80.0, 1),
        ],
    )


def test_streaming_command_awaits_termination(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing", {"productos/a.csv": "header\n1, Plan ,salud\n"}
    )
    main(["stream_to_silver", "productos", landing, f"{tmp_path}/silver"])
    assert_rows_equal(read_table(spark, f"{tmp_path}/silver"), [(1, "Plan", "SALUD")])
