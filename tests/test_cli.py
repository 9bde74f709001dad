"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from hydrostar import cli
from tests.compare import collect_rows


def test_load_detect_and_report_from_stored_warehouse(
    spark, small_town, tmp_path, capsys
):
    warehouse_path = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "report")
    cli.main(
        ["load_warehouse", "--source", str(small_town), "--target", warehouse_path]
    )
    assert "|fact_consumption|57" in capsys.readouterr().out
    cli.main(["run_detector", "--target", warehouse_path, "--threshold", "3"])
    cli.main(
        [
            "anomalies_by_neighborhood",
            "--source-store",
            warehouse_path,
            "--output",
            report_path,
        ]
    )
    assert collect_rows(spark.read.parquet(report_path)) == [("Center", 2)]


def test_write_job_requires_target():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["load_warehouse", "--source", "x"])
