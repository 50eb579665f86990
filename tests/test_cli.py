"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.rows import to_tuples
from waybill import cli


@pytest.mark.parametrize(
    "command",
    [
        "archive_change_log data",
        "arpu data --period soon",
        "discount_top_clients data --rate half",
    ],
)
def test_missing_or_invalid_option_raises_usage_error(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(command.split())


def test_runs_job_and_saves_result(spark, folders, tmp_path):
    source, _ = folders()
    output_path = str(tmp_path / "result")
    cli.main(["arppu", source, "--period", "2025-07", "--save", output_path])
    assert to_tuples(spark.read.parquet(output_path)) == [(7000, 1, 7000)]
