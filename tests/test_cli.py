"""Tests for the command-line interface."""

from datetime import date

import pytest

from ledgerline import cli
from ledgerline.plans.enrolment.networks import NetworkRule


def test_options_are_parsed_using_job_parameter_types():
    argv = [
        "network_notices",
        "in",
        "--batch-date",
        "2018-02-03",
        "--rules",
        "East=N1,N3",
        "West=NX:A",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.source, options.batch_date, options.target) == (
        "in",
        date(2018, 2, 3),
        None,
    )
    assert options.rules == [
        NetworkRule("East", ("N1", "N3")),
        NetworkRule("West", ("NX",), ("A",)),
    ]


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_job_writes_result_to_output_path(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        [
            "stalest_tables",
            sample_dir,
            "--count",
            "3",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert [row.seq for row in spark.read.parquet(str(tmp_path / "out")).collect()] == [
        1,
        2,
        3,
    ]
