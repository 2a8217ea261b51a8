"""Tests for the command-line interface."""

from datetime import date

import pytest

from cashweir.cli import CHECKS_FAILED, build_parser, main
from cashweir.commands import discover_commands
from cashweir.period import Period
from cashweir.sources.csv_files import read_csv
from tests.banks import write_csv_extracts
from tests.comparing import collect_sorted_rows


def test_every_command_has_help(capsys):
    parser = build_parser()
    for name in discover_commands():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save-to" in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    options = parse(
        [
            "score_backtest",
            "--data-dir",
            "in",
            "--period",
            "2026-01-01/2026-03-31",
            "--horizon-days",
            "90",
        ]
    )
    assert (options.period, options.horizon_days) == (
        Period(date(2026, 1, 1), date(2026, 3, 31)),
        90,
    )
    assert parse(
        ["effective_risk_band", "--data-dir", "in", "--as-of", "2026-01-31"]
    ).as_of == date(2026, 1, 31)
    with pytest.raises(SystemExit, match="2"):
        parse(["score_backtest"])


def test_result_is_saved_and_printed(spark, bank, out, capsys):
    data_dir = bank(
        bank_customers=[
            {},
            {"customer_id": "C2", "region": "South"},
            {"customer_id": "C3", "segment": None},
        ]
    )
    query_args = [
        "--measures",
        "total_customers",
        "--by",
        "region",
        "--where",
        '{"segment": ["Mass"]}',
    ]
    assert (
        main(
            [
                "measure_on_demand",
                "--data-dir",
                data_dir,
                *query_args,
                "--save-to",
                out.path,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(read_csv(out, "region string, total_customers int")) == [
        ("North", 1),
        ("South", 1),
    ]
    assert "South" in capsys.readouterr().out


def test_failed_checks_return_dedicated_exit_code(spark, tmp_path, out):
    dir_args = [
        "--input-dir",
        write_csv_extracts(tmp_path / "in"),
        "--output-dir",
        out.path,
    ]
    assert (
        main(
            ["bronze_to_silver", *dir_args, "--expected-customers", "1", "--no-stamped"]
        )
        == CHECKS_FAILED
    )
