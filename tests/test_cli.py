"""Tests that the CLI exposes every job and parses its options into the correct types."""

import inspect
from datetime import date

import pytest

from starmart import cli
from starmart.jobs import discover_jobs
from tests.support import assert_matches_sql, read_library_sql


def parse_cli_args(*args):
    return vars(cli.build_parser().parse_args(args))


def test_parsed_options_match_job_signatures():
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        signature = inspect.signature(job)
        required = [
            p.name for p in signature.parameters.values() if p.default is p.empty
        ]
        options = vars(parser.parse_args([name, *required[1:]]))
        assert options.pop("job") is job
        assert {"spark", *options} == {*signature.parameters, "save_to", "show"}


def test_options_are_converted_to_their_declared_types(tmp_path):
    (tmp_path / "f.json").write_text('{"year": [2024]}')
    slice_args = parse_cli_args(
        "slice_sales", "in", "--by", "year", "week", "--where", f"{tmp_path}/f.json"
    )
    assert (slice_args["by"], slice_args["where"]) == (
        ["year", "week"],
        {"year": [2024]},
    )
    assert parse_cli_args("slice_sales", "in", "--where", "{}")["where"] == {}
    assert (
        parse_cli_args("load_dim_user", "in", "--with-billing")["with_billing"] is True
    )
    forecast_args = parse_cli_args(
        "forecast_daily_revenue", "in", "--start", "2025-01-01", "--days", "7"
    )
    assert (forecast_args["start"], forecast_args["days"]) == (date(2025, 1, 1), 7)


def test_unknown_job_exits_with_usage_error():
    with pytest.raises(SystemExit):
        parse_cli_args("no_such_job")


def test_main_shows_or_saves_result(spark, messy_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["top_refund_days", messy_dir, "--top", "1"])
    assert "number_of_returns" in capsys.readouterr().out
    cli.main(["time_bounds", messy_dir, "--save-to", f"{tmp_path}/bounds"])
    saved_df = spark.read.parquet(f"{tmp_path}/bounds")
    assert_matches_sql(saved_df, messy_dir, read_library_sql("time_bounds"))
