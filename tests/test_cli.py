"""Tests for CLI argument parsing and command dispatch."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from uptally import Period, cli
from uptally.definitions import load_definition
from uptally.plans import availability
from uptally.sources.tables import Table


def test_every_command_supports_help(capsys):
    for args in [[], *([name] for name in cli.COMMANDS)]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--as-of DATE" in capsys.readouterr().out


@pytest.mark.parametrize("months", ["2013-01-01", "2013-01-01:soon"])
def test_invalid_month_range_exits_with_usage_error(months):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["monthly_availability", "--source", "tables", "--months", months])
    assert exc_info.value.code == 2


def test_prints_result_using_rules_file(spark, awkward_dir, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("fixed_bonus_type = 4711")
    command = f"fixed_ledger --source {awkward_dir} --month 15.10.2013"
    cli.main([*command.split(), "--rules", f"{tmp_path}/rules.toml"], spark)
    assert "4711" in capsys.readouterr().out


def test_writes_result_for_multiple_periods(spark, awkward, awkward_dir, tmp_path):
    periods = ["2013-10-01:2013-10-08", "01.10.2013:01.01.2014"]
    command = f"custom_period_availability --source {awkward_dir} --output {tmp_path}/out --periods"
    cli.main(command.split() + periods, spark)
    expected = availability.custom_period_availability(
        awkward, [Period.of(*period.split(":")) for period in periods]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_publishes_ledger_from_loaded_tables(spark, awkward_dir, tmp_path):
    source_args = f"--source loaded:{tmp_path}/store --alerts {awkward_dir}"
    for command in [
        f"tracker_load --source {awkward_dir} --target {tmp_path}/store",
        f"sla_config_load --source {awkward_dir} --target {tmp_path}/store",
        f"store_steps {source_args} --target {tmp_path}/steps",
        f"publish_ledger {source_args} --steps {tmp_path}/steps --target {tmp_path} --as-of 15.07.2014",
    ]:
        cli.main(command.split(), spark)
    published_df = Table(spark, str(tmp_path)).read()
    assert_matches_sql(
        published_df, awkward_dir, load_definition("bonus_ledger_publish")
    )


def test_stream_processes_all_available_data(spark, awkward_dir, tmp_path):
    path_args = (
        f"--source {awkward_dir} --target {tmp_path}/job --output {tmp_path}/out"
    )
    cli.main(f"stream_alert_events {path_args}".split(), spark)
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, awkward_dir, load_definition("stream_alert_events"))
