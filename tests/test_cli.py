"""Test the CLI and its settings file."""

import json
from datetime import date
from pathlib import Path

import pytest

from perigee.cli import main
from perigee.config import load_settings
from perigee.sources.table import Table


@pytest.fixture
def config(tmp_path, small_extracts) -> str:
    folders = {
        name: tmp_path / name for name in ("bronze", "silver", "gold", "control")
    }
    lines = [
        f'{name} = "{path}"'
        for name, path in (folders | {"landing": small_extracts}).items()
    ]
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        "\n".join(["[folders]", *lines, "[load]", "run_date = 2024-12-30"])
    )
    return str(config_path)


def read_stdout_records(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_lake_commands_run_end_to_end(spark, config, capsys, tmp_path, small_extracts):
    assert main(["adopt", "--config", config, small_extracts]) == 0
    assert main(["load", "--config", config]) == 0
    (attempt,) = read_stdout_records(capsys)
    assert (attempt["start_date"], attempt["status"]) == ("2024-12-30", "completed")

    mart = Table(spark, str(tmp_path / "gold" / "near_earth_approaches"))
    loaded_count = mart.read().count()
    assert 0 < loaded_count <= attempt["inserted"]
    assert main(["maintain", "--config", config]) == 0
    assert {report["stage"] for report in read_stdout_records(capsys)} == {
        "bronze",
        "silver",
        "gold",
    }
    assert main(["rebuild-gold", "--config", config]) == 0
    rebuilt_count = mart.read().count()
    assert rebuilt_count > loaded_count
    assert main(["refresh-gold", "--config", config]) == 0
    assert mart.read().count() == rebuilt_count

    assert main(["deduplicate", "--config", config]) == 0
    output = str(tmp_path / "constraints")
    assert (
        main(
            [
                "report",
                "silver_constraint_check",
                "--config",
                config,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output).filter("rule = 'repeated_key'").first().violations
        == 0
    )


def test_load_fails_when_window_has_no_feed(spark, config, capsys):
    assert main(["load", "--config", config, "--run-date", "2000-01-01"]) == 1
    assert [attempt["status"] for attempt in read_stdout_records(capsys)] == ["failed"]


def test_listed_job_runs_and_writes_output(spark, capsys, tmp_path, small_extracts):
    assert main(["jobs"]) == 0
    assert "silver_constraint_check" in capsys.readouterr().out
    output = str(tmp_path / "result")
    assert (
        main(["run", "silver_constraint_check", small_extracts, "--output", output])
        == 0
    )
    assert spark.read.parquet(output).count() == 8


def test_loads_example_settings():
    settings = load_settings(str(Path(__file__).parents[1] / "perigee.example.toml"))
    assert settings.service.connections == 8 and isinstance(settings.run_date, date)
