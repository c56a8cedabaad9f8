"""Tests common to all jobs: empty input handling and running from the CLI."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import write_tables, zone
from wattcurve import cli
from wattcurve.jobs import JOBS
from wattcurve.plans import migration
from wattcurve.settings import ForestSettings, Settings

EMPTY_INPUT_ROW_COUNTS = {
    "run_all_stages": 1,
    "archive_finished_run": 1,
    "check_run_outputs": 11,
    "compare_models": 8,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (migration.CACHE_FOLDER, migration.RUNS_FOLDER):
        (data_dir / name).mkdir()
    return write_tables(data_dir, market_zones=[zone()])


def test_settings_are_read_from_toml(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("run_date = 2025-01-02\n[forest]\ntrees = 5\n")
    assert Settings.from_file(settings_path) == Settings(
        date(2025, 1, 2), forest=ForestSettings(trees=5)
    )
    settings_path.write_text("[forest]\nbushes = 5\n")
    with pytest.raises(TypeError, match="bushes"):
        Settings.from_file(settings_path)


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_cli_runs_selected_stages(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = [
        "--data",
        tiny_dir,
        "--output",
        str(tmp_path),
        "--result",
        str(tmp_path / "result"),
    ]
    cli.main(["run_all_stages", *path_args, "--stages", "sync", "features"])

    result = pq.read_table(tmp_path / "result")
    assert result.num_rows == pq.read_table(f"{tiny_dir}/market_zones.parquet").num_rows
    assert sum(result["feature_rows"].to_pylist()) > 0
    assert not (tmp_path / "model").exists()
