"""End-to-end tests for the CLI commands, configured through a settings file."""

from datetime import date
from pathlib import Path
from shutil import copy

import pytest
from wardledger.cli.commands import BAD_USAGE, OK
from wardledger.cli.main import main
from wardledger.cli.settings import Settings
from wardledger.errors import SettingsError
from wardledger.sources.stores import FolderStore

QUARTER = "2024-10-01 2024-12-31"
EXAMPLE_SETTINGS = Path(__file__).parents[1] / "examples" / "settings.toml"


@pytest.fixture
def run(spark, database, awkward_dir, tmp_path):
    """Return a function that runs a CLI command. The site API is stubbed with local files."""
    settings = f"""
        stores.sites = {{ url = "{database.url}", readers = 2 }}
        stores.care.folder = "{awkward_dir}"
        stores.central.folder = "{tmp_path}/central"
        stores.archive.folder = "{tmp_path}/archive"
        load.source = "sites"
        load.target = "central"
        load.archive = "archive"
        load.state = "{tmp_path}/state"
        load.register = "{tmp_path}/register"
        reporting.source = "care"
        reporting.results = "{tmp_path}/reports"
        api.url = "{tmp_path.as_uri()}/{{tx_indicator}}-{{site_id}}.json"
        api.responses = "{tmp_path}/responses"
        api.options.callers = 2
        reconciliation.output = "{tmp_path}"
        streaming = {{ landing = "{tmp_path}/in", output = "{tmp_path}/live", checkpoints = "{tmp_path}/checkpoints" }}
    """

    def run_command(command_line, extra_settings=""):
        (tmp_path / "settings.toml").write_text(settings + extra_settings)
        return main(
            ["--settings", str(tmp_path / "settings.toml"), *command_line.split()],
            spark,
        )

    return run_command


@pytest.fixture
def register(make, database):
    rows = [
        (1, 1, 1, "2024-01-01"),
        (2, 1, 2, "2024-02-01"),
        (3, 2, 1, "2024-03-01"),
        (4, 2, None, "2024-04-01"),
    ]
    database.append(
        make.table("patients", "record_id site_id patient_id updated_at", rows),
        "patients",
    )


def test_query_accepts_period_without_settings_file(spark, awkward_dir, folder):
    options = [
        awkward_dir,
        "--period",
        "2024-02-01",
        "2024-02-29",
        "--output",
        folder.path,
    ]
    assert (
        main(
            [
                "--settings",
                "absent",
                "query",
                "indicator_current_on_treatment",
                *options,
            ],
            spark,
        )
        == OK
    )
    saved_df = FolderStore(folder).read("indicator_current_on_treatment")
    assert saved_df.select("month_end").distinct().collect() == [(date(2024, 2, 29),)]
    assert main(["query", "orphan_records", *options], spark) == BAD_USAGE


@pytest.mark.parametrize("dates", ["2024-10-01 2024-13-01", "2024-12-31 2024-10-01"])
def test_rejects_invalid_dates_before_spark_starts(dates):
    with pytest.raises(SystemExit) as exc_info:
        main(["report", *dates.split()])
    assert exc_info.value.code == BAD_USAGE


def test_example_settings_read_password_from_environment(spark, monkeypatch):
    settings = Settings(spark, EXAMPLE_SETTINGS)
    monkeypatch.delenv("SITES_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="SITES_PASSWORD"):
        settings.store("load.source")
    # Dummy password, used only in this test.
    monkeypatch.setenv("SITES_PASSWORD", "made-up")
    assert settings.store("load.source").database.options["password"] == "made-up"
