"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from porchlight import cli
from tests.support import (
    make_arrow_table,
    make_eligible_renters,
    collect_values,
    write_tables,
)

PROVIDER_ARGS = ["--provider", "tests.providers:accepting_provider"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_list_shows_description_for_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())


def test_describe_shows_job_settings(capsys):
    assert cli.main(["describe", "build_scored_audience"]) == 0
    assert "  threshold = 0.3" in capsys.readouterr().out.splitlines()


def test_watch_audience_ingests_new_files_incrementally(tmp_path, store, capsys):
    tables = make_eligible_renters(1)
    landing_dir = tmp_path / "renter_activity.parquet"
    for name in ("renter_profiles", "suppression_list"):
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), tmp_path / f"{name}.parquet"
        )
    command = ["watch", "audience", "--data", str(tmp_path), "--store", store.root.path]

    def run_expecting_error() -> str:
        with pytest.raises(SystemExit):
            cli.main(command)
        return capsys.readouterr().err

    def ingest_and_check_membership(search_count: int) -> bool:
        if search_count:
            events = make_arrow_table(
                "renter_activity", tables["renter_activity"][:search_count]
            )
            pq.write_table(events, landing_dir / f"{search_count}.parquet")
        assert cli.main([*command, "--run-date", "2024-04-25"]) == 0
        return "r0" in capsys.readouterr().out

    assert "must be a folder" in run_expecting_error()
    landing_dir.mkdir()
    assert "missing a required argument: 'run_date'" in run_expecting_error()
    assert [
        ingest_and_check_membership(search_count) for search_count in (0, 2, 1)
    ] == [False, False, True]


def test_job_applies_settings_and_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_eligible_renters(1))
    output_dir = str(tmp_path / "result")
    settings = ["--set", "run_date=2024-04-02", "--set", 'rules={"inactive_days": 60}']
    assert (
        cli.main(
            [
                "job",
                "build_audience",
                "--data",
                data_dir,
                "--output",
                output_dir,
                *settings,
            ]
        )
        == 0
    )
    assert collect_values(spark.read.parquet(output_dir), "days_since_login") == [61]


def test_job_rejects_unknown_setting(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["job", "historical_average", "--data", str(tmp_path), "--set", "day=1"]
        )
    assert "it has: run_date" in capsys.readouterr().err


def test_run_sends_campaign_and_exits_nonzero_on_validation_failure(tmp_path, store):
    def run_cli(renter_count, run_date):
        data_dir = write_tables(
            tmp_path / run_date, **make_eligible_renters(renter_count)
        )
        path_args = ["--data", data_dir, "--store", store.root.path]
        return cli.main(
            [
                "run",
                "--campaign",
                "spring",
                "--run-date",
                run_date,
                "--run-id",
                "cli",
                *path_args,
                *PROVIDER_ARGS,
            ]
        )

    assert [run_cli(2, "2024-04-24"), run_cli(5, "2024-04-25")] == [0, 1]
    assert collect_values(store.ledger.read(), "renter_id") == ["r0", "r1"]
