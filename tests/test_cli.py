"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from hirelens import cli
from hirelens.catalog import JOBS
from hirelens.sources import Database

TODAY = date(2030, 1, 7)


def parse(command: str) -> dict:
    return vars(cli.build_parser(TODAY).parse_args(command.split()))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse("--help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_dates_default_to_today_and_other_dates_are_required(capsys):
    assert parse("weekly_skills --source in")["run_date"] == TODAY
    assert parse("daily_run --source in")["run_dates"] == [TODAY]
    with pytest.raises(SystemExit):
        parse("missed_weeks_metrics --source in")
    assert "required: --first-run, --last-run" in capsys.readouterr().err


def test_naive_timestamp_is_parsed_as_utc():
    options = parse(
        "refresh_daily_metrics --source in --target out --loaded-before 2024-06-03T05:00"
    )
    assert options["loaded_before"] == datetime(2024, 6, 3, 5, tzinfo=UTC)


def test_jdbc_source_reads_credentials_from_environment(monkeypatch):
    # The URL and credentials are dummy values for this test.
    url = "jdbc:postgresql://db.invalid/jobs"
    credentials = {"user": "someone", "password": "made=up"}
    monkeypatch.setenv("DB_USER", credentials["user"])
    monkeypatch.setenv("DB_PASSWORD", credentials["password"])
    monkeypatch.setenv("DB_CONNECTIONS", "3")
    options = parse(f"backfill_run --source {url} --target out")
    assert options["source"] == Database(
        url, credentials | {"driver": "org.postgresql.Driver"}, connections=3
    )
    assert options["target"] == "out"
