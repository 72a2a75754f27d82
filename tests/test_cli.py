import json

import pytest

from starwright.cli import main
from starwright.jobs import discover_jobs
from tests.comparing import read_csv_output


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr("starwright.cli.get_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_stored_analyses_are_listed(capsys):
    main(["list_analyses", "--verbose"])
    stdout = capsys.readouterr().out
    assert "1. Which genres are rated best?" in stdout
    assert "GROUP BY start_year" in stdout


def test_job_keyword_arguments_are_exposed_as_cli_options(tiny_csv_dir, tmp_path):
    options = [
        "--dimensions",
        "year",
        "is_adult",
        "--measure",
        "average_rating",
        "--output",
        str(tmp_path),
    ]
    main(["export_cube", tiny_csv_dir, *options])
    assert read_csv_output(tmp_path)[1] == [
        ["9.0", "2000", "True"],
        ["8.0", "2000", "False"],
        ["6.0", "2002", "False"],
    ]


def test_save_option_writes_result_as_csv(tiny_csv_dir, tmp_path):
    main(["dim_date", tiny_csv_dir, "--year-extension", "0", "--save", str(tmp_path)])
    assert [year for year, _ in read_csv_output(tmp_path)[1]] == [
        "2000",
        "2001",
        "2002",
    ]


def test_invalid_arguments_exit_with_error_message(tiny_csv_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["export_cube", tiny_csv_dir, "--dimensions", "colour"])
    assert exc_info.value.code == 2
    assert "Unknown dimension colour; choose from year" in capsys.readouterr().err
