from pathlib import Path

import pytest

from lapwing.cli import DATA_QUALITY_FAILURE, main
from lapwing.registry import get_all_jobs
from tests.support.compare import collect_sorted_rows
from tests.support.sources import driver_entry, lap, api_response, session, write_source
from tests.support.weekend import make_weekend_responses

JOB_CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "jobs.md"


@pytest.fixture
def source(spark, tmp_path) -> str:
    sessions = [session(1), session(2), session(3, session_type="Testing")]
    return write_source(
        tmp_path, sessions=sessions, laps=[lap(1)], drivers=[driver_entry("Ada", None)]
    )


def test_passes_options_to_job_and_writes_output(spark, source, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "plan_key_batches",
                "--source",
                source,
                "--batch-size=2",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (1, 1, 2, 2),
        (2, 3, 3, 1),
    ]


def test_reports_run_on_ingested_tables(spark, tmp_path, warehouse):
    source = write_source(tmp_path, api_responses=make_weekend_responses())
    output = f"{tmp_path}/result"
    assert (
        main(["ingest_all_restartable", "--source", source, "--target", warehouse.root])
        == 0
    )
    assert main(["race_strategies", "--built", warehouse.root, "--output", output]) == 0
    strategies = collect_sorted_rows(
        spark.read.parquet(output), "driver_number", "strategy", "stop_laps"
    )
    assert strategies == [
        (7, "MEDIUM-HARD", "3"),
        (23, "SOFT-INTERMEDIATE-UNKNOWN", "2,4"),
        (58, "SOFT", None),
    ]


def test_failed_check_fails_end_to_end_pipeline(spark, tmp_path, warehouse):
    source = write_source(
        tmp_path, api_responses=[api_response(1, "laps", [lap(1, -1.0)])]
    )
    arguments = ["landing_to_exports", "--source", source, "--target", warehouse.root]
    assert main(arguments) == DATA_QUALITY_FAILURE
    assert (
        spark.read.parquet(f"{warehouse.root}/exports/lap_times.parquet").count() == 1
    )


def test_timestamp_option_is_parsed_as_utc(source, capsys):
    main(["lap_times_change_feed", "--source", source, "--since", "2024-05-26T13:00"])
    assert "inserted" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, status",
    [
        ("contract_checks_lap_times", 0),
        ("contract_checks_sessions", DATA_QUALITY_FAILURE),
        ("quarantine_drivers", DATA_QUALITY_FAILURE),
        ("session_type_quarantine", 0),
    ],
)
def test_failed_checks_and_errors_fail_the_run_but_warnings_do_not(
    source, warehouse, name, status
):
    assert main([name, "--source", source, "--target", warehouse.root]) == status


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.skipif(
    not JOB_CATALOGUE_PATH.exists(), reason="the documentation is not in this checkout"
)
def test_documentation_lists_all_jobs():
    assert set(get_all_jobs()) <= set(
        JOB_CATALOGUE_PATH.read_text(encoding="utf-8").split("`")
    )
