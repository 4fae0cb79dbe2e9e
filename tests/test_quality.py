"""Test data quality checks against invalid tables that a correct build would never produce."""

import pytest
from pyspark.sql.functions import lit

from lapwing.operators.frames import create_literal_df
from lapwing.plans.export import verify_export
from lapwing.quality.entries import (
    missing_driver_meta,
    session_type_quarantine,
    zero_laps_warning,
)
from lapwing.quality.gold import conformance, verify_models
from lapwing.quality.incidents import get_incident_log
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, to_ddl
from tests.support.compare import collect_sorted_rows
from tests.support.sources import driver_entry, lap, session, write_source

# Synthetic rows that violate every value constraint.
BAD_ROWS = {
    "sessions": {"session_key": 1, "session_type": "race", "year": 2027},
    "lap_times": {
        "session_key": 1,
        "driver_number": 1,
        "lap_number": 0,
        "lap_duration": 0,
        "compound": "Soft",
    },
    "driver_season_stats": {
        "driver_number": 1,
        "year": 2022,
        "total_laps": -2,
        "total_race_laps": -1,
        "avg_lap_duration_seconds": 0,
        "fastest_lap_seconds": -1,
    },
}


@pytest.fixture
def broken(spark):
    """Return each gold table with three copies of its invalid row and two all-null rows."""
    return {
        name: create_literal_df(
            spark, [row] * 3 + [{}] * 2, to_ddl(PUBLISHED_SCHEMAS[name])
        )
        for name, row in BAD_ROWS.items()
    }


def test_model_checks_count_null_rows_and_distinct_duplicate_or_invalid_values(
    warehouse, broken
):
    report = verify_models(warehouse, broken)
    assert not report.passed
    for row in report.results.collect():
        null_count = (
            2 if row.column_name in BAD_ROWS[row.model.removeprefix("gold_")] else 5
        )
        # The two all-null rows count as a duplicate for composite keys, but not for single columns.
        expected = {"not_null": null_count, "unique_combination": 2}
        assert row.failures == expected.get(row.test, 1), row


@pytest.mark.parametrize("name", PUBLISHED_SCHEMAS)
def test_export_checks_count_failing_rows(warehouse, broken, name):
    expected = {"session_key_unique": 2, "composite_pk_unique": 3}
    for column in PUBLISHED_SCHEMAS[name]:
        expected[f"{column}_not_null"] = 2 if column in BAD_ROWS[name] else 5
    report = verify_export(warehouse, name, broken[name])
    assert not report.passed
    for row in report.results.collect():
        assert row[1:] == (5, expected.get(row.check_name, 3), False), row


def test_schema_conformance_fails_on_type_mismatch_or_missing_column(broken):
    laps = broken["lap_times"].withColumn("lap_duration", lit(1.0)).drop("compound")
    mismatches = conformance("lap_times", laps).where("NOT type_matches")
    assert collect_sorted_rows(
        mismatches, "column_name", "null_violations", "passed"
    ) == [
        ("compound", 5, False),
        ("lap_duration", 0, False),
    ]


def test_errors_and_warnings_share_one_incident_log(spark, tmp_path, warehouse):
    session_types = ["Race", "Testing", "Testing", None]
    source = write_source(
        tmp_path,
        sessions=[
            session(key, session_type=session_type)
            for key, session_type in enumerate(session_types, start=1)
        ],
        drivers=[driver_entry("Ada LOVE", "Alpha", driver_number=2)],
        laps=[lap(1)],
    )
    for job in (missing_driver_meta, zero_laps_warning, session_type_quarantine):
        job(spark, source, warehouse.root)
    incidents = get_incident_log(warehouse).read()
    assert collect_sorted_rows(
        incidents, "severity", "problem", "subject", "row_count"
    ) == [
        ("error", "driver-seasons with laps but no driver record", "rows", 1),
        ("warning", "driver-seasons without laps", "rows", 1),
        ("warning", "unforeseen session type", None, 1),
        ("warning", "unforeseen session type", "Testing", 2),
    ]
