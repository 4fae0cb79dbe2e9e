"""Tests for the fetch and consistency audits, with hand-computed expected results."""

from lapwing.plans.ingest import refetch_plan
from lapwing.quality.consistency import (
    circuit_name_variants,
    lap_timing_consistency,
    session_calendar_audit,
)
from lapwing.quality.coverage import pit_lap_alignment
from tests.support.compare import collect_sorted_rows
from tests.support.sources import at, lap, api_response, session, stop, write_source


def test_key_range_is_refetched_only_if_all_requests_failed(spark, tmp_path):
    # The malformed bodies are synthetic test data.
    cases = [
        (0, 500, None),
        (0, 200, "[{"),
        (10, 503, None),
        (10, 200, []),
        (20, 404, None),
    ]
    responses = [
        api_response(
            number, "laps", body, status=status, min_key=min_key, max_key=min_key + 9
        )
        for number, (min_key, status, body) in enumerate(cases)
    ]
    source = write_source(
        tmp_path, api_responses=[*responses, api_response(9, "drivers", "<html>")]
    )
    assert collect_sorted_rows(refetch_plan(spark, source)) == [("laps", 0, 9, 2, 1)]


def test_pit_stops_are_counted_by_recorded_lap(spark, tmp_path):
    laps = [lap(number, is_pit_out_lap=number in (3, 6)) for number in range(1, 7)]
    pit = [stop(number, 20.0) for number in (3, 3, 6, 5, 1, 9)]
    source = write_source(tmp_path, sessions=[session()], laps=laps, pit=pit)
    assert collect_sorted_rows(pit_lap_alignment(spark, source)) == [
        (2024, 5, 2, 1, 1, 1)
    ]


def test_calendar_audit_reports_each_inconsistency(spark, tmp_path):
    sessions = [
        session(1),
        session(2, year=2023, date_end=at(0)),
        session(3, date_end=None),
    ]
    starts = {1: 0, 2: 0, 3: -1}
    laps = [
        lap(1, session_key=key, date_start=at(start)) for key, start in starts.items()
    ]
    audit = session_calendar_audit(
        spark, write_source(tmp_path, sessions=sessions, laps=laps)
    )
    assert collect_sorted_rows(audit, "session_key", "problem") == [
        (2, "ends_before_start"),
        (2, "laps_after_end"),
        (2, "year_differs_from_start"),
        (3, "laps_before_start"),
        (3, "laps_without_end"),
    ]


def test_lap_times_must_match_sectors_and_start_times_within_tolerance(spark, tmp_path):
    sectors = {"duration_sector_1": 30.0, "duration_sector_2": 30.0}
    laps = [
        lap(1, date_start=at(0), duration_sector_3=30.002, **sectors),
        lap(2, date_start=at(91), duration_sector_3=30.003, **sectors),
        lap(3, date_start=at(182.001)),
        lap(5, date_start=at(999)),
        lap(1, session_key=2, duration_sector_3=30.0, **sectors),
    ]
    source = write_source(tmp_path, laps=laps)
    assert collect_sorted_rows(lap_timing_consistency(spark, source)) == [
        (1, 2, 1, 2, 1)
    ]


def test_circuit_name_variant_maps_to_most_common_spelling(spark, tmp_path):
    names = ["Old Mill", "Old Mill", "old-mill", "Öld Mill", "Quay"]
    sessions = [session(key, circuit_short_name=name) for key, name in enumerate(names)]
    variants = circuit_name_variants(spark, write_source(tmp_path, sessions=sessions))
    assert collect_sorted_rows(variants) == [("old-mill", 1, "Old Mill", 2)]
