"""Tests for silver and gold model business rules, using hand-calculated expected results."""

import pytest

from lapwing import Timing
from lapwing.domain import FLAG_COLUMNS
from lapwing.models.runs import get_laps_with_runs, get_laps_with_pace
from lapwing.plans.build import gold_driver_season_stats
from lapwing.settings import SMALL_INPUT_BYTES
from tests.support.compare import collect_sorted_rows
from tests.support.sessions import create_session_with_conf
from tests.support.sources import (
    at,
    driver_entry,
    race_control_event,
    lap,
    session,
    stint,
    stop,
    write_source,
)
from tests.support.weekend import RACE, make_weekend_tables


@pytest.fixture
def timing(spark, tmp_path):
    return lambda **tables: Timing.of(spark, write_source(tmp_path, **tables))


def test_race_weekend_end_to_end(spark, tmp_path, warehouse):
    source = write_source(tmp_path, **make_weekend_tables())
    empty_race_stats = (0, None, None, 0, None, 0, 0, 0, 0, 0)
    # The race means are 376.75 / 5, 334.55 / 4 and 149.6 / 2; car 23's pit stops total 42.005 s.
    assert collect_sorted_rows(
        gold_driver_season_stats(spark, source, warehouse.root)
    ) == [
        (
            7,
            2025,
            "Ines QUILL",
            "Heron",
            6,
            5,
            "75.350",
            "69.900",
            1,
            "21.300",
            1,
            1,
            0,
            2,
            3,
        ),
        (7, 2026, "Ines QUILL", "Heron Works", 2, *empty_race_stats),
        (
            23,
            2025,
            "Tam OAKES",
            "Heron",
            5,
            5,
            "83.638",
            "68.800",
            2,
            "21.003",
            1,
            1,
            1,
            0,
            0,
        ),
        (
            58,
            2025,
            "Ravi STORM",
            "Plover",
            4,
            2,
            "74.800",
            "74.600",
            0,
            None,
            1,
            1,
            2,
            0,
            0,
        ),
        (58, 2026, "Ravi STORM", "Plover", 0, *empty_race_stats),
    ]
    laps = warehouse.read("gold.gold_lap_times").where(f"session_key = {RACE}")
    key = ("driver_number", "lap_number")
    # Car 58 has retired, so its last lap window extends to the end of the session.
    assert collect_sorted_rows(laps.where("under_safety_car"), *key) == [
        (7, 4),
        (23, 3),
        (58, 2),
    ]
    assert collect_sorted_rows(laps.where("under_vsc"), *key) == [
        (7, 2),
        (23, 1),
        (58, 1),
    ]
    assert collect_sorted_rows(laps.where("compound = 'UNKNOWN'"), *key) == [
        (23, 4),
        (23, 5),
    ]


def test_sessions_are_deduplicated_by_latest_start_then_latest_row(timing):
    sessions = [
        session(session_name="tied, earlier row"),
        session(session_name="kept", circuit_short_name=None, location=""),
        session(session_name="earlier start", date_start=at(-1)),
        session(session_name="no start", date_start=None),
        session(None, session_name="no key"),
    ]
    columns = ("session_name", "circuit_short_name", "location")
    assert collect_sorted_rows(timing(sessions=sessions).sessions, *columns) == [
        ("kept", "Unknown", "")
    ]


def test_drivers_resolve_to_latest_record_with_non_null_team(timing):
    drivers = [
        driver_entry("Old", "Alpha"),
        driver_entry(None, "Beta", session_key=2),
        driver_entry("Guest", None, session_key=3),
        driver_entry("Unknown session", "Gamma", session_key=9),
        driver_entry("Never a team", None, driver_number=2),
    ]
    resolved = timing(
        sessions=[session(key) for key in (1, 2, 3)], drivers=drivers
    ).drivers
    assert collect_sorted_rows(resolved) == [(1, 2024, None, "Beta")]


def test_laps_are_deduplicated_by_shortest_rounded_duration_then_latest_row(timing):
    laps = [
        lap(1, 90.0006, duration_sector_1=1.0),
        lap(1, 90.0014, duration_sector_1=2.0),
        lap(1, 91.0, duration_sector_1=3.0, is_pit_out_lap=True),
        lap(1, None, duration_sector_1=4.0),
        lap(2, None, is_pit_out_lap=True),
        *(lap(number) for number in (0, -1, None)),
        lap(3, driver_number=None),
    ]
    pit = [stop(2, 25.0), stop(2, 22.5), stop(2, None, row_id=99), stop(7, 20.0)]
    columns = ("lap_duration", "duration_sector_1", "is_pit_out_lap", "pit_duration")
    assert collect_sorted_rows(
        timing(laps=laps, pit=pit).laps(*columns), "lap_number", *columns
    ) == [
        (1, "90.001", "2.000", False, None),
        (2, None, None, True, "22.500"),
    ]


def test_overlapping_stints_resolve_to_alphabetically_first_compound(timing):
    stints = [
        stint(-5, 2, "soft"),
        stint(2, 2, "Hard"),
        stint(3, 4, "WET"),
        stint(4, 4, "SOFT "),
        stint(6, 5, "HARD"),
        stint(None, 9, "HARD"),
        stint(5, None, "HARD"),
    ]
    laps = timing(laps=list(map(lap, range(1, 6))), stints=stints).laps(
        "compound", "has_stint"
    )
    assert collect_sorted_rows(laps, "lap_number", "compound", "has_stint") == [
        (1, "SOFT", True),
        (2, "HARD", True),
        (3, "WET", True),
        (4, "UNKNOWN", True),
        (5, "UNKNOWN", False),
    ]


# Each case is ([(lap number, start time)], safety car time, expected flagged laps), in seconds.
WINDOW_CASES = {
    "a window includes its start only": ([(1, 0), (2, 90)], 90, [2]),
    "the session's end closes the last window": ([(1, 0)], 7199, [1]),
    "and is not in it": ([(1, 0)], 7200, []),
    "a missing start extends the lap before": (
        [(1, 0), (2, None), (3, 180)],
        200,
        [1, 3],
    ),
    "a row without a number closes the last window": ([(None, 90), (1, 0)], 100, []),
    "a discarded version has a window too": ([(1, 0), (2, 80), (2, 90)], 85, [2]),
    "a missing lap is bridged": ([(1, 0), (3, 180)], 100, [1]),
    "a window that runs backwards is empty": ([(1, 90), (2, 0), (3, 10)], 50, [3]),
}


@pytest.mark.parametrize("small_input_bytes", [SMALL_INPUT_BYTES.default, 0])
def test_flags_use_lap_windows_from_all_raw_rows(spark, tmp_path, small_input_bytes):
    tables = {"sessions": [], "laps": [], "race_control": []}
    expected = []
    for key, (lap_starts, event_time, flagged_laps) in enumerate(WINDOW_CASES.values()):
        tables["sessions"].append(session(key))
        for number, start in lap_starts:
            start = None if start is None else at(start)
            tables["laps"].append(lap(number, date_start=start, session_key=key))
        for category in ("SafetyCar", "vsc", "VSC "):
            tables["race_control"].append(
                race_control_event(category, event_time, session_key=key)
            )
        expected += [(key, 1, number, True, False) for number in flagged_laps]

    spark = create_session_with_conf(spark, {SMALL_INPUT_BYTES.name: small_input_bytes})
    laps = Timing.of(spark, write_source(tmp_path, **tables)).laps(*FLAG_COLUMNS)
    assert collect_sorted_rows(laps.where("under_safety_car OR under_vsc")) == expected


def test_tyre_age_counts_recorded_laps_since_pit_exit(timing):
    laps = [
        lap(2, is_pit_out_lap=True),
        lap(3, None),
        lap(5),
        lap(6, is_pit_out_lap=True),
        lap(7),
    ]
    runs = get_laps_with_runs(timing(laps=[*laps, lap(9, is_pit_out_lap=True)]))
    assert collect_sorted_rows(
        runs, "lap_number", "run_number", "tyre_age", "is_in_lap"
    ) == [
        (2, 1, 1, False),
        (3, 1, 2, False),
        (5, 1, 3, True),
        (6, 2, 1, False),
        (7, 2, 2, False),
        (9, 3, 1, False),
    ]


def test_pace_laps_are_clean_and_within_107_percent_of_fastest_clean_lap(timing):
    times = {1: 50.0, 2: 100.0, 3: 107.0, 4: 107.001, 5: 60.0, 6: 60.0, 7: 60.0, 8: 0.0}
    laps = [
        lap(number, time, is_pit_out_lap=number == 6) for number, time in times.items()
    ]
    laps_with_pace = get_laps_with_pace(timing(laps=laps, pit=[stop(7, 20.0)]))
    assert collect_sorted_rows(laps_with_pace.where("is_pace_lap"), "lap_number") == [
        (2,),
        (3,),
    ]
