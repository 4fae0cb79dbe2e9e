"""Tests for the more complex reports, using races small enough to verify by hand."""

import pytest

from lapwing.analysis.careers import driver_careers
from lapwing.analysis.circuits import circuit_record_progression
from lapwing.analysis.overtakes import race_overtakes
from lapwing.analysis.pace import rolling_pace
from lapwing.analysis.pit_stops import pit_time_loss
from lapwing.analysis.race_order import (
    race_classification,
    race_positions,
    undercut_outcomes,
)
from lapwing.analysis.ratings import driver_pace_effects, fit_ratings
from lapwing.analysis.teams import driver_team_history, team_lineage
from lapwing.analysis.tyres import tyre_degradation
from lapwing.analysis.weekends import qualifying_to_race
from tests.support.compare import collect_sorted_rows
from tests.support.sources import at, driver_entry, lap, session, stint, write_source


@pytest.fixture
def duel(tmp_path) -> str:
    """Write a race where car 2 trails by 1s, pits a lap before car 1 and comes out 0.5s ahead."""
    starts = {1: [0, 90, 180, 270, 382.5], 2: [1, 91, 181, 293, 382]}
    out_lap = {1: 4, 2: 3}
    laps = [
        lap(
            number,
            driver_number=car,
            date_start=at(start),
            is_pit_out_lap=number == out_lap[car],
        )
        for car, times in starts.items()
        for number, start in enumerate(times, start=1)
    ]
    retired_car_lap = lap(1, driver_number=3, date_start=at(2))
    return write_source(tmp_path, sessions=[session()], laps=[*laps, retired_car_lap])


def test_positions_and_gaps_use_lap_start_times(spark, duel):
    assert collect_sorted_rows(race_positions(spark, duel).where("lap_number = 5")) == [
        (1, 1, 5, 2, 2, 500, 500, -1),
        (1, 2, 5, 1, None, 0, None, 1),
    ]


def test_undercut_is_evaluated_after_rival_out_lap(spark, duel):
    assert collect_sorted_rows(undercut_outcomes(spark, duel)) == [
        (1, 2, 3, 1, 4, 1000, -500, True)
    ]


def test_gap_is_null_for_cars_off_the_lead_lap(spark, duel):
    result = race_classification(spark, duel)
    assert collect_sorted_rows(
        result, "position", "driver_number", "laps_behind", "gap_ms"
    ) == [
        (1, 2, 0, 0),
        (2, 1, 0, 500),
        (3, 3, 4, None),
    ]


def test_rolling_window_uses_lap_number_range_across_blocks(spark, tmp_path):
    times = {996: 90.0, 998: 91.0, 1000: 92.0, 1003: 93.0}
    source = write_source(
        tmp_path, sessions=[session()], laps=[lap(*item) for item in times.items()]
    )
    columns = ("lap_number", "window_laps", "mean_seconds", "spread_seconds")
    assert collect_sorted_rows(rolling_pace(spark, source), *columns) == [
        (996, 1, 90.0, "0.000"),
        (998, 2, 90.5, "1.000"),
        (1000, 3, 91.0, "2.000"),
        (1003, 2, 92.5, "1.000"),
    ]


def test_tyre_degradation_is_independent_of_base_pace(spark, tmp_path):
    laps = [
        lap(number, base_time + number / 10, driver_number=car)
        for car, base_time, lap_count in ((1, 90, 6), (2, 120, 12))
        for number in range(1, lap_count + 1)
    ]
    stints = [stint(1, 12, "SOFT", driver_number=car) for car in (1, 2)]
    source = write_source(tmp_path, sessions=[session()], laps=laps, stints=stints)
    degradation = tyre_degradation(spark, source)
    assert collect_sorted_rows(degradation) == [
        (2024, "Ring", "SOFT", 2, 16, pytest.approx(0.1))
    ]


def test_pit_loss_is_in_and_out_laps_minus_twice_the_median(spark, tmp_path):
    laps = [
        lap(2, 90.0),
        lap(3, 90.001),
        lap(4, 94.0),
        lap(5, 108.0, is_pit_out_lap=True),
    ]
    source = write_source(tmp_path, sessions=[session()], laps=laps)
    assert collect_sorted_rows(pit_time_loss(spark, source)) == [
        ("Ring", False, 1, "21.9990")
    ]


def test_tied_lap_time_does_not_break_circuit_record(spark, tmp_path):
    times = {4: 90.0, 3: 90.0, 2: 89.5, 1: 89.7}
    source = write_source(
        tmp_path,
        sessions=[session(key, date_start=at(-key)) for key in times],
        laps=[lap(1, time, session_key=key) for key, time in times.items()],
    )
    records = circuit_record_progression(spark, source)
    assert collect_sorted_rows(
        records, "session_key", "improvement_seconds", "broken_at"
    ) == [
        (2, "0.500", None),
        (4, None, at(-2)),
    ]


def test_team_history_starts_new_period_on_return_and_ignores_null_team(
    spark, tmp_path
):
    teams = dict(enumerate(["Alpha", None, "Alpha", "Beta", "Alpha"]))
    source = write_source(
        tmp_path,
        sessions=[session(key, date_start=at(key)) for key in teams],
        drivers=[
            driver_entry("Ada LOVE", team, session_key=key)
            for key, team in teams.items()
        ],
    )
    assert collect_sorted_rows(driver_team_history(spark, source)) == [
        (1, 1, "Alpha", 0, 2, 2, at(0), at(3), False),
        (1, 2, "Beta", 3, 3, 1, at(3), at(4), False),
        (1, 3, "Alpha", 4, 4, 1, at(4), None, True),
    ]


def test_lineage_requires_two_shared_drivers_or_same_name_in_consecutive_years(
    spark, tmp_path
):
    line_ups = {
        (2023, "Old"): [1, 2],
        (2024, "New"): [1, 2],
        (2025, "New"): [3],
        (2025, "Old"): [1],
    }
    source = write_source(
        tmp_path,
        sessions=[session(year, year=year) for year in (2023, 2024, 2025)],
        drivers=[
            driver_entry("Someone", team, session_key=year, driver_number=number)
            for (year, team), numbers in line_ups.items()
            for number in numbers
        ],
    )
    assert collect_sorted_rows(team_lineage(spark, source)) == [
        (2023, "Old", 2023, "Old", 3, 2),
        (2024, "New", 2023, "Old", 3, 2),
        (2025, "New", 2023, "Old", 3, 2),
        (2025, "Old", 2025, "Old", 1, 1),
    ]


def test_single_rating_iteration_matches_manual_calculation(spark):
    matchups = spark.sql(
        "FROM VALUES (1, 2, 1), (1, 2, 1), (2, 3, 0) AS t(driver_a, driver_b, gap)"
    )
    # Driver 1: (2 + 1) / (2 / 2 + 2 / 2). Driver 3's only result is a tie.
    assert collect_sorted_rows(fit_ratings(matchups, 1)) == [
        (1, 2, 0, 1.5),
        (2, 0, 2, 0.5),
        (3, 0, 0, 1.0),
    ]


def test_pace_index_is_independent_of_circuit_length(spark, tmp_path):
    laps = [
        lap(2, time * length, session_key=length, driver_number=car)
        for car, time in ((1, 100.0), (2, 121.0))
        for length in (1, 2, 3)
    ]
    source = write_source(tmp_path, sessions=list(map(session, (1, 2, 3))), laps=laps)
    # Each car differs from the race mean by a factor of 1.1; three races shrink the effect to 3/4.
    assert collect_sorted_rows(driver_pace_effects(spark, source)) == [
        (1, 2024, 3, pytest.approx(100 * 1.1**-0.75)),
        (2, 2024, 3, pytest.approx(100 * 1.1**0.75)),
    ]


def test_pit_overtake_is_not_counted_as_on_track(spark, duel):
    assert collect_sorted_rows(race_overtakes(spark, duel).drop("session_key")) == [
        (1, 0, 0, 0, 1, 0, 0),
        (2, 0, 0, 1, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 0),
    ]


def test_reversed_order_counts_an_overtake_for_every_pair(spark, tmp_path):
    cars = range(3000)
    laps = [lap(1, driver_number=car, date_start=at(car)) for car in cars]
    laps += [lap(2, driver_number=car, date_start=at(7000 - car)) for car in cars]
    overtakes = race_overtakes(
        spark, write_source(tmp_path, sessions=[session()], laps=laps)
    )
    columns = ("driver_number", "track_passes", "track_losses")
    assert collect_sorted_rows(overtakes, *columns) == [
        (car, car, 2999 - car) for car in cars
    ]


def test_career_splits_only_when_normalized_name_changes(spark, tmp_path):
    names = {
        2020: None,
        2021: "Léa ROUX",
        2022: None,
        2024: "léaroux ",
        2025: "Lea ROUX",
    }
    source = write_source(
        tmp_path,
        sessions=[session(year, year=year) for year in names],
        drivers=[
            driver_entry(name, f"Team {year}", session_key=year)
            for year, name in names.items()
        ],
        laps=[
            lap(number, time, session_key=year)
            for year, times in {2020: [90.0], 2024: [80.0, 80.001, -1.0]}.items()
            for number, time in enumerate(times, start=1)
        ],
    )
    assert collect_sorted_rows(driver_careers(spark, source)) == [
        (1, 2020, 2024, 4, "léaroux ", "Team 2024", 4, 4, 0, "83.334", "80.000"),
        (1, 2025, 2025, 1, "Lea ROUX", "Team 2025", 0, 0, 0, None, None),
    ]


def test_race_joins_to_latest_qualifying_in_preceding_three_days(spark, tmp_path):
    hours = {"Qualifying": {1: 0, 2: 10, 3: 10}, "Race": {4: 10, 5: 82, 6: 82.001}}
    sessions = [
        session(key, session_type=session_type, date_start=at(3600 * hour))
        for session_type, starts in hours.items()
        for key, hour in starts.items()
    ]
    laps = [
        lap(2, 80.0 + key, session_key=key, date_start=at(0)) for key in range(1, 7)
    ]
    laps.append(lap(1, 70.0, session_key=3, driver_number=2))
    result = qualifying_to_race(
        spark, write_source(tmp_path, sessions=sessions, laps=laps)
    )
    assert collect_sorted_rows(result) == [
        (4, 1, 1, 1, "81.000", 1, 0, "84.0000", 84 / 81),
        (5, 1, 1, 3, "83.000", 2, 1, "85.0000", 85 / 83),
        (6, 1, 1, None, None, None, None, "86.0000", None),
    ]
