"""Test sketch-based estimates against exact results."""

import pytest

from lapwing.analysis.sketches import (
    PERCENTILES,
    approx_distinct_coverage,
    approx_lap_quantiles,
    estimate_coverage_by_period,
)
from lapwing.models.timing import Timing
from tests.support.compare import compute_expected_rows, collect_sorted_rows
from tests.support.sessions import create_cluster_like_session
from tests.support.sources import lap, session, write_source


@pytest.fixture(params=["generated", "dirty"])
def source(request, data_dir, dirty_source) -> str:
    return str(data_dir / "sf0.1") if request.param == "generated" else dirty_source


def test_quantiles_are_observed_lap_times_within_rank_tolerance(spark, source):
    exact = compute_expected_rows(source, "season_lap_times").to_pylist()
    times_by_group = {(row["year"], row["session_type"]): row["times"] for row in exact}
    estimates = approx_lap_quantiles(spark, source).collect()
    assert len(estimates) == len(times_by_group)
    for year, session_type, count, *quantiles in estimates:
        times = times_by_group[year, session_type]
        assert count == len(times)
        assert quantiles == sorted(quantiles)
        for percentile, quantile in zip(PERCENTILES, quantiles):
            assert quantile in times
            assert (
                sum(time < quantile for time in times)
                <= (percentile / 100 + 0.005) * count + 1
            )
            assert (
                sum(time <= quantile for time in times)
                >= (percentile / 100 - 0.005) * count - 1
            )


def test_quantiles_use_deduplicated_laps_of_known_sessions_regardless_of_spark_conf(
    spark, tmp_path
):
    sessions = [
        session(1, year=2023),
        session(1),
        session(2, year=None, session_type=None),
    ]
    skewed_car_laps = [
        lap(lap_number, float(lap_number)) for lap_number in range(1, 98)
    ] * 2
    other_car_laps = [lap(1, float(car), driver_number=car) for car in (98, 99, 100)]
    corrected_laps = [lap(1, duration, session_key=2) for duration in (80.0, 70.0)]
    excluded_laps = [
        lap(1, session_key=3),
        lap(1, session_key=None),
        lap(1, driver_number=None),
        lap(None, session_key=2),
        lap(2, 0.0, session_key=2),
        lap(3, None, session_key=2),
    ]
    laps = skewed_car_laps + other_car_laps + corrected_laps + excluded_laps
    source = write_source(tmp_path, sessions=sessions, laps=laps)
    null_group_row = (None, None, 1, "70.000", "70.000", "70.000", "70.000")
    race_row = (2024, "Race", 100, "5.000", "50.000", "95.000", "99.000")
    for spark_session in (spark, create_cluster_like_session(spark)):
        assert collect_sorted_rows(approx_lap_quantiles(spark_session, source)) == [
            null_group_row,
            race_row,
        ]
        assert collect_sorted_rows(
            approx_lap_quantiles(
                spark_session, Timing.of(spark_session, source).races()
            )
        ) == [race_row]


def test_distinct_counts_are_within_tolerance_and_match_stored_monthly_sketches(
    spark, source, warehouse
):
    exact = compute_expected_rows(source, "exact_distinct_coverage")
    estimates = collect_sorted_rows(
        approx_distinct_coverage(spark, source, warehouse.root)
    )
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        expected = tuple(expected.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
    assert (
        collect_sorted_rows(
            estimate_coverage_by_period(warehouse.read("summaries.lap_months"))
        )
        == estimates
    )
