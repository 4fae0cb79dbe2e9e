"""Test lap shuffle volume when Spark's size estimates rule out automatic broadcast joins."""

import pytest
from pyspark.sql import SparkSession

from lapwing.registry import get_all_jobs
from lapwing.settings import SKEW_THRESHOLD_ROWS, SMALL_INPUT_BYTES
from tests.support.compare import assert_matches_definition
from tests.support.load import CARS, LAPS, races, recorded_stages
from tests.support.sessions import create_session_with_conf
from tests.support.sources import at, lap, api_response, write_source

RACES = 50
LAP_COUNT = RACES * CARS * LAPS
# These thresholds treat laps as large by row count and file size, while a session list stays small.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.lapwing.taskRows": 1_000,
    SKEW_THRESHOLD_ROWS.name: 4_000,
    SMALL_INPUT_BYTES.name: 20_000,
}


@pytest.fixture(scope="module")
def one_race_refetched(tmp_path_factory) -> str:
    records = [lap(1, 88.0, date_start=at(90)), lap(LAPS + 1)]
    responses = [api_response(1, "laps", records, min_key=1, max_key=1)]
    return write_source(
        tmp_path_factory.mktemp("races"), **races(RACES), api_responses=responses
    )


def count_shuffled_rows(
    spark: SparkSession, job_name: str, source: str, conf: dict = LARGE_INPUT_CONF
) -> int:
    """Run the job, verify its result, and return the total number of rows shuffled."""
    with recorded_stages(spark) as stages:
        result = get_all_jobs()[job_name](create_session_with_conf(spark, conf), source)
        assert_matches_definition(result, source, job_name)
    return sum(stage.rows_sent for stage in stages)


def test_backfill_shuffles_laps_of_unaffected_sessions_once(spark, one_race_refetched):
    assert (
        count_shuffled_rows(spark, "backfill_to_exports", one_race_refetched)
        < 2 * LAP_COUNT
    )


def test_overtakes_do_not_reshuffle_skewed_race_per_level(spark, tmp_path):
    num_cars = 2**12
    laps = [
        lap(
            lap_number,
            driver_number=car,
            date_start=at(90 * lap_number + car * stride % num_cars / 100),
        )
        for lap_number, stride in ((1, 1), (2, 1237))
        for car in range(num_cars)
    ]
    source = write_source(tmp_path, sessions=races(1)["sessions"], laps=laps)
    conf = {SKEW_THRESHOLD_ROWS.name: num_cars // 2}
    assert count_shuffled_rows(spark, "race_overtakes", source, conf) < 20 * len(laps)


def test_streamed_response_does_not_reshuffle_historical_laps(
    spark, one_race_refetched
):
    assert (
        count_shuffled_rows(spark, "stream_landing_to_published", one_race_refetched)
        < 2 * LAP_COUNT
    )


def test_upsert_shuffles_laps_of_unaffected_sessions_once(spark, one_race_refetched):
    assert (
        count_shuffled_rows(spark, "upsert_landed_laps", one_race_refetched)
        < 1.5 * LAP_COUNT
    )


def test_skewed_lap_time_is_aggregated_before_shuffle(spark, tmp_path):
    tables = races(RACES)
    skewed_laps = [{**row, "lap_duration": 90.0004} for row in tables["laps"]]
    # Synthetic rows with a null driver number and a duration too large to publish.
    invalid_laps = [lap(1, 1e30, driver_number=None)] * 200
    source = write_source(
        tmp_path, sessions=tables["sessions"], laps=skewed_laps + invalid_laps
    )
    conf = {"spark.lapwing.taskRows": 1_000, SKEW_THRESHOLD_ROWS.name: 4_000}
    assert (
        count_shuffled_rows(spark, "lap_time_percentiles", source, conf)
        < 1.5 * LAP_COUNT
    )
