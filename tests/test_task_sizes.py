"""Test that task size stays bounded as laps grow, even with few shuffle partitions configured."""

import pytest

from lapwing.analysis.sketches import approx_lap_quantiles
from lapwing.models.timing import Timing
from lapwing.registry import get_all_jobs
from lapwing.settings import SKEW_THRESHOLD_ROWS
from lapwing.sources.warehouse import gold_table
from tests.support.compare import assert_matches_definition, plan_of
from tests.support.load import races, recorded_stages
from tests.support.sessions import create_session_with_conf
from tests.support.sources import write_source

TASK_ROWS = 1_000
JOBS = [
    "stint_coverage_audit",
    "stream_lap_flags",
    "lap_clock_rebuild",
    "lap_sequence_gaps",
    "circuit_mileage",
    "approx_lap_quantiles",
    "source_freshness",
    "driver_careers",
    "season_over_season",
    "lap_time_percentiles",
]
MANY_SESSIONS_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10b"}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("races"), **races(40))


@pytest.mark.parametrize("name", JOBS)
def test_rows_per_task_are_bounded_by_target_size(spark, source, name):
    conf = {
        "spark.lapwing.taskRows": TASK_ROWS,
        SKEW_THRESHOLD_ROWS.name: 4 * TASK_ROWS,
        "spark.sql.shuffle.partitions": 2,
    }
    with recorded_stages(spark) as stages:
        get_all_jobs()[name](create_session_with_conf(spark, conf), source).collect()
    max_rows_per_task = max(
        stage.rows_received / stage.tasks for stage in stages if stage.rows_received
    )
    assert max_rows_per_task < 1.5 * TASK_ROWS


def test_laps_are_shuffled_once_when_small_events_table_is_not_broadcast(spark, source):
    conf = {
        "spark.lapwing.taskRows": TASK_ROWS,
        SKEW_THRESHOLD_ROWS.name: 4 * TASK_ROWS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with recorded_stages(spark) as stages:
        laps = get_all_jobs()["stream_lap_flags"](
            create_session_with_conf(spark, conf), source
        ).collect()
    assert sum(stage.rows_sent for stage in stages) < 1.5 * len(laps)


@pytest.mark.parametrize("name", ["lap_clock_rebuild", "lap_time_percentiles"])
def test_avoids_sort_merge_join_when_sessions_exceed_broadcast_threshold(
    spark, source, name
):
    result = get_all_jobs()[name](
        create_session_with_conf(spark, MANY_SESSIONS_CONF), source
    )
    assert "SortMergeJoin" not in plan_of(result)
    assert "Broadcast" not in plan_of(result)
    assert_matches_definition(result, source, name)


def test_small_sessions_table_is_broadcast(spark, source):
    assert "BroadcastHashJoin" in plan_of(
        get_all_jobs()["lap_clock_rebuild"](spark, source)
    )


def test_quantile_sketch_avoids_join_sort_when_sessions_exceed_broadcast_threshold(
    spark, source
):
    result = get_all_jobs()["approx_lap_quantiles"](
        create_session_with_conf(spark, MANY_SESSIONS_CONF), source
    )
    assert "Sort [_lookup_key" not in plan_of(result)
    assert "Broadcast" not in plan_of(result)
    assert [row.lap_count for row in result.collect()] == [4_000, 4_000]


@pytest.mark.parametrize("is_built", [False, True], ids=["raw", "built"])
def test_quantile_sketch_shuffles_laps_once_and_bounds_task_size_with_many_sessions(
    spark, source, warehouse, is_built
):
    if is_built:
        source_timing = Timing.of(spark, source)
        warehouse.replace(gold_table("sessions"), source_timing.sessions)
        warehouse.replace(gold_table("lap_times"), source_timing.laps("lap_duration"))
    conf = {
        **MANY_SESSIONS_CONF,
        "spark.lapwing.taskRows": TASK_ROWS,
        SKEW_THRESHOLD_ROWS.name: TASK_ROWS,
        "spark.sql.shuffle.partitions": 2,
    }
    configured_spark = create_session_with_conf(spark, conf)
    timing = Timing.of(configured_spark, source, warehouse.root if is_built else None)
    with recorded_stages(spark) as stages:
        lap_counts = [
            row.lap_count
            for row in approx_lap_quantiles(configured_spark, timing).collect()
        ]
    assert lap_counts == [4_000, 4_000]
    max_rows_per_task = max(
        stage.rows_received / stage.tasks for stage in stages if stage.rows_received
    )
    assert max_rows_per_task < 1.5 * TASK_ROWS
    assert sum(stage.rows_sent for stage in stages) < 1.5 * sum(lap_counts)
