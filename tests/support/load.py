"""Load test helpers for generating race data and recording per-stage shuffle metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from random import Random
from typing import NamedTuple

from pyspark.sql import SparkSession

from tests.support.sources import (
    at,
    driver_entry,
    race_control_event,
    lap,
    session,
    stint,
)

CARS, LAPS = 4, 50


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_sent: int


def races(count: int) -> dict[str, list[dict]]:
    """Generate raw tables for `count` races. Only the first race has a safety car."""
    keys, rng = range(1, count + 1), Random(0)
    cars = [
        {"session_key": key, "driver_number": car}
        for key in keys
        for car in range(CARS)
    ]
    return {
        "sessions": [session(key, year=2024 + key % 2) for key in keys],
        "drivers": [driver_entry("Driver", "Team", **car) for car in cars],
        "stints": [stint(2, LAPS, "SOFT", **car) for car in cars],
        "laps": [
            lap(
                number,
                rng.randrange(80_000, 100_000) / 1000,
                date_start=at(90 * number),
                **car,
            )
            for car in cars
            for number in range(1, LAPS + 1)
        ],
        "race_control": [race_control_event("SafetyCar", 200)],
    }


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def iter_stages() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = context.statusStore().stageList(
            empty_list, False, False, no_quantiles, empty_list
        )
        return (newest_first.apply(index) for index in range(newest_first.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield stages
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        stages.append(
            StageMetrics(
                stage.numTasks(),
                stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
            )
        )
