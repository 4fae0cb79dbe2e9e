"""Test the physical plan properties needed to scale to large datasets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lapwing import Timing
from lapwing.analysis.pace import session_best_laps
from lapwing.analysis.ratings import fit_ratings
from lapwing.analysis.tyres import stint_summary, tyre_age, tyre_degradation
from lapwing.domain import CAR
from lapwing.models.laps import MEASURES
from lapwing.models.runs import get_laps_with_pace
from lapwing.models.sessions import with_session
from lapwing.quality.keys import check_foreign_keys
from lapwing.settings import SKEW_THRESHOLD_ROWS, SMALL_INPUT_BYTES
from lapwing.sources import scratch
from lapwing.sources.landing import parse_responses, read_landing
from tests.support.compare import plan_of
from tests.support.sessions import create_session_with_conf
from tests.support.sources import lap, write_source

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    SMALL_INPUT_BYTES.name: 0,
}


@pytest.fixture
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", plan_of(df))
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_stint_summary_uses_one_shuffle_and_one_sort_from_raw_tables(spark, source):
    summary = stint_summary(create_session_with_conf(spark, NO_BROADCAST_CONF), source)
    assert get_shuffle_keys(summary) == [["session_key", "driver_number"]]
    assert plan_of(summary).count("Sort [") == 1
    assert "Join" not in plan_of(summary)


@pytest.mark.parametrize("races_only", [False, True])
def test_full_lap_rows_are_shuffled_once_with_broadcast_disabled(
    spark, source, races_only
):
    timing = Timing.of(create_session_with_conf(spark, NO_BROADCAST_CONF), source)
    laps = get_laps_with_pace(timing.races()) if races_only else timing.laps(*MEASURES)
    shuffle_inputs = re.findall(r"Exchange\nInput.*", plan_of(laps, "formatted"))
    assert sum("lap_duration" in columns for columns in shuffle_inputs) == 1
    assert not re.search("Broadcast|Cartesian", plan_of(laps))


def test_report_prunes_tables_and_columns_and_pushes_down_filters(spark, source):
    tyre_ages = tyre_age(spark, source)
    assert {Path(file).stem for file in tyre_ages.inputFiles()} == {"laps", "stints"}
    plan = plan_of(tyre_ages, "formatted")
    assert not re.search("ReadSchema.*(sector|date_start|loaded_at)", plan)
    assert len(re.findall(r"PushedFilters.*IsNotNull\(session_key\)", plan)) == 2


def test_best_laps_apply_window_group_limit_before_shuffle(spark, source):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(session_best_laps(spark, source))
    )


def test_lookup_join_splits_skewed_partition_even_before_aggregation(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 32,
    }
    skew_spark = create_session_with_conf(
        spark, NO_BROADCAST_CONF | small_partition_conf
    )
    laps = skew_spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS session_key", "id"
    )
    sessions = laps.groupBy("session_key").count()
    joined = with_session(
        laps.selectExpr("session_key", "md5(string(id)) car"), sessions, "count"
    )
    car_totals = joined.groupBy("session_key", "car").sum("count")
    assert len(car_totals.collect()) == 90_000
    assert "skew=true" in plan_of(car_totals)


def test_millions_of_duplicates_in_small_file_are_detected_as_skew_and_deduplicated(
    spark, tmp_path
):
    source = write_source(tmp_path, laps=[lap(1)])
    laps_dir = tmp_path / "laps.parquet"
    duplicates = (
        spark.range(3_000_000).join(spark.read.parquet(str(laps_dir))).drop("id")
    )
    duplicates.write.parquet(str(laps_dir), mode="append")
    assert sum(file.stat().st_size for file in laps_dir.iterdir()) < 1_000_000

    timing = Timing.of(spark, source)
    assert timing.raw["laps"].where(~timing.raw.crowded(CAR, "laps")).isEmpty()
    assert timing.laps("lap_duration").count() == 1


def test_growing_table_lookup_pushes_filter_to_every_scan(spark, warehouse):
    table = warehouse.growing_table("live.t", dict.fromkeys(CAR, "bigint"), CAR)
    for start in range(4):
        table.commit(spark.range(start, start + 9).select("id", "id").toDF(*CAR))
    matched = table.lookup(spark.range(5, 8).select("id", "id").toDF(*CAR), CAR)
    plan = plan_of(matched, "formatted")
    assert (
        len(re.findall(r"PushedFilters.*In\(session_key", plan))
        == plan.count("ReadSchema")
        > 1
    )
    assert matched.count() == 3


def test_response_body_is_parsed_once_for_records_and_quarantine(spark, source):
    plan = plan_of(parse_responses(read_landing(spark, source), "pit"), "formatted")
    assert plan.count("ReadSchema") == 1
    assert (
        len(re.findall(r"StructField\(values,ArrayType\(ArrayType\(StructType", plan))
        == 1
    )


def test_shared_intermediate_results_are_materialized(spark, source):
    def get_input_tables(df: DataFrame) -> set[str]:
        return {Path(file).stem for file in df.inputFiles()}

    assert "laps" not in get_input_tables(check_foreign_keys(spark, source))
    assert "sessions" not in get_input_tables(
        tyre_degradation(create_session_with_conf(spark, NO_BROADCAST_CONF), source)
    )


def test_skewed_driver_adds_no_scratch_writes_to_ratings(spark, monkeypatch):
    created_folders = []
    original_new_folder = scratch.new_folder

    def spy_new_folder(*args) -> str:
        created_folders.append(original_new_folder(*args))
        return created_folders[-1]

    monkeypatch.setattr(scratch, "new_folder", spy_new_folder)
    skew_spark = create_session_with_conf(spark, {SKEW_THRESHOLD_ROWS.name: 100})
    driver_pairs = skew_spark.sql(
        "SELECT 0L driver_a, id driver_b, id % 3 - 1 gap FROM range(1, 2000)"
    )
    assert fit_ratings(driver_pairs, 5).count() == 2000
    assert len(created_folders) == 2
