"""Test that streams converge to the batch result regardless of arrival order or interruptions."""

import random
import shutil

import pytest

from lapwing import Timing
from lapwing.models.laps import MEASURES
from lapwing.plans.build import gold_driver_season_stats
from lapwing.plans.ingest import ingest_all_restartable
from lapwing.plans.publish import quarantine_orphan_laps, validated_publish
from lapwing.registry import get_all_jobs
from lapwing.settings import SMALL_INPUT_BYTES, STREAM_BATCH_BYTES
from lapwing.sources import scratch
from lapwing.sources.bronze import read_bronze_tables
from lapwing.streaming.boards import stream_driver_outings
from lapwing.streaming.ingest import stream_ingest_laps, stream_lap_validation
from lapwing.streaming.laps import stream_best_lap_upsert, stream_lap_flags
from lapwing.streaming.live import stream_landing_to_published
from tests.support.compare import (
    assert_matches_definition,
    assert_same_table,
    collect_sorted_rows,
)
from tests.support.dirty import make_dirty_tables
from tests.support.sessions import create_session_with_conf
from tests.support.sources import (
    add_file,
    at,
    driver_entry,
    race_control_event,
    lap,
    api_response,
    session,
    write_source,
)
from tests.support.stops import stopped_while_writing
from tests.support.weekend import RACE, make_weekend_responses, make_weekend_tables

STREAMED_TABLES = ["laps", "race_control", "api_responses"]


@pytest.mark.parametrize(
    "name, stopped_at",
    [
        ("stream_ingest_laps", "bronze.laps"),
        ("stream_landing_to_published", "gold.gold_driver_season_stats"),
        ("stream_best_lap_upsert", "live.best_laps"),
        ("stream_lap_flags", "live.lap_flags"),
        ("stream_track_activity", "live.track_activity"),
        ("stream_driver_outings", "live.outings"),
        ("stream_fastest_lap_board", "live.fastest_laps"),
        ("stream_lap_validation", "live.validation_counts"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, warehouse, name, stopped_at
):
    tables = make_dirty_tables(seed=1)
    for table, rows in tables.items():
        random.Random(2).shuffle(rows)
        num_files = 3 if table in STREAMED_TABLES else 1
        for index in range(num_files):
            add_file(tmp_path, table, rows[index::num_files])

    job, source = get_all_jobs()[name], str(tmp_path)
    file_per_batch_spark = create_session_with_conf(spark, {STREAM_BATCH_BYTES.name: 1})
    with stopped_while_writing(stopped_at, after_writes=1):
        job(file_per_batch_spark, source, warehouse.root)
    assert_matches_definition(
        job(file_per_batch_spark, source, warehouse.root), source, name
    )


def test_late_rows_set_and_clear_lap_flags(spark, tmp_path, warehouse):
    source = write_source(
        tmp_path, sessions=[session()], laps=[lap(1, date_start=at(0))]
    )

    def refresh_flags() -> list[tuple]:
        return collect_sorted_rows(
            stream_lap_flags(spark, source, warehouse.root), "lap_number", "under_vsc"
        )

    assert refresh_flags() == [(1, False)]
    add_file(source, "race_control", [race_control_event("VSC", 100)])
    assert refresh_flags() == [(1, True)]
    add_file(source, "laps", [lap(2, date_start=at(90))])
    assert refresh_flags() == [(1, False), (2, True)]


def test_late_lap_merges_two_outings(spark, tmp_path, warehouse):
    start_times = {1: 0, 3: 360, 4: 540.000001}
    laps = [
        lap(lap_number, date_start=at(start))
        for lap_number, start in start_times.items()
    ]
    source = write_source(tmp_path, laps=laps)

    def refresh_outings() -> list[tuple]:
        outings = stream_driver_outings(spark, source, warehouse.root)
        return collect_sorted_rows(outings, "first_lap", "last_lap")

    assert refresh_outings() == [(1, 1), (3, 3), (4, 4)]
    add_file(source, "laps", [lap(2, date_start=at(180))])
    assert refresh_outings() == [(1, 3), (4, 4)]


def test_ingest_uses_latest_response_per_request_even_if_malformed(
    spark, tmp_path, warehouse
):
    initial_responses = [
        api_response(1, "laps", [lap(1)]),
        api_response(9, "laps", [lap(2)], request_id=2),
    ]
    source = write_source(tmp_path, api_responses=initial_responses)
    assert stream_ingest_laps(spark, source, warehouse.root).count() == 2

    # The error page is synthetic test data.
    late_responses = [
        api_response(3, "laps", "<html>", request_id=1),
        api_response(2, "laps", [lap(3)]),
    ]
    add_file(source, "api_responses", late_responses)
    laps = stream_ingest_laps(spark, source, warehouse.root)
    assert collect_sorted_rows(laps, "response_id", "position", "lap_number") == [
        (9, 1, 2)
    ]
    quarantined = warehouse.read("quarantine.unreadable_laps")
    assert collect_sorted_rows(quarantined, "response_id", "body") == [(3, "<html>")]


def test_validation_routes_each_row_exactly_once(spark, tmp_path, warehouse):
    rows = [lap(1, row_id=1), lap(0, row_id=2), lap(1, session_key=9, row_id=3)]
    source = write_source(tmp_path, sessions=[session()], laps=rows)
    stream_lap_validation(spark, source, warehouse.root)
    add_file(source, "sessions", [session(9)])
    add_file(source, "laps", [*rows, lap(1, None, row_id=4)])
    stream_lap_validation(spark, source, warehouse.root)
    assert collect_sorted_rows(warehouse.read("live.accepted_laps"), "row_id") == [
        (1,),
        (4,),
    ]
    quarantined = warehouse.read("quarantine.streamed_laps")
    assert collect_sorted_rows(quarantined, "row_id", "outcome") == [
        (2, "bad_lap_number"),
        (3, "orphan"),
    ]


def test_checkpoint_reset_raises_instead_of_dropping_batch(spark, tmp_path, warehouse):
    source = write_source(tmp_path, laps=[lap(1)])
    stream_best_lap_upsert(spark, source, warehouse.root)
    shutil.rmtree(warehouse.path("checkpoints.best_laps"))
    add_file(source, "laps", [lap(2)])
    with pytest.raises(Exception, match="checkpoint reset"):
        stream_best_lap_upsert(spark, source, warehouse.root)


def test_micro_batches_clean_up_scratch_folders(
    spark, tmp_path, warehouse, monkeypatch
):
    for index in range(3):
        add_file(tmp_path, "api_responses", [api_response(index, "laps", [lap(index)])])
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    large_input_spark = create_session_with_conf(
        spark, {STREAM_BATCH_BYTES.name: 1, SMALL_INPUT_BYTES.name: 0}
    )
    assert (
        stream_ingest_laps(large_input_spark, str(tmp_path), warehouse.root).count()
        == 3
    )
    assert list(scratch_dir.iterdir()) == []


def test_ingest_stream_build_and_publish_jobs_share_one_warehouse(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path, api_responses=make_weekend_responses())
    ingest_all_restartable(spark, source, warehouse.root)
    new_laps = [
        lap(1, session_key=RACE),
        lap(2, -1.0, session_key=RACE),
        lap(3, session_key=999),
    ]
    add_file(source, "api_responses", [api_response(50, "laps", new_laps)])
    stream_ingest_laps(spark, source, warehouse.root)
    for job in (gold_driver_season_stats, validated_publish, quarantine_orphan_laps):
        job(spark, Timing.from_loads(warehouse), warehouse.root)

    def read_streamed_laps(table: str) -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(table).where("driver_number = 1"), "lap_number"
        )

    assert warehouse.read("bronze.laps").count() == 17 + 3
    assert read_streamed_laps("gold.gold_lap_times") == [(1,), (2,), (3,)]
    assert read_streamed_laps("published.session_laps") == [(1,), (2,)]
    assert read_streamed_laps("published.lap_times") == [(1,)]


def test_streaming_gold_reflects_late_sessions_and_retracted_records(
    spark, tmp_path, warehouse
):
    initial_responses = [
        api_response(1, "laps", [lap(1), lap(2)]),
        api_response(2, "drivers", [driver_entry("Kit", "Tern")]),
    ]
    source = write_source(
        tmp_path, **make_weekend_tables(), api_responses=initial_responses
    )

    def refresh_new_driver_lap_counts() -> list[tuple]:
        published_stats = stream_landing_to_published(spark, source, warehouse.root)
        batch_timing = Timing(read_bronze_tables(warehouse))
        expected_tables = (
            batch_timing.sessions,
            batch_timing.laps(*MEASURES),
            batch_timing.season_stats(),
        )
        for name, expected in zip(
            ("sessions", "lap_times", "driver_season_stats"), expected_tables
        ):
            assert_same_table(
                warehouse.read(f"gold.gold_{name}").toArrow(), expected.toArrow()
            )
        return collect_sorted_rows(
            published_stats.where("driver_number = 1"), "total_laps"
        )

    assert refresh_new_driver_lap_counts() == []
    add_file(source, "api_responses", [api_response(3, "sessions", [session()])])
    assert refresh_new_driver_lap_counts() == [(2,)]
    # The error page is synthetic test data.
    late_responses = [
        api_response(4, "laps", [], request_id=1),
        api_response(5, "drivers", "<html>", request_id=2),
    ]
    add_file(source, "api_responses", late_responses)
    assert refresh_new_driver_lap_counts() == []
