"""Test the warehouse state after batch jobs, including reruns and interrupted runs."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapwing import Timing
from lapwing.analysis.tyres import stint_summary
from lapwing.models.laps import MEASURES
from lapwing.plans.backfill import backfill_to_exports
from lapwing.plans.build import build_all_layers, gold_driver_season_stats
from lapwing.plans.export import export_gold_parquet
from lapwing.plans.extract import extract_key_ranges
from lapwing.plans.incremental import (
    incremental_lap_times,
    get_incremental_laps_table,
    incremental_season_stats,
)
from lapwing.plans.ingest import ingest_all_restartable, ingest_drivers
from lapwing.plans.product import run_pipeline
from lapwing.plans.publish import (
    quarantine_drivers,
    season_partitioned_publish,
    validated_publish,
)
from lapwing.plans.sample import sample_sessions, sample_fixture_sessions
from lapwing.plans.upsert import upsert_landed_laps
from lapwing.quality.incidents import get_incident_log
from lapwing.sources.landing import read_landing
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, RAW_TABLES
from tests.support.compare import (
    assert_matches_definition,
    assert_same_table,
    compute_expected_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.sources import (
    add_file,
    at,
    driver_entry,
    race_control_event,
    lap,
    api_response,
    session,
    stop,
    write_source,
)
from tests.support.stops import stopped_while_writing
from tests.support.weekend import RACE, make_weekend_responses, make_weekend_tables


def test_ingest_overwrites_previous_load_and_quarantines_malformed_bodies(
    spark, tmp_path, warehouse
):
    # The truncated body is synthetic test data.
    responses = [
        api_response(1, "drivers", [driver_entry("Superseded", "Alpha")]),
        api_response(2, "drivers", '[{"session_key": 1, "driver', request_id=1),
        api_response(3, "drivers", [driver_entry("Åsa", "Alpha")] * 2),
        api_response(
            4, "drivers", [driver_entry("Refused", "Alpha")], request_id=3, status=500
        ),
    ]
    source = write_source(tmp_path, api_responses=responses)
    for _ in range(2):
        drivers = ingest_drivers(spark, source, warehouse.root)
        assert collect_sorted_rows(drivers) == [(1, 1, "Åsa", "Alpha")] * 2
    quarantined = warehouse.read("quarantine.unreadable_drivers")
    assert collect_sorted_rows(quarantined, "response_id", "body") == [
        (2, responses[1]["body"])
    ]


def test_ingest_restart_runs_only_pending_loads(spark, tmp_path, warehouse):
    error_response = api_response(50, "pit", None, status=503, min_key=7, max_key=9)
    source = write_source(
        tmp_path, api_responses=[*make_weekend_responses(), error_response]
    )
    with stopped_while_writing("bronze.laps"):
        ingest_all_restartable(spark, source, warehouse.root)
    sessions_location = warehouse.table("bronze.sessions").location()
    assert not warehouse.table("bronze.laps").exists()
    assert not warehouse.table("bronze.drivers").exists()

    report = ingest_all_restartable(spark, source, warehouse.root)
    assert_matches_definition(report, source, "ingest_all_restartable")
    assert warehouse.table("bronze.sessions").location() == sessions_location
    failed_requests = warehouse.read("monitoring.failed_requests")
    assert collect_sorted_rows(failed_requests, "endpoint", "min_key", "max_key") == [
        ("pit", 7, 9)
    ]

    laps_location = warehouse.table("bronze.laps").location()
    add_file(source, "api_responses", [api_response(51, "sessions", [session(6)])])
    ingest_all_restartable(spark, source, warehouse.root)
    assert warehouse.read("bronze.sessions").count() == 5
    assert warehouse.table("bronze.laps").location() == laps_location


def test_pipeline_reports_failed_checks_without_dropping_rows(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path, api_responses=make_weekend_responses())
    passing_run = run_pipeline(warehouse, read_landing(spark, source))
    assert passing_run.passed
    assert [report.results.count() for report in passing_run.reports] == [26, 5, 7, 11]

    add_file(source, "api_responses", [api_response(50, "laps", [lap(1, -1.0)])])
    failing_run = run_pipeline(warehouse, read_landing(spark, source))
    assert not failing_run.passed
    assert [report.passed for report in failing_run.reports] == [
        True,
        True,
        False,
        True,
    ]
    assert failing_run.exports["lap_times"].count() == 18


def test_build_registers_layers_in_catalog_after_restart(spark, tmp_path, warehouse):
    source = write_source(tmp_path, **make_weekend_tables())
    with stopped_while_writing("gold.gold_lap_times"):
        build_all_layers(spark, source, warehouse.root)
    models = build_all_layers(spark, source, warehouse.root)
    assert_matches_definition(models, source, "build_all_layers")
    assert spark.catalog.getTable("bronze.bronze_laps").tableType == "VIEW"
    assert (
        dict(spark.table("gold.gold_lap_times").dtypes)
        == PUBLISHED_SCHEMAS["lap_times"]
    )


def test_reports_and_exports_reuse_gold_tables_without_rewriting_them(
    spark, dirty_source, tmp_path, warehouse
):
    gold_driver_season_stats(spark, dirty_source, warehouse.root)
    laps_location = warehouse.table("gold.gold_lap_times").location()
    timing = Timing.of(spark, dirty_source, built=warehouse.root)

    report = stint_summary(spark, timing)
    assert all(laps_location in file for file in report.inputFiles())
    assert_matches_definition(report, dirty_source, "stint_summary")

    for _ in range(2):
        profile = export_gold_parquet(spark, timing, export=str(tmp_path / "export"))
    assert_matches_definition(profile, dirty_source, "export_gold_parquet")
    files = {path.name for path in (tmp_path / "export").glob("*.parquet")}
    assert files == {
        "sessions.parquet",
        "lap_times.parquet",
        "driver_season_stats.parquet",
    }
    assert warehouse.table("gold.gold_lap_times").location() == laps_location


def test_direct_parquet_read_returns_only_latest_export(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    for name, lap_numbers in {"first": [1, 2, 3], "second": [4]}.items():
        source = write_source(tmp_path / name, laps=list(map(lap, lap_numbers)))
        export_gold_parquet(spark, source, export=export_dir)
        exported = spark.read.parquet(f"{export_dir}/lap_times.parquet")
        assert collect_sorted_rows(exported, "lap_number") == list(zip(lap_numbers))


@pytest.mark.parametrize("stopped_at, writes", [("bronze.laps", 1), ("exports", 4)])
def test_backfill_overwrites_full_key_ranges_after_restart(
    spark, tmp_path, warehouse, stopped_at, writes
):
    refetched = [
        lap(1, 80.0),
        lap(2, session_key=2),
        lap(1, session_key=3),
        lap(1, session_key=9),
    ]
    # The truncated body is synthetic test data.
    responses = [
        api_response(1, "laps", refetched, min_key=-(2**63), max_key=3),
        api_response(2, "laps", None, status=404, min_key=3, max_key=4),
        api_response(3, "laps", "[{", min_key=1, max_key=5),
    ]
    laps = [lap(1, session_key=key) for key in range(1, 6)]
    source = write_source(tmp_path, laps=laps, api_responses=responses)
    with stopped_while_writing(stopped_at, after_writes=writes):
        backfill_to_exports(spark, source, warehouse.root)
    changes = backfill_to_exports(spark, source, warehouse.root)
    assert collect_sorted_rows(changes, "session_key", "lap_number", "change") == [
        (1, 1, "updated"),
        (2, 1, "deleted"),
        (2, 2, "inserted"),
        (3, 1, "deleted"),
        (4, 1, "deleted"),
        (5, 1, "unchanged"),
    ]
    assert warehouse.read("bronze.laps").count() == 3
    assert (
        spark.read.parquet(f"{warehouse.root}/exports/lap_times.parquet").count() == 3
    )
    assert collect_sorted_rows(
        warehouse.read("monitoring.failed_requests"), "min_key", "max_key"
    ) == [(1, 5)]


def test_every_row_is_either_published_or_quarantined(spark, dirty_source, warehouse):
    validated_publish(spark, dirty_source, warehouse.root)
    for name in ("sessions", "lap_times"):
        quarantined = warehouse.read(f"quarantine.{name}").drop("outcome")
        combined = warehouse.read(f"published.{name}").union(quarantined)
        assert_matches_definition(combined, dirty_source, f"gold_{name}")
    season_stats = warehouse.read("published.driver_season_stats")
    assert season_stats.agg(F.min("fastest_lap_seconds")).first()[0] > 0
    assert season_stats.where(
        "driver_name IS NULL OR year NOT BETWEEN 2023 AND 2026"
    ).isEmpty()


def test_quarantined_driver_logs_error_incident(spark, tmp_path, warehouse):
    source = write_source(
        tmp_path, sessions=[session()], drivers=[driver_entry("Ada LOVE", "Alpha")]
    )
    quarantine_drivers(spark, source, warehouse.root)
    assert not get_incident_log(warehouse).exists()

    add_file(source, "drivers", [driver_entry("Bo BERG", None, driver_number=2)])
    quarantine_drivers(spark, source, warehouse.root)
    assert collect_sorted_rows(warehouse.read("published.drivers"), "driver_name") == [
        ("Ada LOVE",)
    ]
    assert collect_sorted_rows(
        get_incident_log(warehouse).read(), "severity", "row_count"
    ) == [("error", 1)]


def test_single_season_query_prunes_other_partitions(spark, dirty_source, warehouse):
    overview = season_partitioned_publish(spark, dirty_source, warehouse.root)
    partitioned_laps = warehouse.read("by_season.lap_times")
    assert_matches_definition(
        partitioned_laps.drop("year"), dirty_source, "gold_lap_times"
    )
    for file in Path(warehouse.root).rglob("year=*/*.parquet"):
        if file.parent.name != "year=2024":
            file.write_text("spoiled for the test")
    assert_matches_definition(overview, dirty_source, "season_partitioned_publish")


def test_extract_includes_unknown_sessions_only_within_key_ranges(
    spark, tmp_path, warehouse
):
    laps = [lap(1, session_key=key) for key in (None, 5, 10, 15, 20, 25, 50, 50, 55)]
    source = write_source(
        tmp_path, sessions=list(map(session, (10, 20, 30, 40, 50))), laps=laps
    )
    batches = extract_key_ranges(spark, source, warehouse.root, batch_size=2)
    assert collect_sorted_rows(batches) == [
        ("laps", 1, 10, 20, 3, 3),
        ("laps", 3, 50, 50, 2, 1),
    ]
    assert warehouse.read("extracts.laps").count() == 5


def test_upsert_is_restartable_and_idempotent(spark, dirty_source, warehouse):
    with stopped_while_writing("bronze.merged_laps", after_writes=1):
        upsert_landed_laps(spark, dirty_source, warehouse.root)
    merged = upsert_landed_laps(spark, dirty_source, warehouse.root)
    assert_matches_definition(merged, dirty_source, "upsert_landed_laps")
    rerun = upsert_landed_laps(spark, dirty_source, warehouse.root)
    assert_same_table(rerun.drop("action").toArrow(), merged.drop("action").toArrow())
    assert set(collect_sorted_rows(rerun, "action")) == {("kept",), ("unchanged",)}


def test_incremental_load_rewrites_only_affected_sessions(spark, tmp_path, warehouse):
    late_load = {"loaded_at": datetime(2025, 6, 1, tzinfo=UTC)}
    source = write_source(
        tmp_path,
        sessions=[session(1), session(2), session(3, **late_load)],
        laps=[
            *(lap(1, date_start=at(0), session_key=key) for key in (1, 2, 3)),
            lap(2, date_start=at(90), **late_load),
        ],
        race_control=[
            race_control_event("VSC", 100, session_key=key) for key in (1, 2, 3)
        ],
    )
    raw = RawTables.read(spark, source)
    laps = get_incremental_laps_table(warehouse)
    columns = ("session_key", "lap_number", "under_vsc")
    laps.apply(raw, late_load["loaded_at"])
    assert collect_sorted_rows(laps.table.read(), *columns) == [
        (1, 1, True),
        (2, 1, True),
        (3, 1, False),
    ]
    assert collect_sorted_rows(laps.apply(raw), *columns) == [
        (1, 1, False),
        (1, 2, True),
        (3, 1, True),
    ]
    assert laps.apply(raw) is None and laps.apply(raw, late_load["loaded_at"]) is None
    assert_same_table(
        laps.table.read().toArrow(), Timing(raw).laps(*MEASURES).toArrow()
    )


def test_incremental_load_includes_late_rows_at_or_before_watermark(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path, laps=[lap(1, loaded_at=at(300))])
    incremental_lap_times(spark, source, warehouse.root)
    add_file(source, "pit", [stop(1, 21.0, loaded_at=at(240))])
    add_file(source, "laps", [lap(1, session_key=2, loaded_at=at(300))])
    laps = incremental_lap_times(spark, source, warehouse.root)
    assert collect_sorted_rows(laps, "session_key", "pit_duration") == [
        (1, "21.000"),
        (2, None),
    ]


def test_incremental_load_resumes_after_interrupted_load_log_write(
    spark, dirty_source, warehouse
):
    with stopped_while_writing("incremental.lap_times_loads", after_writes=1):
        incremental_lap_times(spark, dirty_source, warehouse.root)
    laps = incremental_lap_times(spark, dirty_source, warehouse.root)
    assert_matches_definition(laps, dirty_source, "gold_lap_times")


def test_late_correction_moves_race_to_another_season(spark, tmp_path, warehouse):
    source = write_source(tmp_path, **make_weekend_tables())

    def refresh_race_lap_counts() -> list[tuple]:
        stats = incremental_season_stats(spark, source, warehouse.root)
        return collect_sorted_rows(
            stats.where("driver_number = 58"), "year", "total_race_laps"
        )

    assert refresh_race_lap_counts() == [(2025, 2), (2026, 0)]
    add_file(source, "sessions", [session(RACE, year=2026, loaded_at=at(60))])
    assert refresh_race_lap_counts() == [(2025, 0), (2026, 2)]


def test_sample_takes_ten_percent_per_stratum_with_all_related_rows(
    spark, dirty_source, warehouse
):
    sample = sample_fixture_sessions(spark, dirty_source, warehouse.root).toPandas()
    strata_columns = ["year", "session_type"]
    sessions = compute_expected_rows(dirty_source, "gold_sessions").to_pandas()
    sample_sizes, strata_sizes = (
        df.groupby(strata_columns, dropna=False).size() for df in (sample, sessions)
    )
    assert list(sample_sizes) == [max(1, (size + 5) // 10) for size in strata_sizes]

    keys = tuple(sample.session_key)
    fixtures_path = warehouse.release("fixtures").path
    keys_by_count_column = {}
    for name in RAW_TABLES:
        expected = run_sql(dirty_source, f"FROM {name} WHERE session_key IN {keys}")
        assert_same_table(
            RawTables.read(spark, fixtures_path)[name].toArrow(), expected
        )
        keys_by_count_column[f"{name.removesuffix('s')}_rows"] = expected[
            "session_key"
        ].to_pylist()
    for name in sample.columns[3:]:
        assert list(sample[name]) == [
            keys_by_count_column[name].count(key) for key in keys
        ]


def test_sample_is_uniform_over_keys_and_independent_of_row_order(spark):
    sessions = spark.sql(
        "SELECT id session_key, 2024 year, 'Race' session_type FROM range(8000)"
    )
    sample = collect_sorted_rows(sample_sessions(sessions, 10, seed=0), "session_key")
    assert sample == collect_sorted_rows(
        sample_sessions(sessions.repartition(3), 10, seed=0), "session_key"
    )
    for quartile in range(4):
        assert 160 < sum(key // 2000 == quartile for (key,) in sample) < 240
