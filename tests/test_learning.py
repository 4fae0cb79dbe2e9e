"""Tests for the ML models: row selection, held-out accuracy and data leakage."""

from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lapwing.definitions import load_definition
from lapwing.domain import COMPOUNDS, DRIVER_SEASON_KEY, DRY_COMPOUNDS, LAP_KEY, RUN_KEY
from lapwing.learning.compounds import infer_unknown_compounds
from lapwing.learning.pace import PaceModel, fit_pace_model, predict_lap_times
from lapwing.learning.pit_stops import predict_pit_stops
from lapwing.learning.strategy import (
    MAX_TYRE_LIFE_FACTOR,
    MIN_STINT_LAPS,
    plan_race_strategies,
    recommend_race_strategy,
)
from lapwing.learning.tyre_profiles import (
    SHARE_COLUMNS,
    cluster_tyre_profiles,
    assign_clusters,
)
from lapwing.session import run_concurrently
from lapwing.sources.schemas import SESSION_RANGE_TABLES, RAW_TABLES
from tests.support.compare import assert_same_table, compute_expected_rows, run_sql
from tests.support.sources import lap, session, stint, write_source

LATER_SESSIONS = (
    f"SELECT session_key FROM ({load_definition('gold_sessions')}) WHERE year > 2024"
)
JOBS = [
    predict_lap_times,
    predict_pit_stops,
    infer_unknown_compounds,
    cluster_tyre_profiles,
    recommend_race_strategy,
]


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def run_twice(spark, source, tmp_path):
    """Run a job on the source, and on a copy with its rows reversed and some tables rewritten."""

    def run(job, sort_key: list[str], **table_queries: str) -> list[pa.Table]:
        tables = {
            name: run_sql(source, table_queries.get(name, f"FROM {name}")).to_pylist()[
                ::-1
            ]
            for name in RAW_TABLES
        }
        altered_source = write_source(tmp_path, **tables)
        return run_concurrently(
            spark,
            lambda: job(spark, source).orderBy(*sort_key).toArrow(),
            lambda: job(spark, altered_source).orderBy(*sort_key).toArrow(),
        )

    return run


def assert_input_columns_match_definition(
    result: pa.Table, source: str, name: str
) -> None:
    """Assert that all columns except the last (the model output) match the named definition."""
    assert_same_table(
        result.select(result.column_names[:-1]), compute_expected_rows(source, name)
    )


def compute_baseline_error_ratio(laps: pd.DataFrame) -> float:
    actual = laps.actual_seconds.astype(float)
    error, baseline = (
        (actual - laps[f"{kind}_seconds"]).abs() for kind in ("predicted", "baseline")
    )
    return error.mean(skipna=False) / baseline.mean()


def compute_roc_auc(laps: pd.DataFrame) -> float:
    stops = laps.stopped.sum()
    concordant_pairs = (
        laps.stop_probability.rank()[laps.stopped].sum() - stops * (stops + 1) / 2
    )
    return concordant_pairs / (stops * (len(laps) - stops))


def test_lap_time_predictions_beat_baseline_without_target_leakage(source, run_twice):
    slower_targets_sql = f"""
        SELECT laps.* REPLACE (lap_duration + if(actual_seconds > 0, 0.01, 0) AS lap_duration)
        FROM laps NATURAL LEFT JOIN ({load_definition("forecast_targets")})"""
    result, altered = run_twice(predict_lap_times, LAP_KEY, laps=slower_targets_sql)
    assert_input_columns_match_definition(result, source, "forecast_targets")

    laps = result.to_pandas()
    assert compute_baseline_error_ratio(laps) < 0.5
    joined = laps.merge(altered.to_pandas(), on=[*LAP_KEY, "baseline_seconds"])
    assert len(joined) > 0.99 * len(laps)
    assert list(joined.predicted_seconds_x) == pytest.approx(
        list(joined.predicted_seconds_y)
    )


def test_pit_stop_predictions_have_high_auc_without_lookahead(source, run_twice):
    no_late_stops_sql = f"""
        SELECT * REPLACE (if(lap_number > 20 AND session_key IN ({LATER_SESSIONS}),
                             false, is_pit_out_lap) AS is_pit_out_lap) FROM laps"""
    result, altered = run_twice(predict_pit_stops, LAP_KEY, laps=no_late_stops_sql)
    assert_input_columns_match_definition(result, source, "stop_labels")

    laps = result.to_pandas()
    altered = altered.to_pandas()
    assert laps.stop_probability.between(0, 1).all()
    assert compute_roc_auc(laps) > 0.9
    deltas = (altered.stop_probability - laps.stop_probability).abs()
    assert deltas[laps.lap_number <= 20].max(skipna=False) < 1e-6 < deltas.max()


def test_predictions_stay_accurate_when_a_third_of_rows_move_to_hot_key(
    spark, source, tmp_path
):
    key_sql = (
        "if(hash(row_id) % 3 = 0, (SELECT mode(session_key) FROM laps), session_key)"
    )
    tables = {
        name: run_sql(
            source, f"SELECT * REPLACE ({key_sql} AS session_key) FROM {name}"
        ).to_pylist()
        for name in SESSION_RANGE_TABLES
    }
    skewed = write_source(
        tmp_path, sessions=run_sql(source, "FROM sessions").to_pylist(), **tables
    )
    assert (
        compute_baseline_error_ratio(predict_lap_times(spark, skewed).toPandas())
        <= 0.75
    )
    assert compute_roc_auc(predict_pit_stops(spark, skewed).toPandas()) >= 0.83


def test_compound_inference_is_accurate_without_label_leakage(source, run_twice):
    all_wet_sql = f"""
        SELECT * REPLACE (if(session_key IN ({LATER_SESSIONS}), 'WET', compound) AS compound)
        FROM stints"""
    result, altered = run_twice(infer_unknown_compounds, RUN_KEY, stints=all_wet_sql)
    assert_input_columns_match_definition(result, source, "runs_to_infer")

    runs = result.to_pandas()
    assert runs.predicted_compound.isin(COMPOUNDS).all()
    labelled = runs[runs.recorded_compound != "UNKNOWN"]
    assert (labelled.predicted_compound == labelled.recorded_compound).mean() > 0.75
    assert altered["predicted_compound"] == result["predicted_compound"]


def test_held_out_lap_times_do_not_affect_compound_model(source, run_twice):
    faster_laps_sql = f"""
        SELECT * REPLACE (lap_duration - if(session_key IN ({LATER_SESSIONS}), 20, 0)
                          AS lap_duration) FROM laps"""
    held_out_keys = run_sql(source, LATER_SESSIONS)["session_key"].to_pylist()
    result, altered = (
        [run for run in runs.to_pylist() if run["session_key"] not in held_out_keys]
        for runs in run_twice(infer_unknown_compounds, RUN_KEY, laps=faster_laps_sql)
    )
    assert result and result == altered


def test_tyre_profile_clusters_are_compact_and_independent_of_row_order(
    source, run_twice
):
    result, reordered = run_twice(cluster_tyre_profiles, DRIVER_SEASON_KEY)
    assert_input_columns_match_definition(result, source, "tyre_shares")
    assert result == reordered

    profiles = result.to_pandas()
    points = profiles[list(SHARE_COLUMNS)].to_numpy()
    centroids = profiles.groupby("cluster")[list(SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles.cluster).mean() >= 0.95
    inertia = squared_distances[profiles.index, profiles.cluster].sum()
    assert inertia < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("places", [[0.5], [0.0, 1.0], [0.0, 0.001, 0.03, 1.0]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, places):
    points = spark.createDataFrame(zip([places[0]] * 50 + places), "x double")
    clustered = assign_clusters(points, ["x"], 4).distinct().collect()
    assert len(clustered) == len({row.cluster for row in clustered}) == len(places)


def test_pace_model_recovers_coefficients_from_synthetic_laps(spark):
    offset = {"SOFT": 0.0, "HARD": 0.01}
    wear = {"SOFT": 0.002, "HARD": 0.0005}
    laps = []
    for circuit, severity in enumerate([0.5, 1.5]):
        for car in range(120):
            tyres = ["SOFT", "HARD"] if car % 2 else ["HARD", "SOFT"]
            for number in range(1, 41):
                compound = tyres[number > 20]
                age = (number - 1) % 20 + 1
                effect = (
                    -0.02 * number / 40
                    + offset[compound]
                    + wear[compound] * severity * age
                )
                laps.append(
                    (circuit, car, number, compound, age, (80 + car) * np.exp(effect))
                )
    laps = pd.DataFrame(
        laps, columns=[*LAP_KEY, "compound", "tyre_age", "lap_duration"]
    )
    laps = laps.assign(circuit_short_name=laps.session_key, race_length=40)

    model = fit_pace_model(spark.createDataFrame(pa.table(laps)))
    assert model.fuel == pytest.approx(-0.02)
    assert model.offset["HARD"] - model.offset["SOFT"] == pytest.approx(0.01)
    assert {name: model.wear[name] for name in wear} == pytest.approx(wear)
    assert dict(model.circuits.collect()) == pytest.approx({0: 0.5, 1: 1.5}, abs=0.02)


def test_planned_stop_laps_match_brute_force_optimum(spark):
    model = PaceModel(
        fuel=0.0,
        offset={"SOFT": 0.0, "MEDIUM": 0.007, "HARD": 0.013},
        wear={"SOFT": 0.0021, "MEDIUM": 0.0013, "HARD": 0.0007},
        life={"SOFT": 9.0, "MEDIUM": 14.0, "HARD": 22.0},
        circuits=spark.sql("SELECT 'Ring' AS circuit_short_name, 1.2D AS severity"),
    )
    circuit_df = spark.sql(
        """SELECT 'Ring' AS circuit_short_name, 30 AS race_laps, 90D AS lap_seconds,
                  20D AS stop_loss_seconds"""
    )

    def compute_loss(tyres: list[str], out_laps: tuple[int, ...]) -> float:
        total = 20.0 * len(out_laps)
        for compound, (start, end) in zip(
            tyres, pairwise([1, *out_laps, 31]), strict=True
        ):
            if (
                not MIN_STINT_LAPS
                <= end - start
                <= model.life[compound] * MAX_TYRE_LIFE_FACTOR
            ):
                return np.inf
            ages = np.arange(1, end - start + 1)
            total += (
                90 * (model.offset[compound] + model.wear[compound] * 1.2 * ages).sum()
            )
        return total

    plans = {
        plan.strategy: plan
        for plan in plan_race_strategies(circuit_df, model).collect()
    }
    assert "SOFT-HARD" in plans and "SOFT-MEDIUM" not in plans
    for strategy, plan in plans.items():
        tyres, planned = strategy.split("-"), tuple(map(int, plan.stop_laps.split(",")))
        best = min(
            compute_loss(tyres, laps)
            for laps in combinations(range(4, 29), len(planned))
        )
        assert plan.lost_seconds == pytest.approx(best, abs=1e-3)
        assert compute_loss(tyres, planned) == pytest.approx(best)


def test_recommendations_are_ranked_and_consistent_with_historical_races(spark, source):
    plans = recommend_race_strategy(spark, source).toPandas().sort_values("rank")
    measured = run_sql(
        source, f"FROM ({load_definition('pit_time_loss')}) WHERE NOT neutralised"
    )
    measured = measured.to_pandas().set_index("circuit_short_name").median_loss_seconds
    races = run_sql(
        source, f"FROM ({load_definition('gold_sessions')}) WHERE session_type = 'Race'"
    )
    assert set(plans.circuit_short_name) == set(races["circuit_short_name"].to_pylist())
    for circuit, options in plans.groupby("circuit_short_name"):
        best = options.iloc[0]
        assert list(options["rank"]) == list(range(1, len(options) + 1))
        assert (
            options.lost_seconds.is_monotonic_increasing
            and options.stop_count.is_unique
        )
        assert set(best.strategy.split("-")) <= set(DRY_COMPOUNDS)
        assert 10 < best.race_laps / (best.stop_count + 1) < 35
        is_pooled = "stop_loss_seconds" in best.pooled_estimates
        expected = (
            measured.astype(float).median() if is_pooled else float(measured[circuit])
        )
        assert best.stop_loss_seconds == pytest.approx(expected, rel=0.35)


def test_long_wet_short_and_cancelled_races_all_get_a_plan(spark, tmp_path):
    # Circuit name -> (race laps, stint laps, compound).
    races = {
        "Long": (300, 20, "HARD"),
        "Rain": (30, 30, "WET"),
        "Dash": (1, 1, "SOFT"),
        "Fog": (0, 1, "SOFT"),
    }
    tables = {"sessions": [], "laps": [], "stints": []}
    for key, (circuit, (race_laps, stint_laps, compound)) in enumerate(races.items()):
        tables["sessions"].append(session(key, circuit_short_name=circuit, year=None))
        for driver in range(3):
            car_key = {"session_key": key, "driver_number": driver}
            tables["stints"].append(stint(1, race_laps, compound, **car_key))
            for number in range(1, race_laps + 1):
                age = (number - 1) % (stint_laps + 2 * driver)
                stopped = age == 0 and number > 1
                seconds = 90 + age / 10 + 20 * stopped
                tables["laps"].append(
                    lap(number, seconds, is_pit_out_lap=stopped, **car_key)
                )
    plans = recommend_race_strategy(spark, write_source(tmp_path, **tables)).where(
        "rank = 1"
    )
    best = {plan.circuit_short_name: plan for plan in plans.collect()}
    assert best.keys() == races.keys()
    assert best["Long"].stop_count == len(best["Long"].stop_laps.split(",")) >= 9
    assert [best[name].pooled_estimates for name in ("Long", "Rain")] == [
        "",
        "stop_loss_seconds",
    ]
    assert (best["Dash"].stop_count, best["Fog"].races_seen) == (0, 0)


def test_jobs_handle_dirty_or_empty_tables_without_null_predictions(
    spark, dirty_source, tmp_path
):
    def run_all(path: str) -> list[pd.DataFrame]:
        return run_concurrently(
            spark, *(lambda job=job: job(spark, path).toPandas() for job in JOBS)
        )

    assert all(result.empty for result in run_all(write_source(tmp_path)))
    for result in run_all(dirty_source):
        outputs = result.iloc[:, -1]
        assert (
            len(outputs) > 0
            and outputs.notna().all()
            and not outputs.isin([np.inf]).any()
        )
