"""Data quality constraints for the published tables, keyed by published table name."""

from lapwing.domain import (
    DRIVER_SEASON_KEY,
    FIRST_SEASON,
    FLAG_COLUMNS,
    LAP_KEY,
    LAST_SEASON,
    PUBLISHED_COMPOUNDS,
    SESSION_KEY,
    SESSION_TYPES,
)
from lapwing.quality.checks import (
    Check,
    build_row_check,
    build_uniqueness_check,
    build_distinct_value_check,
    build_not_in_condition,
)
from lapwing.sources.schemas import PUBLISHED_SCHEMAS

ACCEPTED_VALUES = {"session_type": SESSION_TYPES, "compound": PUBLISHED_COMPOUNDS}

_UNKNOWN_SESSION_TYPE = build_not_in_condition("session_type", SESSION_TYPES)
_UNKNOWN_COMPOUND = build_not_in_condition("compound", PUBLISHED_COMPOUNDS)
_YEAR_RANGE_CHECK = build_row_check(
    "year_in_range", f"year NOT BETWEEN {FIRST_SEASON} AND {LAST_SEASON}"
)


def get_required_columns(table_name: str) -> list[str]:
    """Return all columns except durations (null if untimed) and `date_end` (null if cancelled)."""
    return [
        name
        for name, data_type in PUBLISHED_SCHEMAS[table_name].items()
        if name != "date_end" and not data_type.startswith("decimal")
    ]


def _build_not_null_tests(*column_names: str) -> list[Check]:
    return [
        build_row_check("not_null", f"{name} IS NULL", name) for name in column_names
    ]


def _build_not_null_checks(*column_names: str) -> list[Check]:
    return [
        build_row_check(f"{name}_not_null", f"{name} IS NULL") for name in column_names
    ]


# Internal tests, run on the gold tables before export.
MODEL_TESTS = {
    "sessions": [
        *_build_not_null_tests("session_key", "date_start", "year"),
        build_distinct_value_check(
            "unique", SESSION_KEY, "occurrences > 1 AND session_key IS NOT NULL"
        ),
        build_distinct_value_check(
            "accepted_values", ["session_type"], _UNKNOWN_SESSION_TYPE
        ),
    ],
    "lap_times": [
        *_build_not_null_tests(*LAP_KEY, "is_pit_out_lap", *FLAG_COLUMNS),
        build_distinct_value_check("accepted_values", ["compound"], _UNKNOWN_COMPOUND),
        build_distinct_value_check("unique_combination", LAP_KEY, "occurrences > 1"),
    ],
    "driver_season_stats": [
        *_build_not_null_tests(*get_required_columns("driver_season_stats")),
        build_distinct_value_check(
            "unique_combination", DRIVER_SEASON_KEY, "occurrences > 1"
        ),
    ],
}

# Consumer-facing data contract checks, run on the exported files.
CONTRACT_CHECKS = {
    "sessions": [
        *_build_not_null_checks("session_key", "date_start"),
        build_uniqueness_check(
            "session_key_unique", SESSION_KEY, among="session_key IS NOT NULL"
        ),
        build_row_check("session_type_accepted_values", _UNKNOWN_SESSION_TYPE),
        _YEAR_RANGE_CHECK,
    ],
    "lap_times": [
        *_build_not_null_checks(*LAP_KEY),
        build_uniqueness_check("composite_pk_unique", LAP_KEY),
        build_row_check("compound_accepted_values", _UNKNOWN_COMPOUND),
        build_row_check("lap_number_positive", "lap_number < 1"),
        build_row_check("lap_duration_positive_when_not_null", "lap_duration <= 0"),
    ],
    "driver_season_stats": [
        *_build_not_null_checks(*DRIVER_SEASON_KEY, "driver_name", "team_name"),
        build_uniqueness_check("composite_pk_unique", DRIVER_SEASON_KEY),
        build_row_check("total_laps_non_negative", "total_laps < 0"),
        build_row_check("total_race_laps_non_negative", "total_race_laps < 0"),
        build_row_check(
            "total_race_laps_lte_total_laps", "total_race_laps > total_laps"
        ),
        build_row_check(
            "avg_lap_duration_positive_when_not_null", "avg_lap_duration_seconds <= 0"
        ),
        build_row_check(
            "fastest_lap_positive_when_not_null", "fastest_lap_seconds <= 0"
        ),
        _YEAR_RANGE_CHECK,
    ],
}
