"""Explicit schemas for all source and published tables. Schema inference is not used."""

from collections.abc import Mapping

# Record fields returned by the timing API, by endpoint.
RECORD_FIELDS = {
    "sessions": {
        "session_key": "bigint",
        "session_name": "string",
        "session_type": "string",
        "date_start": "timestamp",
        "date_end": "timestamp",
        "year": "int",
        "circuit_short_name": "string",
        "country_name": "string",
        "location": "string",
    },
    "laps": {
        "session_key": "bigint",
        "driver_number": "bigint",
        "lap_number": "int",
        "lap_duration": "double",
        "duration_sector_1": "double",
        "duration_sector_2": "double",
        "duration_sector_3": "double",
        "date_start": "timestamp",
        "is_pit_out_lap": "boolean",
    },
    "pit": {
        "session_key": "bigint",
        "driver_number": "bigint",
        "lap_number": "int",
        "lane_duration": "double",
    },
    "stints": {
        "session_key": "bigint",
        "driver_number": "bigint",
        "stint_number": "int",
        "lap_start": "int",
        "lap_end": "int",
        "compound": "string",
    },
    "race_control": {
        "session_key": "bigint",
        "category": "string",
        "date": "timestamp",
        "message": "string",
    },
    "drivers": {
        "session_key": "bigint",
        "driver_number": "bigint",
        "full_name": "string",
        "team_name": "string",
    },
}
RAW_TABLES = list(RECORD_FIELDS)
# These endpoints are fetched by session key range; the other two are fetched in full.
SESSION_RANGE_TABLES = ["laps", "pit", "stints", "race_control"]

# Primary keys declared by the API. They are not enforced in the raw tables.
PRIMARY_KEYS = {
    "sessions": ["session_key"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "pit": ["session_key", "driver_number", "lap_number"],
    "stints": ["session_key", "driver_number", "stint_number"],
    "race_control": ["session_key", "date"],
    "drivers": ["session_key", "driver_number"],
}

SOURCE_SCHEMAS = {
    **{
        name: {"row_id": "bigint", **fields, "loaded_at": "timestamp"}
        for name, fields in RECORD_FIELDS.items()
    },
    "api_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "endpoint": "string",
        "min_key": "bigint",
        "max_key": "bigint",
        "attempt": "int",
        "status": "int",
        "retry_after": "double",
        "received_at": "timestamp",
        "body": "string",
    },
    "circuits": {
        "circuit_short_name": "string",
        "country_code": "string",
        "length_m": "int",
    },
}

# Published table schemas, keyed by consumer-facing name, with columns in output order.
PUBLISHED_SCHEMAS = {
    "sessions": RECORD_FIELDS["sessions"],
    "lap_times": {
        "session_key": "bigint",
        "driver_number": "bigint",
        "lap_number": "int",
        "lap_duration": "decimal(10,3)",
        "duration_sector_1": "decimal(10,3)",
        "duration_sector_2": "decimal(10,3)",
        "duration_sector_3": "decimal(10,3)",
        "compound": "string",
        "is_pit_out_lap": "boolean",
        "pit_duration": "decimal(10,3)",
        "under_safety_car": "boolean",
        "under_vsc": "boolean",
    },
    "driver_season_stats": {
        "driver_number": "bigint",
        "year": "int",
        "driver_name": "string",
        "team_name": "string",
        "total_laps": "int",
        "total_race_laps": "int",
        "avg_lap_duration_seconds": "decimal(10,3)",
        "fastest_lap_seconds": "decimal(10,3)",
        "total_pit_stops": "int",
        "avg_pit_duration_seconds": "decimal(10,3)",
        "laps_under_safety_car": "int",
        "laps_under_vsc": "int",
        "soft_lap_count": "int",
        "medium_lap_count": "int",
        "hard_lap_count": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def select_fields(columns: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return the subset of `columns` listed in `names`, in the given order."""
    return {name: columns[name] for name in names}
