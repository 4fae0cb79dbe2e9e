"""Helpers for building test rows and writing them to a source directory."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapwing.sources.schemas import SOURCE_SCHEMAS

START = datetime(2024, 5, 26, 13, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def session(key: int | None = 1, **details) -> dict:
    defaults = {
        "session_type": "Race",
        "year": 2024,
        "date_start": START,
        "date_end": at(7200),
    }
    return {"session_key": key, "circuit_short_name": "Ring", **defaults, **details}


def lap(number: int | None, duration: float | None = 90.0, **details) -> dict:
    return _make_car_record(lap_number=number, lap_duration=duration, **details)


def stint(first: int | None, last: int | None, compound: str | None, **details) -> dict:
    return _make_car_record(lap_start=first, lap_end=last, compound=compound, **details)


def stop(number: int | None, duration: float | None, **details) -> dict:
    return _make_car_record(lap_number=number, lane_duration=duration, **details)


def driver_entry(name: str | None, team: str | None, **details) -> dict:
    return _make_car_record(full_name=name, team_name=team, **details)


def race_control_event(category: str | None, seconds: float, **details) -> dict:
    return {"session_key": 1, "category": category, "date": at(seconds), **details}


def api_response(
    number: int, endpoint: str, body: str | list | None, **details
) -> dict:
    """Build a successful first-attempt response to its own request; `details` override fields."""
    return {
        "response_id": number,
        "request_id": number,
        "endpoint": endpoint,
        "attempt": 1,
        "status": 200,
        "received_at": at(number),
        "body": (
            json.dumps(body, default=datetime.isoformat)
            if isinstance(body, list)
            else body
        ),
        **details,
    }


def write_source(source_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables, using an empty table for any that are not provided."""
    for name in SOURCE_SCHEMAS:
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def add_file(source_dir: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Append `rows` to a table as a new file, assigning a sequential `row_id` where missing."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    schema = pa.schema(
        {field: _ARROW_TYPES[dtype] for field, dtype in SOURCE_SCHEMAS[name].items()}
    )
    raw_rows = [
        {"row_id": file_index * 1_000_000 + index, "loaded_at": START, **row}
        for index, row in enumerate(rows)
    ]
    pq.write_table(
        pa.Table.from_pylist(raw_rows, schema), table_dir / f"part-{file_index}.parquet"
    )


def _make_car_record(**values) -> dict:
    return {"session_key": 1, "driver_number": 1, **values}
