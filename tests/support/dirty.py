"""A small synthetic dataset in which every kind of data quality issue occurs frequently."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta, timezone

from lapwing.domain import DRY_COMPOUNDS
from lapwing.sources.schemas import RECORD_FIELDS
from tests.support.sources import api_response

MAX_INT32 = 2**31 - 1

_SESSION_TYPES = (
    ["Race"] * 6 + ["Qualifying"] * 4 + ["Practice", "Sprint", "race", "Race "]
)
_CIRCUITS = ["Ring", "Ring", "Ring", "Pårk", "RING", ""]
_TEAMS = ["Alpha", "Alpha", "Alpha", "Bêta", "Bêta", "alpha ", "", "\U0001f3c1", "Ａ"]
_COMPOUNDS = [*DRY_COMPOUNDS * 3, "soft", "Wet", "INTERMEDIATE", "HARD ", "", "UNKNOWN"]
_CATEGORIES = ["SafetyCar", "VSC", "Flag", "Flag", "vsc", "SafetyCar "]
_EDGE_CASE_DURATIONS = [0.0, -1.5, -90.125, 4000.0, 90.0005, 90.0014, 9_999.999]


def make_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate dirty tables for `write_source`, with rows in arbitrary order."""
    rng = random.Random(seed)
    records = defaultdict(list)
    for index in range(60):
        _add_session(rng, records, index)
    tables = {name: _simulate_raw_load(rng, rows) for name, rows in records.items()}
    tables["api_responses"] = _simulate_api_responses(rng, tables)
    tables["circuits"] = [
        {"circuit_short_name": "Ring", "country_code": "XRA", "length_m": 5000},
        {"circuit_short_name": "Pårk", "country_code": None, "length_m": None},
    ]
    return tables


def _add_session(rng: random.Random, records: dict[str, list], index: int) -> None:
    key = {"session_key": index * 3 + (5_000_000_000 if index > 30 else -6)}
    start = datetime(2023, 1, 31, 23, 50, tzinfo=UTC) + timedelta(days=index // 2 * 47)
    for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
        records["sessions"].append(
            {
                **key,
                "session_name": rng.choice(["Main", "Heat"]),
                "session_type": rng.choice(_SESSION_TYPES),
                "date_start": start - timedelta(hours=rng.choice([0, 0, 1])),
                "date_end": start + timedelta(minutes=rng.choice([10, 40, 40])),
                "year": rng.choice([start.year] * 12 + [2022, 2027]),
                "circuit_short_name": rng.choice(_CIRCUITS),
                "country_name": "Nowhere",
                "location": rng.choice(["Town", ""]),
            }
        )
    slow_lap = rng.randint(2, 12)
    driver_numbers = (
        range(1, 41) if index % 25 == 7 else rng.sample(range(index % 3 * 20, 55), 5)
    )
    for number in driver_numbers:
        _add_car(rng, records, {**key, "driver_number": number}, start, slow_lap)
    for _ in range(rng.choice([0, 2, 5, 9])):
        event_time = start + timedelta(seconds=rng.randint(-60, 2500))
        records["race_control"].append(
            {
                **key,
                "category": rng.choice([*_CATEGORIES, f"New{start.year}"]),
                "date": rng.choice(
                    [event_time, rng.choice(records["laps"][-40:])["date_start"]]
                ),
                "message": 'CAR "7"\nSLOW',
            }
        )


def _add_car(
    rng: random.Random,
    records: dict[str, list],
    car_key: dict,
    start: datetime,
    slow_lap: int,
) -> None:
    default_team = f"Team {car_key['driver_number'] // 4} of {start.year // 2}"
    for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
        team = default_team if rng.random() < 0.4 else rng.choice(_TEAMS)
        name = rng.choice(["Ada LOVE", "Ada LOVE", "Émile ÅS", ""])
        records["drivers"].append({**car_key, "full_name": name, "team_name": team})

    lap_start_time = start + timedelta(
        microseconds=rng.choice([0, 0, 999, 250_400, 2_000_000])
    )
    lap_count = rng.choices([0, 3, 14, 16, 70], [8, 8, 8, 24, 1])[0]
    stint_start = 1
    for number in range(1, lap_count + 1):
        duration = rng.choice([90.0, 90.5, 91.001, 92.25, 96.3, 96.301]) + 30 * (
            number == slow_lap
        )
        is_pit_out_lap = rng.random() < 0.13
        sectors = rng.choice([[None] * 3, [28.8, 31.5, 29.7], [28.7, 0.0, 30.1]])
        records["laps"].append(
            {
                **car_key,
                "lap_number": number,
                "lap_duration": duration,
                **{
                    f"duration_sector_{index}": time
                    for index, time in enumerate(sectors, start=1)
                },
                "date_start": lap_start_time,
                "is_pit_out_lap": is_pit_out_lap,
            }
        )
        lap_start_time += timedelta(
            seconds=rng.choice([duration] * 30 + [180, 180.000001])
        )
        if is_pit_out_lap or rng.random() < 0.02:
            lane_duration = rng.choice([21.0, 22.5, 22.501, 30.0])
            records["pit"].append(
                {**car_key, "lap_number": number, "lane_duration": lane_duration}
            )
        if is_pit_out_lap or number == lap_count:
            lap_range = {
                "lap_start": stint_start,
                "lap_end": number - (number < lap_count),
            }
            stint = {
                "stint_number": number,
                **lap_range,
                "compound": rng.choice(_COMPOUNDS),
            }
            records["stints"].append({**car_key, **stint})
            stint_start = number


def _simulate_raw_load(rng: random.Random, records: list[dict]) -> list[dict]:
    """Convert records to raw rows, randomly dropping, corrupting, resending or duplicating some."""
    delivered = []
    for record in records:
        delivered += [record] * rng.choices([0, 1, 2], [4, 92, 4])[0]
        delivered += [
            _corrupt_record(rng, record)
            for _ in range(rng.choices([0, 1, 3], [80, 15, 5])[0])
        ]
    rng.shuffle(delivered)
    year_starts = [datetime(year, 1, 1, tzinfo=UTC) for year in (2024, 2025, 2026)]
    load_times = [
        *year_starts,
        *(start - timedelta(microseconds=1) for start in year_starts),
    ]
    weights = [200, 1, 1, 50, 50, 1]
    rows = [
        {"row_id": row_id, **record, "loaded_at": rng.choices(load_times, weights)[0]}
        for row_id, record in enumerate(delivered)
    ]
    rows += rng.choices(rows, k=len(rows) // 15) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _corrupt_record(rng: random.Random, record: dict) -> dict:
    field = rng.choice(list(record))
    value = record[field]
    if field in ("lap_number", "lap_start", "lap_end"):
        value = rng.choice([None, 0, -1, value + 2, value - 3, 999, 1001, MAX_INT32])
    elif isinstance(value, datetime):
        value = rng.choice(
            [None, value + timedelta(seconds=rng.choice([-200, -0.25, 0.25, 200]))]
        )
    elif isinstance(value, float):
        value = rng.choice([None, value + 1, *_EDGE_CASE_DURATIONS])
    else:
        value = None
    return {**record, field: value}


def _simulate_api_responses(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    """Serialize the raw rows as API responses, including retries, failures and malformed bodies."""
    responses = []
    for endpoint, fields in RECORD_FIELDS.items():
        for batch in range(14):
            request = {
                "request_id": len(responses),
                "min_key": batch * 10,
                "max_key": batch * 10 + 9,
            }
            for attempt in rng.choice(
                [[1], [1], [1], [1, 1], [2, 1, 3], range(7), [6]]
            ):
                status = rng.choice([200] * 9 + [None, 429, 429, 404, 404, 500])
                records = [
                    _to_api_record(rng, row, fields)
                    for row in tables[endpoint][batch::14]
                ]
                payload = json.dumps(
                    records, indent=rng.choice([None, 1]), ensure_ascii=batch % 2 == 0
                )
                edge_cases = [
                    payload[:-9],
                    payload + "]",
                    "<html>",
                    " [ ]\n",
                    "{}",
                    None,
                ]
                body = rng.choice([payload] * 20 + edge_cases)
                retry_after = rng.choice([None, 7.5])
                outcome = {
                    "attempt": attempt,
                    "status": status,
                    "retry_after": retry_after,
                }
                responses.append(
                    api_response(len(responses), endpoint, body, **request, **outcome)
                )
    responses.append(api_response(len(responses), "Laps", [{"session_key": 1}]))
    return responses


def _to_api_record(rng: random.Random, row: dict, fields: dict[str, str]) -> dict:
    record = rng.choice([{}, {}, {"extra": {"nested": [1]}}, {"Year": None}])
    for field in rng.sample(list(fields), len(fields) - (rng.random() < 0.05)):
        value = row[field]
        if isinstance(value, datetime):
            offset = timedelta(hours=rng.choice([0, -5, 5.5]))
            value = value.astimezone(timezone(offset)).isoformat()
        record[field] = "n/a" if rng.random() < 0.005 else value
    return record
