"""A synthetic three-driver club race and a later sprint, small enough to verify by hand."""

from tests.support.sources import (
    at,
    driver_entry,
    race_control_event,
    lap,
    api_response,
    session,
    stint,
    stop,
)

PRACTICE = 302
QUALIFYING = 305
RACE = 310
NEXT_SPRINT = 412

# (session key, driver number) -> (start offset, duration) for each lap, in seconds.
_LAPS = {
    (QUALIFYING, 7): [(0, 66.3)],
    (QUALIFYING, 58): [(20, 69.0), (89, 67.45)],
    (RACE, 7): [(0, 71.2), (71.2, 70.4), (141.6, 95.1), (236.7, 69.9), (306.6, 70.15)],
    (RACE, 23): [(1, 72.0), (73, 96.5), (169.5, None), (245, 97.25), (342.25, 68.8)],
    (RACE, 58): [(2, 74.6), (76.6, 75.0)],
    (NEXT_SPRINT, 7): [(0, 81.0), (81, 80.5)],
}
# Driver number -> (first lap, compound, preceding pit stop duration) for each race stint.
_TYRES = {
    7: [(1, "MEDIUM", None), (3, "HARD", 21.3)],
    23: [(1, "soft", None), (2, "INTERMEDIATE", 20.004), (4, "PROTOTYPE", 22.001)],
    58: [(1, "SOFT", None)],
}


def make_weekend_tables() -> dict[str, list[dict]]:
    tables = {
        "sessions": [
            session(PRACTICE, session_type="Practice", year=2025),
            session(QUALIFYING, session_type="Qualifying", year=2025),
            session(RACE, year=2025),
            session(NEXT_SPRINT, session_type="Sprint", year=2026),
        ],
        "drivers": [
            driver_entry("Ines QUILL", "Heron", session_key=RACE, driver_number=7),
            driver_entry("Tam OAKES", "Heron", session_key=PRACTICE, driver_number=23),
            driver_entry(
                "Ravi STORM", "Plover", session_key=QUALIFYING, driver_number=58
            ),
            driver_entry(
                "Ines QUILL", "Heron Works", session_key=NEXT_SPRINT, driver_number=7
            ),
            driver_entry(
                "Ravi STORM", "Plover", session_key=NEXT_SPRINT, driver_number=58
            ),
        ],
        "race_control": [
            race_control_event("VSC", 72, session_key=RACE),
            race_control_event("Flag", 150, session_key=RACE),
            race_control_event("SafetyCar", 240, session_key=RACE),
        ],
        "laps": [],
        "stints": [],
        "pit": [],
    }
    for driver, stints in _TYRES.items():
        car_key = {"session_key": RACE, "driver_number": driver}
        last_laps = [first_lap - 1 for first_lap, _, _ in stints[1:]] + [
            len(_LAPS[RACE, driver])
        ]
        for (first_lap, compound, seconds), last_lap in zip(stints, last_laps):
            tables["stints"].append(stint(first_lap, last_lap, compound, **car_key))
            if seconds:
                tables["pit"].append(stop(first_lap, seconds, **car_key))
    out_laps = {
        (RACE, row["driver_number"], row["lap_number"]) for row in tables["pit"]
    }
    for (key, driver), laps in _LAPS.items():
        for number, (start, seconds) in enumerate(laps, start=1):
            details = {
                "date_start": at(start),
                "is_pit_out_lap": (key, driver, number) in out_laps,
            }
            tables["laps"].append(
                lap(number, seconds, session_key=key, driver_number=driver, **details)
            )
    return tables


def make_weekend_responses() -> list[dict]:
    """Return the weekend tables as timing API responses."""
    return [
        api_response(number, *table)
        for number, table in enumerate(make_weekend_tables().items())
    ]
