"""Key columns and accepted values for the timing data."""

SESSION_KEY = ["session_key"]
# A car is one driver number in one session.
CAR = [*SESSION_KEY, "driver_number"]
LAP_KEY = [*CAR, "lap_number"]
# Groups all cars on the same lap of a session.
SESSION_LAP_KEY = [*SESSION_KEY, "lap_number"]
# A run is a car's laps from one pit exit to the next.
RUN_KEY = [*CAR, "run_number"]
DRIVER_SEASON_KEY = ["driver_number", "year"]
CIRCUIT_COLUMN = "circuit_short_name"

SECTOR_COLUMNS = ["duration_sector_1", "duration_sector_2", "duration_sector_3"]

# The session types, tyre compounds and seasons that the published tables accept.
SESSION_TYPES = ["Practice", "Qualifying", "Race", "Sprint"]
COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]
UNKNOWN_COMPOUND = "UNKNOWN"
PUBLISHED_COMPOUNDS = [*COMPOUNDS, UNKNOWN_COMPOUND]
FIRST_SEASON = 2023
LAST_SEASON = 2026

DRY_COMPOUNDS = ["SOFT", "MEDIUM", "HARD"]

# Placeholder for a missing venue name or an unrecognised session type in published tables.
UNKNOWN = "Unknown"

# Maps each lap flag column to the race-control category that sets it.
FLAG_CATEGORIES = {"under_safety_car": "SafetyCar", "under_vsc": "VSC"}
FLAG_COLUMNS = list(FLAG_CATEGORIES)
