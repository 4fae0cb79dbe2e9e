"""Flag the laps in progress when a safety car or virtual safety car was announced.

Every raw version of a lap has a time window from its start to the start of the car's next raw row,
falling back to the session's end. A lap is flagged if any of its windows contains an event.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from lapwing.functions.laps import is_flag_event
from lapwing.models.sessions import with_session
from lapwing.operators.intervals import join_events
from lapwing.operators.ordered import WindowFunction, next_non_null


def next_version() -> dict[str, WindowFunction]:
    """Look up the start of the car's next raw lap row, which may be null. Skips non-lap rows."""
    return {"next_version": next_non_null(when(col("is_lap"), struct("date_start")))}


def with_flag_events(records: DataFrame, race_control: DataFrame) -> DataFrame:
    """Left-join the `category` of matching flag events. Requires `next_version` and `date_end`."""
    windows = records.withColumns(
        {
            "window_start": col("date_start"),
            "window_end": coalesce("next_version.date_start", "date_end"),
        }
    )
    return join_events(
        windows, race_control.where(is_flag_event()), "session_key", "category"
    )


def get_flagged_sessions(race_control: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the few sessions with flag events and their `date_end`, even if not in `sessions`."""
    session_keys = race_control.where(is_flag_event()).select("session_key").distinct()
    return with_session(session_keys, sessions, "date_end", how="left")
