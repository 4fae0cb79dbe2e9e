"""The session dimension."""

from pyspark.sql import DataFrame

from lapwing.domain import CIRCUIT_COLUMN, SESSION_KEY, UNKNOWN
from lapwing.operators.frames import get_top_row_per_key
from lapwing.operators.skew import hint_hash_join, join_lookup
from lapwing.sources.schemas import PUBLISHED_SCHEMAS

_NON_KEY_COLUMNS = [
    name for name in PUBLISHED_SCHEMAS["sessions"] if name not in SESSION_KEY
]


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate sessions by key, keeping the latest start time and then the last row loaded.

    Null circuit and location names are filled with Unknown; all other values are unchanged.
    """
    valid_df = sessions.where("session_key IS NOT NULL")
    latest_df = get_top_row_per_key(
        valid_df, SESSION_KEY, ["date_start", "row_id"], _NON_KEY_COLUMNS
    )
    return latest_df.fillna(UNKNOWN, [CIRCUIT_COLUMN, "location"])


def with_session(
    df: DataFrame, sessions: DataFrame, *details: str, how: str = "inner"
) -> DataFrame:
    """Join the session columns in `details` onto `df`, which may be skewed on the session key."""
    return join_lookup(
        df, hint_hash_join(sessions.select(*SESSION_KEY, *details)), SESSION_KEY, how
    )
