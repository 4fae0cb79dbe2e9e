"""The lap fact table.

Lap versions, pit stops and stint starts are all keyed by car and lap number. They are unioned,
shuffled by car once, sorted once, and aggregated to one row per lap. This avoids join fan-out,
splits skewed sessions by car, and leaves the result partitioned for downstream per-car
analyses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, nvl

from lapwing.domain import (
    CAR,
    FLAG_CATEGORIES,
    FLAG_COLUMNS,
    LAP_KEY,
    SECTOR_COLUMNS,
    SESSION_KEY,
    UNKNOWN_COMPOUND,
)
from lapwing.functions.columns import all_not_null, alias_columns, coalesce_false
from lapwing.functions.durations import raw_to_millis, seconds
from lapwing.functions.laps import is_valid_lap, normalise_compound
from lapwing.models.flags import get_flagged_sessions, next_version, with_flag_events
from lapwing.models.sessions import with_session
from lapwing.models.stints import (
    build_compound_end_lap_windows,
    build_active_compound_columns,
    get_stint_starts,
)
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered
from lapwing.operators.sieve import join_with_bloom_filter
from lapwing.operators.skew import is_small, spread
from lapwing.settings import TASK_ROWS
from lapwing.sources.raw import RawTables
from lapwing.sources.schemas import PUBLISHED_SCHEMAS
from lapwing.sources.scratch import materialize

MEASURES = tuple(name for name in PUBLISHED_SCHEMAS["lap_times"] if name not in LAP_KEY)

# Taken from the fastest version of each lap, with ties going to the one loaded last.
_DETAIL_COLUMNS = [*SECTOR_COLUMNS, "is_pit_out_lap", "date_start"]

# Raw rows without a lap number are never published, but can close the last lap's window.
_SENTINEL_LAP_NUMBER = 2**31 - 1
_ENTRY_ORDER = ["lap_number", "unnumbered", "row_id"]

# This many tasks' worth of laps still fits in one task if a join puts them in the same partition.
_SMALL_INPUT_TASKS = 4


def build_lap_facts(
    raw: RawTables,
    sessions: DataFrame | None,
    columns: Sequence[str] = MEASURES,
    keep_orphans: bool = True,
    session_details: Sequence[str] | None = None,
) -> DataFrame:
    """Build one row per valid lap with its key and `columns`, reading only the required tables.

    `columns` may include `date_start` and `has_stint` as well as the published measures. The
    `sessions` dimension is required only to compute flags, to drop orphan laps (those with no
    matching session), or to add `session_details`, which also drops orphans.
    """
    sources = {"laps": _select_lap_versions(raw["laps"], columns)}
    window_functions = {}
    if "pit_duration" in columns:
        sources["pit"] = _select_pit_stops(raw["pit"])
    if "compound" in columns or "has_stint" in columns:
        sources["stints"] = _select_stints(raw["stints"])
        window_functions = build_compound_end_lap_windows()
    by_car = Ordered.sized_for(CAR, _ENTRY_ORDER, *(raw[name] for name in sources))

    # Spark broadcasts events and sessions when they are small, so the laps aren't shuffled again.
    needs_flags = any(flag in columns for flag in FLAG_COLUMNS)
    join_events_directly = needs_flags and _can_join_whole_laps(raw, by_car)
    if join_events_directly:
        window_functions |= next_version()
    elif needs_flags:
        sources["race_control"] = _match_flag_events(
            sources["laps"], raw["race_control"], sessions, by_car
        )

    # Likewise, dropping orphans before the shuffle costs an extra shuffle unless sessions is small.
    drop_orphans_early = not keep_orphans and is_small(raw["sessions"])

    def aggregate_laps(records: DataFrame, in_order: Ordered) -> DataFrame:
        if not keep_orphans and not drop_orphans_early:
            records = _drop_orphans(records, in_order, sources["laps"], sessions)
        records = in_order.add(records, **window_functions).where(
            "unnumbered IS NOT true"
        )
        if join_events_directly:
            records = with_session(records, sessions, "date_end", how="left")
            records = with_flag_events(records, raw["race_control"])
        aggregates = alias_columns(
            driven=F.max("is_lap"), **{name: _fold(name, columns) for name in columns}
        )
        laps = records.groupBy(*LAP_KEY).agg(*aggregates).where("driven").drop("driven")
        if session_details is None:
            return laps
        return with_session_by_car(
            laps, in_order, sources["laps"], sessions, session_details
        )

    records = union_all(sources.values())
    if drop_orphans_early:
        records = with_session(records, sessions, how="left_semi")
    return by_car.apply(records, aggregate_laps)


def with_session_by_car(
    laps: DataFrame,
    in_order: Ordered,
    keys: DataFrame,
    sessions: DataFrame,
    details: Sequence[str],
) -> DataFrame:
    """Inner-join `laps` to the `details` columns of `sessions`, within an `Ordered.apply` by car.

    Only the distinct cars in `keys` are joined to the sessions, so the laps keep the partitions
    sized for them. Laps of skewed cars are joined directly and repartitioned afterwards.
    """
    if in_order.crowded:
        return spread(
            with_session(laps, sessions, *details), LAP_KEY, in_order.expected_rows
        )
    cars = with_session(keys.select(*CAR).distinct(), sessions, *details)
    return _join_cars(laps, in_order, cars)


def _join_cars(records: DataFrame, in_order: Ordered, cars: DataFrame) -> DataFrame:
    """Join car-partitioned `records` to one row per car without shuffling or sorting them."""
    return records.join(
        spread(cars, CAR, in_order.expected_rows).hint("shuffle_hash"), CAR
    )


def _can_join_whole_laps(raw: RawTables, by_car: Ordered) -> bool:
    """Check that laps are few too, as small files may still hold too many events to broadcast."""
    has_few_laps = by_car.expected_rows <= _SMALL_INPUT_TASKS * TASK_ROWS.get(
        raw["laps"].sparkSession
    )
    return has_few_laps and is_small(raw["race_control"]) and is_small(raw["sessions"])


def _select_lap_versions(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select inputs for `columns` from raw rows with a car key. Durations are in milliseconds."""
    required_columns = {
        name for name in ("lap_duration", *_DETAIL_COLUMNS) if name in columns
    }
    if required_columns:
        required_columns.add("lap_duration")
    if any(flag in columns for flag in FLAG_COLUMNS):
        required_columns.add("date_start")
    return laps.where(all_not_null(CAR) & expr("coalesce(lap_number, 1) > 0")).select(
        *CAR,
        "row_id",
        *alias_columns(
            lap_number=coalesce("lap_number", lit(_SENTINEL_LAP_NUMBER)),
            unnumbered=isnull("lap_number"),
            is_lap=lit(True),
            **{
                name: raw_to_millis(name) if "duration" in name else name
                for name in sorted(required_columns)
            },
        ),
    )


def _select_pit_stops(pit_stops: DataFrame) -> DataFrame:
    duration = raw_to_millis("lane_duration").alias("pit_duration")
    return pit_stops.where(is_valid_lap()).select(*LAP_KEY, "row_id", duration)


def _select_stints(stints: DataFrame) -> DataFrame:
    compound = normalise_compound().alias("compound")
    return get_stint_starts(stints).select(*LAP_KEY, "row_id", "lap_end", compound)


def _drop_orphans(
    records: DataFrame, in_order: Ordered, lap_versions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Drop records with no matching session, joining via car keys to avoid shuffling records."""
    if in_order.crowded:
        return with_session(records, sessions, how="left_semi")
    cars = with_session(lap_versions.select(*CAR).distinct(), sessions, how="left_semi")
    return _join_cars(records, in_order, cars)


def _match_flag_events(
    lap_versions: DataFrame,
    race_control: DataFrame,
    sessions: DataFrame,
    by_car: Ordered,
) -> DataFrame:
    """Return lap keys with their event categories, for when events are too large to broadcast.

    Only the time windows of flagged sessions are joined to events, and only matches are returned.
    """
    lap_starts = lap_versions.select(*CAR, *_ENTRY_ORDER, "is_lap", "date_start")
    flagged_sessions = materialize(get_flagged_sessions(race_control, sessions))
    lap_starts = by_car.apply(
        join_with_bloom_filter(lap_starts, flagged_sessions, SESSION_KEY),
        lambda records, in_order: in_order.add(records, **next_version()),
    )
    windows = with_flag_events(lap_starts, race_control)
    matches = windows.where("category IS NOT NULL AND NOT unnumbered")
    return matches.select(*LAP_KEY, "category").distinct()


def _fold(name: str, columns: Sequence[str]) -> Column:
    """Build the aggregate that computes `name`, one of `columns`, from a lap's records."""
    if name in ("lap_duration", "pit_duration"):
        return seconds(F.min(name))
    if name in FLAG_COLUMNS:
        return coalesce_false(F.max(col("category") == FLAG_CATEGORIES[name]))
    if name in ("compound", "has_stint"):
        # Where stints overlap, the alphabetically first compound is published.
        compound = F.min(coalesce(*build_active_compound_columns()))
        return (
            compound.isNotNull()
            if name == "has_stint"
            else nvl(compound, lit(UNKNOWN_COMPOUND))
        )
    details = ", ".join(detail for detail in _DETAIL_COLUMNS if detail in columns)
    preferred_value = expr(
        f"max(IF(is_lap, struct(-lap_duration, row_id, {details}), NULL)).{name}"
    )
    if name in SECTOR_COLUMNS:
        return seconds(preferred_value)
    return (
        coalesce_false(preferred_value) if name == "is_pit_out_lap" else preferred_value
    )
