"""Streaming updates to lap times and flags from new laps, corrections, and race control events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapwing.domain import CAR, FLAG_COLUMNS, LAP_KEY, SECTOR_COLUMNS, SESSION_KEY
from lapwing.functions.columns import all_not_null, coalesce_false
from lapwing.functions.durations import raw_to_millis, seconds
from lapwing.functions.laps import is_flag_event, is_valid_lap
from lapwing.models.timing import Timing
from lapwing.operators.frames import get_top_row_per_key, union_all
from lapwing.operators.skew import join_lookup
from lapwing.registry import job
from lapwing.session import run_concurrently
from lapwing.sources.raw import read_table, stream_table
from lapwing.sources.schemas import PUBLISHED_SCHEMAS, SOURCE_SCHEMAS, select_fields
from lapwing.sources.scratch import materialize
from lapwing.sources.tables import MicroBatch, build_pushdown_filter
from lapwing.sources.warehouse import Warehouse
from lapwing.streaming.runner import run_stream

_DURATION_COLUMNS = ["lap_duration", *SECTOR_COLUMNS]
_BEST_LAP_SCHEMA = {
    **select_fields(SOURCE_SCHEMAS["laps"], *LAP_KEY, "row_id"),
    **select_fields(PUBLISHED_SCHEMAS["lap_times"], *_DURATION_COLUMNS),
    **select_fields(SOURCE_SCHEMAS["laps"], "date_start", "is_pit_out_lap"),
}
_FLAG_SCHEMA = select_fields(PUBLISHED_SCHEMAS["lap_times"], *LAP_KEY, *FLAG_COLUMNS)
_LAP_START_SCHEMA = select_fields(
    SOURCE_SCHEMAS["laps"], *LAP_KEY, "row_id", "date_start"
)
_EVENT_SCHEMA = select_fields(
    SOURCE_SCHEMAS["race_control"], *SESSION_KEY, "category", "date"
)


@job
def stream_best_lap_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the best record of each lap in ``live.best_laps``: the quickest, then the newest."""
    warehouse = Warehouse(spark, target)
    best_laps = warehouse.growing_table("live.best_laps", _BEST_LAP_SCHEMA, LAP_KEY)
    value_columns = [name for name in _BEST_LAP_SCHEMA if name not in LAP_KEY]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        candidates = union_all(
            [batch_df, best_laps.lookup(batch_df, LAP_KEY, before=batch)]
        )
        order_by = [-col("lap_duration"), "row_id"]
        best_laps.commit(
            get_top_row_per_key(candidates, LAP_KEY, order_by, value_columns), batch
        )

    duration_exprs = {name: seconds(raw_to_millis(name)) for name in _DURATION_COLUMNS}
    laps = (
        stream_table(spark, source, "laps")
        .where(is_valid_lap())
        .withColumns(
            {**duration_exprs, "is_pit_out_lap": coalesce_false("is_pit_out_lap")}
        )
        .select(*_BEST_LAP_SCHEMA)
    )
    run_stream(warehouse, "best_laps", laps, process_batch, every)
    return best_laps.read()


@job
def stream_lap_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the safety-car flags in ``live.lap_flags`` current from the laps and events streams.

    A late lap moves its neighbours' windows and a late event concerns the whole field, so flags
    can be taken back as well as set. Lap starts and flag events are therefore kept, and the flags
    of every car that a micro-batch concerns are worked out again by the rules of the lap table.
    """
    warehouse = Warehouse(spark, target)
    lap_starts = warehouse.growing_table("state.lap_starts", _LAP_START_SCHEMA)
    events = warehouse.growing_table("state.flag_events", _EVENT_SCHEMA)
    flags = warehouse.growing_table("live.lap_flags", _FLAG_SCHEMA, CAR)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            spark,
            lambda: lap_starts.commit(batch_df.where("category IS NULL"), batch),
            lambda: events.commit(batch_df.where("category IS NOT NULL"), batch),
        )
        inputs = {
            "laps": lap_starts.read(),
            "race_control": events.read(),
            "sessions": read_table(spark, source, "sessions"),
        }
        if batch.number > 0:
            affected_keys = materialize(batch_df.select(*CAR).distinct())
            pushdown_filter = build_pushdown_filter(affected_keys, "session_key")
            inputs = {name: df.where(pushdown_filter) for name, df in inputs.items()}
            inputs["laps"] = _filter_to_affected_cars(inputs["laps"], affected_keys)
        flags.commit(Timing.from_frames(**inputs).laps(*FLAG_COLUMNS), batch)

    laps = stream_table(spark, source, "laps").where(all_not_null(CAR))
    race_control = stream_table(spark, source, "race_control").where(is_flag_event())
    combined_stream = union_all(
        [laps.select(*_LAP_START_SCHEMA), race_control.select(*_EVENT_SCHEMA)]
    )
    run_stream(warehouse, "lap_flags", combined_stream, process_batch, every)
    return flags.read()


def _filter_to_affected_cars(laps: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Filter laps to the cars in `affected_keys`. A null driver matches the entire session."""
    sessions = affected_keys.where("driver_number IS NULL").selectExpr(
        *SESSION_KEY, "true AS new_event"
    )
    cars = affected_keys.where("driver_number IS NOT NULL").selectExpr(
        *CAR, "true AS new_lap"
    )
    joined_df = join_lookup(
        join_lookup(laps, sessions, SESSION_KEY, "left"), cars, CAR, "left"
    )
    return joined_df.where("new_event OR new_lap").select(*laps.columns)
