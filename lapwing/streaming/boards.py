"""Streaming jobs for track activity, driver outings, and the fastest-lap leaderboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when, window

from lapwing.domain import CAR, CIRCUIT_COLUMN, LAP_KEY, SESSION_KEY
from lapwing.functions.clock import SECOND, micros_between
from lapwing.functions.columns import alias_columns, coalesce_false, sum_columns
from lapwing.functions.durations import SECONDS_TYPE, raw_to_millis, seconds
from lapwing.functions.laps import is_valid_lap
from lapwing.models.timing import Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, aggregate_preceding, so_far
from lapwing.operators.skew import detect_skewed_groups
from lapwing.registry import job
from lapwing.sources.raw import RawTables, stream_table
from lapwing.sources.tables import MicroBatch, build_pushdown_filter
from lapwing.sources.warehouse import Warehouse
from lapwing.streaming.runner import run_stream

ACTIVITY_WINDOW = "5 minutes"
# A longer gap between consecutive lap starts means that the car was in the garage.
MAX_OUTING_GAP = 180 * SECOND
LEADERBOARD_SIZE = 3

_WINDOW_KEY = [*SESSION_KEY, "window_start"]
_ACTIVITY_SCHEMA = {
    "session_key": "bigint",
    "window_start": "timestamp",
    "record_count": "bigint",
    "pit_out_count": "bigint",
    "fastest_lap_seconds": SECONDS_TYPE,
}
_COUNTED_ROWS_SCHEMA = {"row_id": "bigint", **_ACTIVITY_SCHEMA}
_OUTING_SCHEMA = {
    "session_key": "bigint",
    "driver_number": "bigint",
    "first_start": "timestamp",
    "last_start": "timestamp",
    "first_lap": "int",
    "last_lap": "int",
    "fastest_lap_seconds": SECONDS_TYPE,
}
_LEADERBOARD_KEY = ["year", CIRCUIT_COLUMN]
_LEADERBOARD_SCHEMA = {
    "year": "int",
    CIRCUIT_COLUMN: "string",
    "place": "int",
    "driver_number": "bigint",
    "session_key": "bigint",
    "lap_number": "int",
    "lap_duration": SECONDS_TYPE,
}


@job
def stream_track_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming lap records and pit exits per session in five-minute tumbling windows.

    Counted rows are stored so that duplicates are ignored no matter how late they arrive.
    """
    warehouse = Warehouse(spark, target)
    counted_laps = warehouse.growing_table("state.counted_laps", _COUNTED_ROWS_SCHEMA)
    activity = warehouse.growing_table(
        "live.track_activity", _ACTIVITY_SCHEMA, _WINDOW_KEY
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        seen_df = counted_laps.lookup(batch_df, ["row_id"], before=batch)
        new_df = counted_laps.commit(
            batch_df.distinct().join(seen_df, "row_id", "left_anti"), batch
        )
        combined_df = union_all(
            [new_df, activity.lookup(batch_df, _WINDOW_KEY, before=batch)]
        )
        fastest_lap = F.min("fastest_lap_seconds").alias("fastest_lap_seconds")
        totals = combined_df.groupBy(*_WINDOW_KEY).agg(
            *sum_columns("record_count", "pit_out_count"), fastest_lap
        )
        activity.commit(totals, batch)

    records = _stream_valid_laps(spark, source).where("date_start IS NOT NULL")
    records = records.select(
        "row_id",
        *SESSION_KEY,
        *alias_columns(
            window_start=window("date_start", ACTIVITY_WINDOW)["start"],
            record_count=lit(1),
            pit_out_count=coalesce_false("is_pit_out_lap").cast("int"),
            fastest_lap_seconds="lap_duration",
        ),
    )
    run_stream(warehouse, "track_activity", records, process_batch, every)
    return activity.read()


def merge_outings(intervals: DataFrame) -> DataFrame:
    """Merge each car's overlapping or closely spaced outing intervals. Duplicates have no effect."""
    is_new_outing = coalesce_false(
        micros_between("last_seen", "first_start") > MAX_OUTING_GAP
    )
    aggregations = {
        "first_start": F.min("first_start"),
        "last_start": F.max("last_start"),
        "first_lap": F.min("first_lap"),
        "last_lap": F.max("last_lap"),
        "fastest_lap_seconds": F.min("fastest_lap_seconds"),
    }

    def merge_intervals(df: DataFrame, by_start_time: Ordered) -> DataFrame:
        df = by_start_time.add(df, last_seen=aggregate_preceding(F.max, "last_start"))
        df = by_start_time.add(df, outing=so_far(F.sum, is_new_outing.cast("int")))
        return (
            df.groupBy(*CAR, "outing")
            .agg(*alias_columns(**aggregations))
            .drop("outing")
        )

    return Ordered(CAR, list(aggregations), detect_skewed_groups(CAR, intervals)).apply(
        intervals, merge_intervals
    )


@job
def stream_driver_outings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each car's incoming laps into outings, separated by time in the garage.

    Only outings are stored, not individual laps. A late-arriving lap can merge two outings.
    """
    warehouse = Warehouse(spark, target)
    outings = warehouse.growing_table("live.outings", _OUTING_SCHEMA, CAR)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        intervals = union_all([batch_df, outings.lookup(batch_df, CAR, before=batch)])
        outings.commit(merge_outings(intervals), batch)

    single_lap_outings = (
        _stream_valid_laps(spark, source)
        .where("date_start IS NOT NULL")
        .select(
            *CAR, "date_start", "date_start", "lap_number", "lap_number", "lap_duration"
        )
        .toDF(*_OUTING_SCHEMA)
    )
    run_stream(warehouse, "outings", single_lap_outings, process_batch, every)
    return outings.read()


def rank_fastest_drivers(laps: DataFrame) -> DataFrame:
    """Return the top drivers per season and circuit, ranked by each driver's fastest lap."""
    best_lap = F.min(struct("lap_duration", "session_key", "lap_number")).alias("best")
    rank_window = Window.partitionBy(*_LEADERBOARD_KEY).orderBy(
        "lap_duration", "driver_number"
    )
    # Spark also applies the rank limit before the shuffle, so a busy circuit does not cause skew.
    return (
        laps.groupBy(*_LEADERBOARD_KEY, "driver_number")
        .agg(best_lap)
        .select(*_LEADERBOARD_KEY, "driver_number", "best.*")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= LEADERBOARD_SIZE)
    )


@job
def stream_fastest_lap_board(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep the three fastest race drivers of each circuit and season in ``live.fastest_laps``.

    The board is all the state there is: a driver who has dropped off it can only come back with
    a quicker lap, and that lap arrives by itself.
    """
    warehouse = Warehouse(spark, target)
    leaderboard = warehouse.growing_table(
        "live.fastest_laps", _LEADERBOARD_SCHEMA, [CIRCUIT_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        raw_tables = RawTables.read(spark, source).where(
            build_pushdown_filter(batch_df, "session_key")
        )
        laps = Timing(raw_tables).races().with_session(batch_df, *_LEADERBOARD_KEY)
        leaderboard.commit(
            rank_fastest_drivers(union_all([laps, leaderboard.read(before=batch)])),
            batch,
        )

    timed_laps = (
        _stream_valid_laps(spark, source).select(*LAP_KEY, "lap_duration").dropna()
    )
    run_stream(warehouse, "fastest_laps", timed_laps, process_batch, every)
    return leaderboard.read()


def _stream_valid_laps(spark: SparkSession, source: str) -> DataFrame:
    """Stream valid raw laps, with `lap_duration` in its published format or null if not positive."""
    duration = when(col("lap_duration") > 0, seconds(raw_to_millis("lap_duration")))
    laps = stream_table(spark, source, "laps").where(is_valid_lap())
    return laps.withColumn("lap_duration", duration)
