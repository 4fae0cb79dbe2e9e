"""Source monitors for data freshness and category drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, shiftright, xxhash64
from pyspark.sql.types import IntegralType

from lapwing.domain import SESSION_KEY
from lapwing.functions.clock import (
    DAY,
    SECOND,
    micros_between,
    format_year_month,
    utc_month,
    whole,
)
from lapwing.functions.columns import alias_columns, coalesce_false, sum_if
from lapwing.functions.laps import is_flag_event
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered
from lapwing.registry import job
from lapwing.sources.schemas import RAW_TABLES
from lapwing.sources.scratch import materialize

# A row is late if it is loaded more than this long after its session began.
LATE_ARRIVAL_THRESHOLD = DAY

# Row IDs that differ only in this many low-order bits are deduplicated in the same task.
_ID_BUCKET_BITS = 10


@job
def source_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Report total and late-arriving row counts per raw table and load month."""
    timing = Timing.of(spark, source)
    raw_rows = union_all(
        timing.raw[name].select(
            lit(name).alias("table_name"), "row_id", *SESSION_KEY, "loaded_at"
        )
        for name in RAW_TABLES
    )
    raw_rows = raw_rows.withColumn("id_block", _compute_id_bucket(raw_rows))
    id_ordering = Ordered.sized_for(["id_block", "table_name"], ["row_id"], raw_rows)
    load_counts = (
        id_ordering.apply(raw_rows, lambda df, _: df.distinct())
        .groupBy("table_name", *SESSION_KEY, "loaded_at")
        .agg(count("*").alias("load_rows"))
    )
    delay = micros_between("date_start", "loaded_at")
    return (
        timing.with_session(load_counts, "date_start", how="left")
        .groupBy("table_name", utc_month("loaded_at").alias("load_month"))
        .agg(
            *alias_columns(
                row_count=F.sum("load_rows"),
                late_rows=sum_if(delay > LATE_ARRIVAL_THRESHOLD, "load_rows"),
                undated_rows=sum_if(delay.isNull(), "load_rows"),
                max_delay_seconds=whole(F.max(delay), SECOND),
                last_loaded_at=F.max("loaded_at"),
            )
        )
        .withColumn("load_month", format_year_month("load_month"))
    )


@job
def race_control_category_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Count race-control events per season and category, marking previously unseen categories.

    If the API renamed a safety-car category, all flags would silently become false.
    """
    timing = Timing.of(spark, source)
    grouped_events = timing.raw["race_control"].groupBy(*SESSION_KEY, "category")
    session_counts = grouped_events.agg(count_distinct("row_id").alias("events"))
    season_counts = materialize(
        timing.with_session(session_counts, "year", how="left")
        .groupBy("year", "category")
        .agg(
            *alias_columns(
                event_count=F.sum("events"), session_count=count("session_key")
            )
        )
    )
    year = col("year")
    first_season = season_counts.select(F.min("year")).scalar()
    first_seen = F.min("year").over(Window.partitionBy("category"))
    return season_counts.withColumns(
        {
            "sets_flag": coalesce_false(is_flag_event()),
            "is_new": coalesce_false((year == first_seen) & (year > first_season)),
        }
    )


def _compute_id_bucket(df: DataFrame) -> Column:
    """Assign row IDs to small buckets, grouping adjacent integer IDs, which often share a load."""
    if isinstance(df.schema["row_id"].dataType, IntegralType):
        return shiftright("row_id", _ID_BUCKET_BITS)
    return xxhash64("row_id")
