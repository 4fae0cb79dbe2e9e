"""Sample a small, self-contained dataset for tests and development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, xxhash64

from lapwing.domain import SESSION_KEY
from lapwing.models.sessions import with_session
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, overall, row_number
from lapwing.registry import job
from lapwing.sources.schemas import RAW_TABLES
from lapwing.sources.scratch import materialize
from lapwing.sources.warehouse import Warehouse

STRATIFICATION_COLUMNS = ["year", "session_type"]

_ROW_COUNT_COLUMNS = {
    "drivers": "driver_rows",
    "laps": "lap_rows",
    "stints": "stint_rows",
    "pit": "pit_rows",
    "race_control": "race_control_rows",
}


def sample_sessions(sessions: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample one in `one_in` sessions, stratified by season and type, and at least one per stratum.

    Sessions are ranked by a seeded hash of their key, so the sample is deterministic and
    independent of session date and size.
    """
    ranked_sessions = Ordered(
        STRATIFICATION_COLUMNS, [xxhash64(lit(seed), "session_key"), "session_key"]
    ).add(
        sessions.select(*SESSION_KEY, *STRATIFICATION_COLUMNS),
        place=row_number(),
        size=overall(F.sum, lit(1)),
    )
    sample_size = greatest(F.round(col("size") / one_in), lit(1))
    return ranked_sessions.where(col("place") <= sample_size).select(
        *SESSION_KEY, *STRATIFICATION_COLUMNS
    )


@job
def sample_fixture_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Copy all raw rows for a deterministic session sample (10% by default) and return row counts.

    The sample is written to the warehouse's ``fixtures`` folder and can be used as a job source.
    """
    timing = Timing.of(spark, source)
    sampled_sessions = materialize(sample_sessions(timing.sessions, one_in, seed))
    fixture_tables = (
        Warehouse(spark, target)
        .release("fixtures")
        .replace(
            {
                name: with_session(timing.raw[name], sampled_sessions, how="left_semi")
                for name in RAW_TABLES
            }
        )
    )
    row_counts = (
        union_all(
            fixture_tables[name].select(*SESSION_KEY, lit(name).alias("table"))
            for name in _ROW_COUNT_COLUMNS
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                count_if(col("table") == name).alias(alias)
                for name, alias in _ROW_COUNT_COLUMNS.items()
            )
        )
    )
    return sampled_sessions.join(row_counts, SESSION_KEY, "left").fillna(
        0, list(_ROW_COUNT_COLUMNS.values())
    )
