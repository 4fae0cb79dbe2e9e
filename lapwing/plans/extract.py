"""Split sessions into key ranges so lap data can be fetched and delivered in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit, struct

from lapwing.domain import SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, row_number, so_far
from lapwing.operators.skew import join_lookup
from lapwing.registry import job
from lapwing.sources.schemas import SESSION_RANGE_TABLES
from lapwing.sources.scratch import materialize
from lapwing.sources.warehouse import Warehouse

SESSIONS_PER_BATCH = 25
BATCH_COLUMNS = ["batch_number", "min_key", "max_key"]


def build_key_batches(sessions: DataFrame, batch_size: int) -> DataFrame:
    """Group the distinct session keys, in ascending order, into batches of `batch_size`."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one session, not {batch_size}")
    keys = sessions.select(*SESSION_KEY).dropna().distinct()
    return (
        Ordered([], SESSION_KEY)
        .add(keys, place=row_number())
        .groupBy(expr(f"(place - 1) div {batch_size} + 1").alias("batch_number"))
        .agg(
            *alias_columns(
                min_key=F.min("session_key"),
                max_key=F.max("session_key"),
                key_count=count("*").cast("int"),
            )
        )
    )


def assign_batches(keys: DataFrame, batches: DataFrame) -> DataFrame:
    """Assign the distinct session `keys` to batches, dropping keys outside every batch's range.

    The batch table grows with the data, so it is not broadcast for a range join. Instead, batch
    starts are unioned and sorted with the keys, and the latest batch is forward-filled to each key.
    """
    batch_starts = batches.select(
        *alias_columns(session_key="min_key", begun=struct(*BATCH_COLUMNS))
    )
    is_key_row = isnull("begun")
    return (
        Ordered([], ["session_key", is_key_row])
        .add(union_all([keys, batch_starts]), batch=so_far(F.max, "begun"))
        .where(is_key_row & (col("session_key") <= col("batch.max_key")))
        .select(*SESSION_KEY, "batch.*")
    )


@job
def plan_key_batches(
    spark: SparkSession, source: Source, batch_size: int = SESSIONS_PER_BATCH
) -> DataFrame:
    """Plan the inclusive session-key ranges used to fetch lap data."""
    return build_key_batches(Timing.of(spark, source).raw["sessions"], batch_size)


@job
def extract_key_ranges(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batch_size: int = SESSIONS_PER_BATCH,
) -> DataFrame:
    """Extract lap data for all planned ranges and return counts per table and non-empty batch.

    Each table is read once for all of its batches, which are stored together in ``extracts``.
    """
    raw = Timing.of(spark, source).raw
    keys = (
        union_all(raw[name].select(*SESSION_KEY) for name in SESSION_RANGE_TABLES)
        .dropna()
        .distinct()
    )
    batch_lookup = materialize(
        assign_batches(keys, build_key_batches(raw["sessions"], batch_size))
    )
    extracts = Warehouse(spark, target).replace_each(
        {
            f"extracts.{name}": join_lookup(raw[name], batch_lookup, SESSION_KEY)
            for name in SESSION_RANGE_TABLES
        }
    )
    return (
        union_all(
            df.select(lit(name).alias("table_name"), *BATCH_COLUMNS, *SESSION_KEY)
            for name, df in zip(SESSION_RANGE_TABLES, extracts)
        )
        .groupBy("table_name", *BATCH_COLUMNS)
        .agg(
            *alias_columns(
                row_count=count("*"), session_count=count_distinct("session_key")
            )
        )
    )
