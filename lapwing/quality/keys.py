"""Key integrity checks: primary keys, foreign keys and raw lap reconciliation.

Rows are pre-aggregated per key on the map side, so skewed keys add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from lapwing.domain import CAR, LAP_KEY, SESSION_KEY
from lapwing.functions.columns import (
    all_not_null,
    alias_columns,
    coalesce_false,
    coalesce_zero,
    sum_if,
    sum_columns,
)
from lapwing.functions.laps import is_valid_lap
from lapwing.models.timing import Source, Timing
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import previous_non_null
from lapwing.registry import job
from lapwing.sources.schemas import PRIMARY_KEYS, RECORD_FIELDS
from lapwing.sources.scratch import materialize

_ORPHAN_COUNT_COLUMNS = ["checked_rows", "null_key_rows", "orphan_rows", "orphan_keys"]


def count_orphans(
    child: DataFrame, parent: DataFrame, key_columns: Sequence[str], row_count_sql: str
) -> DataFrame:
    """Return a single row with the child table's total, null-key and orphan counts.

    Each row of `child` is weighted by the SQL expression `row_count_sql`.
    """
    key_counts = (
        child.selectExpr(
            *key_columns, f"{row_count_sql} AS child_rows", "0 AS parent_rows"
        )
        .union(parent.selectExpr(*key_columns, "0", "1"))
        .groupBy(*key_columns)
        .agg(*sum_columns("child_rows", "parent_rows"))
    )
    return key_counts.agg(*_build_orphan_aggregates(key_columns))


def count_duplicates(
    df: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return a single row counting keys, duplicate rows and keys with conflicting values."""
    record = struct(*value_columns)
    key_counts = df.groupBy(*key_columns).agg(
        *alias_columns(
            key_rows=F.count("*"), conflicting=F.min(record) != F.max(record)
        )
    )
    has_complete_key = all_not_null(key_columns)
    duplicate_count = col("key_rows") - 1
    return key_counts.agg(
        *alias_columns(
            row_count=coalesce_zero(F.sum("key_rows")),
            null_key_rows=sum_if(~has_complete_key, "key_rows"),
            distinct_keys=count_if(has_complete_key),
            repeated_keys=count_if(has_complete_key & (duplicate_count > 0)),
            surplus_rows=sum_if(has_complete_key, duplicate_count),
            conflicting_keys=count_if(has_complete_key & col("conflicting")),
        )
    )


@job
def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count gold laps and raw rows that reference a nonexistent session, driver or lap."""
    timing = Timing.of(spark, source)
    raw = timing.raw
    # Scan laps only once: the pit stop check yields one row per car, which the other checks reuse.
    car_counts = materialize(
        raw["pit"]
        .selectExpr(*LAP_KEY, "1 AS child_rows", "0 AS parent_rows")
        .union(raw["laps"].selectExpr(*LAP_KEY, "0", "1"))
        .groupBy(*LAP_KEY)
        .agg(*sum_columns("child_rows", "parent_rows"))
        .groupBy(*CAR)
        .agg(
            *_build_orphan_aggregates(LAP_KEY),
            *alias_columns(
                lap_rows=F.sum("parent_rows"),
                published=count_if(is_valid_lap() & (col("parent_rows") > 0)),
            ),
        )
    )
    gold_lap_counts = (
        timing.laps().withColumn("published", lit(1)) if timing.built else car_counts
    )
    gold_orphans = count_orphans(
        gold_lap_counts, timing.sessions, SESSION_KEY, "published"
    )
    checks = {
        ("gold_lap_times", "gold_sessions"): gold_orphans,
        ("laps", "sessions"): count_orphans(
            car_counts, raw["sessions"], SESSION_KEY, "lap_rows"
        ),
        ("laps", "drivers"): count_orphans(car_counts, raw["drivers"], CAR, "lap_rows"),
        ("pit", "laps"): car_counts.agg(*sum_columns(*_ORPHAN_COUNT_COLUMNS)).fillna(0),
    }
    for child in ("drivers", "stints", "pit", "race_control"):
        checks[child, "sessions"] = count_orphans(
            raw[child], raw["sessions"], SESSION_KEY, "1"
        )
    return union_all(
        counts.select(*alias_columns(child=lit(child), parent=lit(parent)), "*")
        for (child, parent), counts in checks.items()
    ).withColumn("passed", col("orphan_rows") == 0)


@job
def check_raw_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Check the six raw tables' primary keys, distinguishing duplicate loads from conflicts."""
    raw = Timing.of(spark, source).raw

    def check_table(table_name: str, key_columns: Sequence[str]) -> DataFrame:
        value_columns = [
            field for field in RECORD_FIELDS[table_name] if field not in key_columns
        ]
        return count_duplicates(raw[table_name], key_columns, value_columns).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        check_table(name, key_columns) for name, key_columns in PRIMARY_KEYS.items()
    )


@job
def lap_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each session's raw lap rows into published, invalid and duplicate counts."""
    raw = Timing.of(spark, source).raw
    key_counts = raw["laps"].groupBy(*LAP_KEY).agg(F.count("*").alias("key_rows"))
    sessions = raw["sessions"].selectExpr(*SESSION_KEY, "true AS known").dropna()
    has_complete_key = all_not_null(LAP_KEY)
    is_valid = is_valid_lap()
    return (
        union_all([key_counts, sessions])
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                known_session=coalesce_false(F.max("known")),
                raw_rows=coalesce_zero(F.sum("key_rows")),
                null_key_rows=sum_if(~has_complete_key, "key_rows"),
                bad_number_rows=sum_if(has_complete_key & ~is_valid, "key_rows"),
                duplicate_rows=sum_if(is_valid, col("key_rows") - 1),
                published_laps=count_if(is_valid),
            )
        )
    )


@job
def lap_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each car's lap numbers, which should be consecutive from 1."""
    timing = Timing.of(spark, source)
    laps = timing.lap_order.add(
        timing.laps(), lap_before=previous_non_null("lap_number")
    )
    expected_lap = coalesce_zero("lap_before") + 1
    lap_number = col("lap_number")
    return laps.where(expected_lap < lap_number).select(
        *CAR,
        *alias_columns(
            first_missing=expected_lap,
            last_missing=lap_number - 1,
            missing_laps=lap_number - expected_lap,
        ),
    )


def _build_orphan_aggregates(key_columns: Sequence[str]) -> list[Column]:
    """Build the orphan check aggregates over per-key `child_rows` and `parent_rows` counts."""
    has_complete_key = all_not_null(key_columns)
    is_orphan = has_complete_key & expr("child_rows > 0 AND parent_rows = 0")
    counts = (
        coalesce_zero(F.sum("child_rows")),
        sum_if(~has_complete_key, "child_rows"),
        sum_if(is_orphan, "child_rows"),
        count_if(is_orphan),
    )
    return [count.alias(name) for count, name in zip(counts, _ORPHAN_COUNT_COLUMNS)]
