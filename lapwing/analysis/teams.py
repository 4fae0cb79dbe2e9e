"""Driver and team history: transfers, team renames and teammate relationships."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    min_by,
    monotonically_increasing_id,
    struct,
)

from lapwing.domain import SESSION_KEY
from lapwing.functions.columns import alias_columns
from lapwing.models.drivers import get_car_teams
from lapwing.models.timing import Source, Timing
from lapwing.operators.components import with_connected_component
from lapwing.operators.frames import union_all
from lapwing.operators.ordered import Ordered, next_non_null, previous_non_null, so_far
from lapwing.operators.pairs import count_partners
from lapwing.operators.skew import join_lookup, with_group_totals
from lapwing.registry import job
from lapwing.sources.scratch import materialize

# Teams in consecutive seasons that share at least this many drivers are treated as the same team.
MIN_SHARED_DRIVERS = 2

TEAM_SEASON_KEY = ["year", "team_name"]


@job
def driver_team_history(spark: SparkSession, source: Source) -> DataFrame:
    """List each driver's continuous spells with a team, with validity ranges (SCD Type 2)."""
    timing = Timing.of(spark, source)
    driver_key = ["driver_number"]
    skewed_groups = timing.raw.crowded(driver_key, "drivers")
    session_order = Ordered(driver_key, SESSION_KEY, skewed_groups)

    entries = timing.with_session(get_car_teams(timing.raw["drivers"]), "date_start")
    entries = session_order.add(entries, team_before=previous_non_null("team_name"))
    team_changed = expr("int(team_name IS DISTINCT FROM team_before)")
    spells = (
        session_order.add(entries, spell_number=so_far(F.sum, team_changed))
        .groupBy(
            *driver_key,
            col("spell_number").cast("int").alias("spell_number"),
            "team_name",
        )
        .agg(
            *alias_columns(
                first_session_key=F.min("session_key"),
                last_session_key=F.max("session_key"),
                session_count=count("*"),
                valid_from=min_by("date_start", "session_key"),
            )
        )
    )
    return (
        Ordered(driver_key, ["spell_number"], skewed_groups)
        .add(spells, next_spell=next_non_null(struct("valid_from")))
        .select(
            *spells.columns,
            *alias_columns(
                valid_to="next_spell.valid_from", is_current=isnull("next_spell")
            ),
        )
    )


@job
def teammate_network(spark: SparkSession, source: Source) -> DataFrame:
    """Group drivers into connected components of the teammate graph, for same-car comparisons.

    Each driver gets one edge to the lowest driver number in the line-up, avoiding pairwise edges.
    """
    cars = get_car_teams(Timing.of(spark, source).raw["drivers"])
    line_ups = cars.select(
        *alias_columns(group=struct(*SESSION_KEY, "team_name"), member="driver_number")
    )
    line_ups = materialize(
        with_group_totals(line_ups, ["group"], size=count("*"), lowest=F.min("member"))
    )
    edges = line_ups.select(*alias_columns(source="member", target="lowest"))
    drivers = with_connected_component(count_partners(line_ups), "member", edges)
    return with_group_totals(
        drivers, ["component"], group_id=F.min("member"), group_size=count("*")
    ).selectExpr(
        "member AS driver_number",
        "group_id",
        "group_size",
        "partners AS teammate_count",
    )


@job
def team_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Track teams across renames, identifying each lineage by its first season.

    A team is linked to one from the previous season if they share a name or at least
    `MIN_SHARED_DRIVERS` drivers.
    """
    drivers = materialize(Timing.of(spark, source).drivers.where("year IS NOT NULL"))
    teams = drivers.select(*TEAM_SEASON_KEY).distinct()
    # Materialize so the generated IDs stay stable if a task is rerun.
    teams = materialize(teams.withColumn("team", monotonically_increasing_id()))

    driver_edges = _build_season_edges(
        join_lookup(drivers, teams, TEAM_SEASON_KEY), "driver_number"
    )
    shared_driver_counts = driver_edges.groupBy("source", "target").count()
    successor_edges = shared_driver_counts.where(
        col("count") >= MIN_SHARED_DRIVERS
    ).drop("count")
    edges = union_all([_build_season_edges(teams, "team_name"), successor_edges])

    lineages = with_group_totals(
        with_connected_component(teams, "team", edges),
        ["component"],
        first=F.min(struct(*TEAM_SEASON_KEY)),
        lineage_size=count("*"),
        name_count=count_distinct("team_name"),
    )
    origin_columns = alias_columns(
        first_year="first.year", first_team_name="first.team_name"
    )
    return lineages.select(
        *TEAM_SEASON_KEY, *origin_columns, "lineage_size", "name_count"
    )


def _build_season_edges(df: DataFrame, partition_column: str) -> DataFrame:
    """Build edges between consecutive years' `team` IDs, given one row per partition and year."""
    season_window = Window.partitionBy(partition_column).orderBy("year")
    return (
        df.withColumn("earlier", lag(struct("year", "team")).over(season_window))
        .where("earlier.year + 1 = year")
        .select(*alias_columns(source="earlier.team", target="team"))
    )
