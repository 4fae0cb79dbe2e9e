WITH RECURSIVE entries AS (
    SELECT driver_number, struct_pack(year, team_name) AS team
    FROM {silver_drivers} WHERE year IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.team, b.team AS linked
    FROM entries a JOIN entries b ON abs(a.team.year - b.team.year) = 1
    GROUP BY ALL
    HAVING bool_or(a.team.team_name = b.team.team_name)
        OR count(*) FILTER (a.driver_number = b.driver_number) >= 2
), reach(team, other) AS (
    SELECT team, team FROM entries
    UNION
    SELECT r.team, linked FROM reach r JOIN links l ON l.team = r.other
)
SELECT team.year AS year, team.team_name AS team_name, (min(other)).year AS first_year,
       (min(other)).team_name AS first_team_name, count(*) AS lineage_size,
       count(DISTINCT other.team_name) AS name_count
FROM reach
GROUP BY ALL
