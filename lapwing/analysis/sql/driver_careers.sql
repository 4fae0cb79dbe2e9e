WITH pace AS (
    SELECT driver_number, year, sum((lap_duration * 1000)::BIGINT) AS lap_ms, count(*) AS timed,
           min(lap_duration) AS fastest
    FROM {race_laps} WHERE lap_duration > 0 GROUP BY ALL
), seasons AS (
    SELECT *, replace(lower(driver_name), ' ', '') AS person,
           person != lag(person IGNORE NULLS) OVER (PARTITION BY driver_number ORDER BY year) AS is_new
    FROM {gold_driver_season_stats} LEFT JOIN pace USING (driver_number, year)
    WHERE year IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY driver_number ORDER BY year) AS career
    FROM seasons
)
SELECT driver_number, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS season_count,
       last(driver_name ORDER BY year) FILTER (driver_name IS NOT NULL) AS driver_name,
       last(team_name ORDER BY year) AS team_name,
       sum(total_laps)::BIGINT AS total_laps, sum(total_race_laps)::BIGINT AS total_race_laps,
       sum(total_pit_stops)::BIGINT AS total_pit_stops,
       (((2 * sum(lap_ms) + sum(timed)) // (2 * sum(timed)))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS avg_lap_duration_seconds,
       min(fastest) AS fastest_lap_seconds
FROM numbered
GROUP BY driver_number, career
