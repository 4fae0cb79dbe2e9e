-- The season summary of the laps that the enclosing statement calls lap_times.
WITH driven AS (
    SELECT l.*, year, session_type = 'Race' AS race
    FROM lap_times l JOIN {gold_sessions} USING (session_key)
), totals AS (
    SELECT driver_number, year, driver_name, team_name,
           count(lap_number)::INT AS total_laps,
           (count(*) FILTER (race))::INT AS total_race_laps,
           sum((lap_duration * 1000)::BIGINT) FILTER (race) AS lap_ms,
           count(lap_duration) FILTER (race) AS timed,
           min(lap_duration) FILTER (race) AS fastest_lap_seconds,
           sum((pit_duration * 1000)::BIGINT) FILTER (race) AS pit_ms,
           count(pit_duration) FILTER (race) AS stops,
           (count(*) FILTER (race AND under_safety_car))::INT AS laps_under_safety_car,
           (count(*) FILTER (race AND under_vsc))::INT AS laps_under_vsc,
           (count(*) FILTER (race AND compound = 'SOFT'))::INT AS soft_lap_count,
           (count(*) FILTER (race AND compound = 'MEDIUM'))::INT AS medium_lap_count,
           (count(*) FILTER (race AND compound = 'HARD'))::INT AS hard_lap_count
    FROM {silver_drivers} LEFT JOIN driven USING (driver_number, year)
    GROUP BY ALL
)
SELECT driver_number, year, driver_name, team_name, total_laps, total_race_laps,
       ((sign(lap_ms) * ((2 * abs(lap_ms) + timed) // (2 * timed)))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS avg_lap_duration_seconds,
       fastest_lap_seconds, stops::INT AS total_pit_stops,
       ((sign(pit_ms) * ((2 * abs(pit_ms) + stops) // (2 * stops)))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS avg_pit_duration_seconds,
       COLUMNS('^laps_under_|_lap_count$')
FROM totals
