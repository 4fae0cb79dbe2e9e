-- The accepted season statistics of the raw rows and the landed records together.
WITH bronze AS MATERIALIZED (
    SELECT * FROM {earlier_records} UNION ALL BY NAME SELECT * FROM {landed_records}
)
SELECT * FROM (
    WITH sessions AS (
        SELECT row_id, session_key, session_name, session_type, date_start, date_end, year,
               circuit_short_name, country_name, location
        FROM bronze WHERE endpoint = 'sessions'
    ), drivers AS (
        SELECT row_id, session_key, driver_number, full_name, team_name
        FROM bronze WHERE endpoint = 'drivers'
    ), laps AS (
        SELECT row_id, session_key, driver_number, lap_number, lap_duration, COLUMNS('sector'),
               date_start, is_pit_out_lap
        FROM bronze WHERE endpoint = 'laps'
    ), pit AS (
        SELECT session_key, driver_number, lap_number, lane_duration FROM bronze WHERE endpoint = 'pit'
    ), stints AS (
        SELECT session_key, driver_number, lap_start, lap_end, compound
        FROM bronze WHERE endpoint = 'stints'
    ), race_control AS (
        SELECT session_key, category, date FROM bronze WHERE endpoint = 'race_control'
    ), accepted_sessions AS (
        SELECT *, 0 AS row_id FROM {gold_sessions}
        WHERE date_start IS NOT NULL AND year BETWEEN 2023 AND 2026
          AND session_type IN ('Practice', 'Qualifying', 'Race', 'Sprint')
    ), lap_times AS (SELECT * FROM {gold_lap_times} WHERE (lap_duration <= 0) IS NOT TRUE)
    SELECT * FROM (WITH sessions AS (SELECT * FROM accepted_sessions) SELECT * FROM {season_stats})
)
WHERE driver_name IS NOT NULL
