-- The landed records stand in for the raw tables.
WITH landed AS {landed_records},
sessions AS (
    SELECT row_id, session_key, session_name, session_type, date_start, date_end, year,
           circuit_short_name, country_name, location
    FROM landed WHERE endpoint = 'sessions'
), drivers AS (
    SELECT row_id, session_key, driver_number, full_name, team_name
    FROM landed WHERE endpoint = 'drivers'
), laps AS (
    SELECT row_id, session_key, driver_number, lap_number, lap_duration, COLUMNS('sector'),
           date_start, is_pit_out_lap
    FROM landed WHERE endpoint = 'laps'
), pit AS (
    SELECT session_key, driver_number, lap_number, lane_duration FROM landed WHERE endpoint = 'pit'
), stints AS (
    SELECT session_key, driver_number, lap_start, lap_end, compound
    FROM landed WHERE endpoint = 'stints'
), race_control AS (
    SELECT session_key, category, date FROM landed WHERE endpoint = 'race_control'
)
SELECT * FROM {gold_driver_season_stats}
