WITH records AS (SELECT endpoint AS table_name, * FROM {landed_records})
SELECT table_name, session_key, driver_number, lap_number, lap_duration, COLUMNS('sector'),
       date_start, is_pit_out_lap
FROM records WHERE endpoint = 'laps'
UNION ALL BY NAME
SELECT table_name, session_key, driver_number, lap_number, lane_duration
FROM records WHERE endpoint = 'pit'
UNION ALL BY NAME
SELECT table_name, session_key, driver_number, stint_number, lap_start, lap_end, compound
FROM records WHERE endpoint = 'stints'
UNION ALL BY NAME
SELECT table_name, session_key, category, date, message
FROM records WHERE endpoint = 'race_control'
