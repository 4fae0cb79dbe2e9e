-- The rows of all six raw tables, with the columns that they have in common.
SELECT 'sessions' AS table_name, row_id, session_key, loaded_at FROM sessions
UNION ALL SELECT 'drivers', row_id, session_key, loaded_at FROM drivers
UNION ALL SELECT 'laps', row_id, session_key, loaded_at FROM laps
UNION ALL SELECT 'stints', row_id, session_key, loaded_at FROM stints
UNION ALL SELECT 'pit', row_id, session_key, loaded_at FROM pit
UNION ALL SELECT 'race_control', row_id, session_key, loaded_at FROM race_control
