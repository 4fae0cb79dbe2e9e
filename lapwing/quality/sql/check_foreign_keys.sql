WITH relations(child, parent) AS (VALUES
    ('gold_lap_times', 'gold_sessions'), ('laps', 'sessions'), ('drivers', 'sessions'),
    ('stints', 'sessions'), ('pit', 'sessions'), ('race_control', 'sessions'),
    ('laps', 'drivers'), ('pit', 'laps')
), children(child, parent, key) AS (
    SELECT 'gold_lap_times', 'gold_sessions', [session_key] FROM {kept_laps}
    UNION ALL SELECT table_name, 'sessions', [session_key] FROM {raw_rows}
    UNION ALL SELECT 'laps', 'drivers', [session_key, driver_number] FROM laps
    UNION ALL SELECT 'pit', 'laps', [session_key, driver_number, lap_number] FROM pit
), parents(parent, key, found) AS (
    SELECT 'gold_sessions', [session_key], true FROM {gold_sessions}
    UNION SELECT 'sessions', [session_key], true FROM sessions
    UNION SELECT 'drivers', [session_key, driver_number], true FROM drivers
    UNION SELECT 'laps', [session_key, driver_number, lap_number], true FROM laps
)
SELECT child, parent, count(key) AS checked_rows,
       count(*) FILTER (list_count(key) < len(key)) AS null_key_rows,
       count(*) FILTER (list_count(key) = len(key) AND found IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (list_count(key) = len(key) AND found IS NULL) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM relations NATURAL LEFT JOIN children NATURAL LEFT JOIN parents
GROUP BY child, parent
