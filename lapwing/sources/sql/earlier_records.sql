-- The rows of all six raw tables in the shape of landed records, before all of which they come.
SELECT * REPLACE ([-9223372036854775807, row_id] AS row_id)
FROM (
    SELECT 'sessions' AS endpoint, * FROM sessions
    UNION ALL BY NAME SELECT 'drivers' AS endpoint, * FROM drivers
    UNION ALL BY NAME SELECT 'laps' AS endpoint, * FROM laps
    UNION ALL BY NAME SELECT 'stints' AS endpoint, * FROM stints
    UNION ALL BY NAME SELECT 'pit' AS endpoint, * FROM pit
    UNION ALL BY NAME SELECT 'race_control' AS endpoint, * FROM race_control
)
