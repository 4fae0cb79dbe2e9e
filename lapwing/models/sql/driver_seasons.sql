-- The preferred record of each driver and season, resolved or not.
SELECT driver_number, year, session_key, full_name AS driver_name, team_name,
       count(DISTINCT session_key) OVER (PARTITION BY driver_number, year) AS session_count
FROM drivers JOIN {gold_sessions} USING (session_key)
WHERE driver_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_number, year ORDER BY team_name IS NULL, session_key DESC, row_id DESC
) = 1
