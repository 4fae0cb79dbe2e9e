WITH s AS {gold_sessions}
SELECT driver_number, year, count(*) AS total_laps,
       count(*) FILTER (session_type = 'Race') AS race_laps,
       count(DISTINCT session_key) AS session_count, min(session_key) AS first_session_key
FROM {kept_laps} JOIN s USING (session_key)
ANTI JOIN (SELECT driver_number, year FROM drivers JOIN s USING (session_key))
    USING (driver_number, year)
WHERE year IS NOT NULL
GROUP BY ALL
