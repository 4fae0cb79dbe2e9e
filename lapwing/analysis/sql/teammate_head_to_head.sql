WITH times AS (
    SELECT session_key, year, team_name, driver_number, min(lap_duration) AS best
    FROM {kept_laps} JOIN {gold_sessions} USING (session_key)
    JOIN {car_teams} USING (session_key, driver_number)
    WHERE session_type = 'Qualifying' AND lap_duration > 0
    GROUP BY ALL
)
SELECT a.year, team_name, a.driver_number AS driver_a, b.driver_number AS driver_b,
       count(*) AS duels, count(*) FILTER (a.best < b.best) AS wins_a,
       count(*) FILTER (b.best < a.best) AS wins_b,
       median((b.best - a.best)::DECIMAL(11, 4)) AS median_gap_seconds
FROM times a JOIN times b USING (session_key, team_name)
WHERE a.driver_number < b.driver_number
GROUP BY ALL
