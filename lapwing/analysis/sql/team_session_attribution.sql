SELECT driver_number, year, team_name, count(DISTINCT session_key) AS session_count,
       count(*) AS total_laps, count(*) FILTER (session_type = 'Race') AS race_laps,
       min(lap_duration) FILTER (session_type = 'Race' AND lap_duration > 0)
           AS fastest_race_lap_seconds
FROM {kept_laps} JOIN {gold_sessions} USING (session_key)
LEFT JOIN {car_teams} USING (session_key, driver_number)
GROUP BY ALL
