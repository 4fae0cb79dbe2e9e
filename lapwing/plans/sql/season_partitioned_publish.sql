SELECT session_key, session_type, circuit_short_name, count(lap_number) AS lap_count,
       count(DISTINCT driver_number) AS driver_count, count(pit_duration) AS pit_stop_count,
       count(*) FILTER (under_safety_car OR under_vsc) AS neutralised_laps,
       min(lap_duration) FILTER (lap_duration > 0) AS fastest_lap_seconds
FROM {gold_sessions} LEFT JOIN {gold_lap_times} USING (session_key)
WHERE year = 2024
GROUP BY ALL
