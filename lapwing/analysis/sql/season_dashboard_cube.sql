SELECT grouping(year, session_type, compound)::INT AS level, year, session_type, compound,
       count(*) AS lap_count, count(DISTINCT driver_number) AS driver_count,
       count(DISTINCT session_key) AS session_count, count(pit_duration) AS pit_stop_count,
       count(*) FILTER (under_safety_car OR under_vsc) AS neutralised_laps,
       min(lap_duration) FILTER (lap_duration > 0) AS fastest_lap_seconds,
       avg(lap_duration::DOUBLE) FILTER (lap_duration > 0) AS mean_lap_seconds
FROM {gold_lap_times} JOIN {gold_sessions} USING (session_key)
GROUP BY CUBE (year, session_type, compound)
HAVING lap_count > 0
