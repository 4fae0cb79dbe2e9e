-- The laps that are forecast: a car's pace laps after its first three, in the later seasons.
SELECT session_key, driver_number, lap_number, lap_duration AS actual_seconds,
       list_avg((list(lap_duration::DOUBLE) OVER car)[:3]) AS baseline_seconds
FROM {pace_laps}
WHERE session_type = 'Race' AND year > 2024
WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
QUALIFY row_number() OVER car > 3
