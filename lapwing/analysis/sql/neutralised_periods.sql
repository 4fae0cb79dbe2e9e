WITH flagged AS (
    SELECT *, lag(lap_number) OVER car IS DISTINCT FROM lap_number - 1 AS begins
    FROM {gold_lap_times} WHERE under_safety_car OR under_vsc
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
), periods AS (
    SELECT *, max(lap_number) FILTER (begins) OVER car AS first_lap
    FROM flagged
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
)
SELECT session_key, driver_number, first_lap, max(lap_number) AS last_lap,
       CASE WHEN NOT bool_or(under_vsc) THEN 'SafetyCar'
            WHEN NOT bool_or(under_safety_car) THEN 'VSC' ELSE 'Both' END AS kind,
       count(pit_duration)::INT AS pit_stops,
       (sum(lap_duration) FILTER (lap_duration > 0))::DECIMAL(18, 3) AS timed_seconds
FROM periods
GROUP BY session_key, driver_number, first_lap
