SELECT session_key, driver_number, lap_number, lap_duration,
       (count(*) OVER recent)::INT AS window_laps,
       avg(lap_duration::DOUBLE) OVER recent AS mean_seconds,
       (max(lap_duration) OVER recent - min(lap_duration) OVER recent)::DECIMAL(10, 3)
           AS spread_seconds
FROM {pace_laps}
WINDOW recent AS (PARTITION BY session_key, driver_number, run_number ORDER BY lap_number
                  RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
