SELECT * EXCLUDE (ms, fastest),
       (((2 * ms + valid_laps) // (2 * valid_laps))::BIGINT * 0.001)::DECIMAL(10, 3)
           AS avg_lap_duration_seconds,
       fastest AS fastest_lap_seconds
FROM (
    SELECT driver_number, year, (count(*) FILTER (lap_duration > 0))::INT AS valid_laps,
           (count(*) FILTER (lap_duration <= 0))::INT AS invalid_laps,
           (count(lap_number) - count(lap_duration))::INT AS untimed_laps,
           sum((lap_duration * 1000)::BIGINT) FILTER (lap_duration > 0) AS ms,
           min(lap_duration) FILTER (lap_duration > 0) AS fastest
    FROM {silver_drivers} LEFT JOIN {race_laps} USING (driver_number, year)
    GROUP BY ALL
)
