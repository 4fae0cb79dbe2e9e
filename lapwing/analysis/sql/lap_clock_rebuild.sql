WITH clock AS (
    SELECT session_key, driver_number, lap_number,
           coalesce(sum(coalesce(lap_duration, 90)) OVER earlier, 0)::DECIMAL(18, 3)
               AS elapsed_seconds,
           (count(*) FILTER (lap_duration IS NULL) OVER earlier)::INT AS assumed_laps
    FROM {kept_laps}
    WINDOW earlier AS (PARTITION BY session_key, driver_number ORDER BY lap_number
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT clock.*,
       date_start + to_microseconds((elapsed_seconds * 1000)::BIGINT * 1000) AS rebuilt_start
FROM clock LEFT JOIN {gold_sessions} USING (session_key)
