WITH steps AS (
    SELECT *, epoch_us(date_start) - lag(epoch_us(date_start)) OVER car AS step
    FROM {started_laps}
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY date_start)
), numbered AS (
    SELECT *, count(*) FILTER (step > 180e6) OVER car AS outing
    FROM steps
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY date_start)
)
SELECT session_key, driver_number, min(date_start) AS first_start, max(date_start) AS last_start,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, min(timed) AS fastest_lap_seconds
FROM numbered
GROUP BY session_key, driver_number, outing
