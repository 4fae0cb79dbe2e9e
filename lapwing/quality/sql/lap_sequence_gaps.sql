SELECT session_key, driver_number, earlier + 1 AS first_missing, lap_number - 1 AS last_missing,
       lap_number - earlier - 1 AS missing_laps
FROM (
    SELECT *, lag(lap_number, 1, 0) OVER car AS earlier
    FROM {kept_laps}
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
)
WHERE lap_number - earlier > 1
