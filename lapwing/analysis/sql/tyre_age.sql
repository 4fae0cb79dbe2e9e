WITH marked AS (
    SELECT *, is_pit_out_lap OR lap_number = min(lap_number) OVER car AS starts_run
    FROM {gold_lap_times}
    WINDOW car AS (PARTITION BY session_key, driver_number)
), numbered AS (
    SELECT session_key, driver_number, lap_number, compound,
           (sum(starts_run::INT) OVER car)::INT AS run_number
    FROM marked
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
)
SELECT *, (row_number() OVER run)::INT AS tyre_age
FROM numbered
WINDOW run AS (PARTITION BY session_key, driver_number, run_number ORDER BY lap_number)
