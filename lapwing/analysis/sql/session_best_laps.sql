WITH bests AS (
    SELECT * FROM {gold_lap_times} WHERE lap_duration > 0
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number ORDER BY lap_duration, lap_number
    ) = 1
)
SELECT session_key, driver_number, (rank() OVER field)::INT AS session_rank, lap_number,
       lap_duration, compound,
       (lap_duration - min(lap_duration) OVER field)::DECIMAL(10, 3) AS gap_seconds
FROM bests
WINDOW field AS (PARTITION BY session_key ORDER BY lap_duration)
QUALIFY session_rank <= 10
