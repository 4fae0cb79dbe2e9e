WITH run_laps AS (
    SELECT *, if(lap_duration > 0 AND NOT is_pit_out_lap, lap_duration, NULL) AS flying,
           count(*) OVER (PARTITION BY session_key, driver_number, run_number, compound) AS alike
    FROM {gold_lap_times} NATURAL JOIN {tyre_age}
)
SELECT session_key, driver_number, run_number, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*)::INT AS lap_count,
       first(compound ORDER BY alike DESC, compound) AS compound,
       first(pit_duration ORDER BY lap_number) AS pit_duration, count(flying)::INT AS timed_laps,
       min(flying) AS best_lap_seconds, avg(flying::DOUBLE) AS mean_lap_seconds
FROM run_laps
GROUP BY session_key, driver_number, run_number
