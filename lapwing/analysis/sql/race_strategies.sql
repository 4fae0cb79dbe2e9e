SELECT *, count(*) OVER (PARTITION BY session_key, strategy) AS drivers_on_strategy
FROM (
    SELECT session_key, driver_number, string_agg(compound, '-' ORDER BY run_number) AS strategy,
           (count(*) - 1)::INT AS stop_count,
           string_agg(first_lap::VARCHAR, ',' ORDER BY first_lap) FILTER (run_number > 1)
               AS stop_laps,
           max(last_lap) AS last_lap
    FROM {stint_summary} JOIN {gold_sessions} USING (session_key)
    WHERE session_type = 'Race'
    GROUP BY ALL
)
