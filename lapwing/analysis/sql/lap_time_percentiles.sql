SELECT circuit_short_name, year, session_type, count(*) AS lap_count,
       quantile_cont(lap_duration::DOUBLE, 0.1) AS p10_seconds,
       quantile_cont(lap_duration::DOUBLE, 0.5) AS p50_seconds,
       quantile_cont(lap_duration::DOUBLE, 0.9) AS p90_seconds
FROM {kept_laps} JOIN {gold_sessions} USING (session_key)
WHERE lap_duration > 0 AND NOT is_pit_out_lap
GROUP BY ALL
