SELECT year, circuit_short_name, c.circuit_short_name IS NOT NULL AS in_lookup, country_code,
       session_count, timed_laps, timed_laps * length_m AS distance_m,
       3.6 * length_m / fastest AS best_speed_kmh
FROM (
    SELECT year, circuit_short_name, count(DISTINCT session_key) AS session_count,
           count(*) FILTER (lap_duration > 0) AS timed_laps,
           min(lap_duration::DOUBLE) FILTER (lap_duration > 0) AS fastest
    FROM {gold_sessions} LEFT JOIN {kept_laps} USING (session_key)
    GROUP BY ALL
) LEFT JOIN circuits c USING (circuit_short_name)
