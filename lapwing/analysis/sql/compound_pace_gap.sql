WITH bests AS (
    SELECT circuit_short_name, session_key, driver_number, compound, min(lap_duration) AS best
    FROM {pace_laps} WHERE compound != 'UNKNOWN'
    GROUP BY ALL
)
SELECT circuit_short_name, a.compound AS compound_a, b.compound AS compound_b,
       count(*) AS pair_count, count(*) FILTER (b.best > a.best) AS a_faster_count,
       median((b.best - a.best)::DECIMAL(11, 4)) AS median_gap_seconds
FROM bests a JOIN bests b USING (circuit_short_name, session_key, driver_number)
WHERE a.compound < b.compound
GROUP BY ALL
