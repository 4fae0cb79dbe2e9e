-- The race runs with enough pace laps that are not learned from.
SELECT session_key, driver_number, run_number, runs.compound AS recorded_compound
FROM {stint_summary} runs JOIN {pace_laps} USING (session_key, driver_number, run_number)
WHERE session_type = 'Race' AND year IS NOT NULL AND (year > 2024 OR runs.compound = 'UNKNOWN')
GROUP BY ALL
HAVING count(*) >= 5
