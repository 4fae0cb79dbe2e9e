-- The published laps of races, with their season and circuit.
SELECT l.*, year, circuit_short_name
FROM {gold_lap_times} l JOIN {gold_sessions} USING (session_key)
WHERE session_type = 'Race'
