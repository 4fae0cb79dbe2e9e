SELECT * FROM {gold_lap_times} ANTI JOIN {gold_sessions} USING (session_key)
