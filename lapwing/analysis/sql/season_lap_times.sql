-- All the lap times whose quantiles are estimated, per season and session type.
SELECT year, session_type, list(lap_duration) AS times
FROM {kept_laps} JOIN {gold_sessions} USING (session_key)
WHERE lap_duration > 0
GROUP BY ALL
