WITH spans AS (
    SELECT session_key, driver_number, lap_number, l.date_start AS window_start,
           coalesce(lead(l.date_start) OVER car, date_end) AS window_end
    FROM {kept_laps} l LEFT JOIN {gold_sessions} USING (session_key)
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
)
SELECT s.*, count(DISTINCT row_id) AS event_count, min(date) AS first_event_at
FROM spans s
LEFT JOIN race_control e
    ON e.session_key = s.session_key AND window_start <= date AND date < window_end
GROUP BY ALL
