WITH placed AS (
    SELECT session_key, driver_number, lap_number, (row_number() OVER field)::INT AS position,
           lag(driver_number) OVER field AS driver_ahead,
           (epoch_us(l.date_start) - epoch_us(min(l.date_start) OVER field)) // 1000
               AS gap_to_leader_ms,
           (epoch_us(l.date_start) - epoch_us(lag(l.date_start) OVER field)) // 1000 AS interval_ms
    FROM {kept_laps} l JOIN {gold_sessions} USING (session_key)
    WHERE session_type = 'Race' AND l.date_start IS NOT NULL
    WINDOW field AS (PARTITION BY session_key, lap_number ORDER BY l.date_start, driver_number)
)
SELECT p.*, e.position - p.position AS places_gained
FROM placed p
LEFT JOIN placed e ON e.session_key = p.session_key AND e.driver_number = p.driver_number
                  AND e.lap_number = p.lap_number - 1
