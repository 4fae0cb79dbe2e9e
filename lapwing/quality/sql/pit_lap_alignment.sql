WITH driven AS {kept_laps}, booked AS (
    SELECT DISTINCT p.session_key, p.driver_number, p.lap_number,
           CASE WHEN l.lap_number IS NULL THEN 'missing' WHEN l.is_pit_out_lap THEN 'out'
                WHEN n.is_pit_out_lap THEN 'in' ELSE 'other' END AS kind
    FROM pit p
    LEFT JOIN driven l USING (session_key, driver_number, lap_number)
    LEFT JOIN driven n ON n.session_key = p.session_key AND n.driver_number = p.driver_number
                      AND n.lap_number - 1 = p.lap_number
    WHERE p.driver_number IS NOT NULL AND p.lap_number IS NOT NULL
)
SELECT year, count(*) AS stop_count, count(*) FILTER (kind = 'out') AS on_out_lap,
       count(*) FILTER (kind = 'in') AS on_in_lap, count(*) FILTER (kind = 'other') AS on_other_lap,
       count(*) FILTER (kind = 'missing') AS on_missing_lap
FROM booked JOIN {gold_sessions} USING (session_key)
GROUP BY ALL
