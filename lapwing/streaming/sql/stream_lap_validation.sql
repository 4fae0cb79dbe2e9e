SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
       CASE WHEN session_key IS NULL OR driver_number IS NULL OR lap_number IS NULL THEN 'null_key'
            WHEN lap_number < 1 THEN 'bad_lap_number'
            WHEN session_key NOT IN (SELECT session_key FROM {gold_sessions}) THEN 'orphan'
            WHEN lap_duration <= 0 THEN 'bad_lap_duration'
            ELSE 'accepted' END AS outcome,
       count(DISTINCT row_id) AS row_count
FROM laps
GROUP BY ALL
