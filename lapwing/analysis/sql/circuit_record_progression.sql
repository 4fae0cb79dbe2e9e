WITH bests AS (
    SELECT circuit_short_name, session_key, driver_number, lap_number, lap_duration,
           s.date_start AS set_at
    FROM {kept_laps} JOIN {gold_sessions} s USING (session_key)
    WHERE session_type = 'Race' AND s.date_start IS NOT NULL AND lap_duration > 0
    QUALIFY row_number() OVER (
        PARTITION BY session_key ORDER BY lap_duration, lap_number, driver_number
    ) = 1
), records AS (
    SELECT * FROM bests b
    WHERE NOT EXISTS (
        SELECT 1 FROM bests
        WHERE circuit_short_name = b.circuit_short_name AND lap_duration <= b.lap_duration
          AND (set_at, session_key) < (b.set_at, b.session_key)
    )
)
SELECT *, (lag(lap_duration) OVER history - lap_duration)::DECIMAL(10, 3) AS improvement_seconds,
       lead(set_at) OVER history AS broken_at
FROM records
WINDOW history AS (PARTITION BY circuit_short_name ORDER BY set_at, session_key)
