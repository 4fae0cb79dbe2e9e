-- The raw row that is published for each valid lap.
SELECT session_key, driver_number, lap_number, row_id,
       COLUMNS('duration')::VARCHAR::DECIMAL(10, 3), date_start,
       coalesce(is_pit_out_lap, false) AS is_pit_out_lap
FROM laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number > 0
QUALIFY row_number() OVER (
    PARTITION BY session_key, driver_number, lap_number
    ORDER BY laps.lap_duration::VARCHAR::DECIMAL(10, 3) NULLS LAST, row_id DESC
) = 1
