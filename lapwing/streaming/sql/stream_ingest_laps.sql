SELECT response_id, position, session_key, driver_number, lap_number, lap_duration,
       COLUMNS('sector'), date_start, is_pit_out_lap
FROM {landed_records}
WHERE endpoint = 'laps'
