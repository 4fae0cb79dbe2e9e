-- The distinct valid raw lap rows that have a start, with their duration where it is positive.
SELECT DISTINCT *, if(lap_duration > 0, lap_duration, NULL)::VARCHAR::DECIMAL(10, 3) AS timed
FROM laps
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number > 0
  AND date_start IS NOT NULL
