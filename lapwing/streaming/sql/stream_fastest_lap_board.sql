WITH versions AS (
    SELECT year, circuit_short_name, driver_number, session_key, lap_number,
           lap_duration::VARCHAR::DECIMAL(10, 3) AS lap_duration
    FROM laps JOIN {gold_sessions} USING (session_key)
    WHERE session_type = 'Race' AND driver_number IS NOT NULL AND lap_number > 0
      AND laps.lap_duration > 0
), bests AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY year, circuit_short_name, driver_number
                               ORDER BY lap_duration, session_key, lap_number) = 1
)
SELECT year, circuit_short_name, (row_number() OVER board)::INT AS place,
       * EXCLUDE (year, circuit_short_name)
FROM bests
WINDOW board AS (PARTITION BY year, circuit_short_name ORDER BY lap_duration, driver_number)
QUALIFY place <= 3
