-- The later seasons' race laps, and whether the car pitted at their end.
SELECT session_key, driver_number, lap_number,
       (lead((lap_number - 1, is_pit_out_lap)) OVER car = (lap_number, true)) IS TRUE AS stopped
FROM {race_laps}
WHERE year > 2024
WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
