WITH published AS {gold_lap_times}
SELECT session_key, driver_number, lap_number, year, session_type, circuit_short_name, compound,
       run_number, tyre_age, lap_duration
FROM published NATURAL JOIN {tyre_age} JOIN {gold_sessions} USING (session_key)
NATURAL ANTI JOIN (
    SELECT session_key, driver_number, lap_number - 1 AS lap_number
    FROM published WHERE is_pit_out_lap
)
WHERE lap_number > 1 AND lap_duration > 0 AND pit_duration IS NULL
  AND NOT (is_pit_out_lap OR under_safety_car OR under_vsc)
QUALIFY lap_duration <= 1.07 * min(lap_duration) OVER (PARTITION BY session_key, driver_number)
