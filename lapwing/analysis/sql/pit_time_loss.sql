WITH timed AS (
    SELECT *, under_safety_car OR under_vsc AS flagged FROM {race_laps} WHERE lap_duration > 0
), paces AS (
    SELECT session_key, driver_number, median(lap_duration::DECIMAL(11, 4)) AS pace
    FROM {pace_laps} GROUP BY ALL
)
SELECT o.circuit_short_name, o.flagged OR i.flagged AS neutralised, count(*) AS stop_count,
       median((o.lap_duration + i.lap_duration - 2 * pace)::DECIMAL(12, 4)) AS median_loss_seconds
FROM timed o JOIN timed i USING (session_key, driver_number)
JOIN paces USING (session_key, driver_number)
WHERE o.is_pit_out_lap AND i.lap_number = o.lap_number - 1
GROUP BY ALL
