WITH places AS {race_positions},
out_laps AS (SELECT session_key, driver_number, lap_number FROM {kept_laps} WHERE is_pit_out_lap),
attempts AS (
    SELECT o.*, p.driver_ahead AS rival_number, min(r.lap_number) AS rival_lap,
           p.interval_ms AS gap_before_ms
    FROM out_laps o
    JOIN places p ON p.session_key = o.session_key AND p.driver_number = o.driver_number
                 AND p.lap_number = o.lap_number - 1
    JOIN out_laps r ON r.session_key = o.session_key AND r.driver_number = p.driver_ahead
                   AND r.lap_number >= o.lap_number
    GROUP BY ALL
)
SELECT a.*, own.gap_to_leader_ms - rival.gap_to_leader_ms AS gap_after_ms,
       own.position < rival.position AS succeeded
FROM attempts a
JOIN places own ON own.session_key = a.session_key AND own.driver_number = a.driver_number
               AND own.lap_number - 1 = rival_lap
JOIN places rival ON rival.session_key = a.session_key AND rival.driver_number = rival_number
                 AND rival.lap_number - 1 = rival_lap
WHERE rival_lap - a.lap_number BETWEEN 1 AND 3
