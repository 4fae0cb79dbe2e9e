WITH finishes AS (
    SELECT session_key, driver_number, lap_number AS last_lap,
           l.date_start + to_microseconds((lap_duration * 1000)::BIGINT * 1000) AS finished_at
    FROM {kept_laps} l JOIN {gold_sessions} USING (session_key)
    WHERE session_type = 'Race' AND l.date_start IS NOT NULL AND lap_duration > 0
    QUALIFY lap_number = max(lap_number) OVER (PARTITION BY session_key, driver_number)
)
SELECT session_key, driver_number, (row_number() OVER merit)::INT AS position, last_lap,
       finished_at, first(last_lap) OVER merit - last_lap AS laps_behind,
       if(laps_behind = 0,
          (epoch_us(finished_at) - epoch_us(first(finished_at) OVER merit)) // 1000, NULL) AS gap_ms
FROM finishes
WINDOW merit AS (PARTITION BY session_key ORDER BY last_lap DESC, finished_at, driver_number)
