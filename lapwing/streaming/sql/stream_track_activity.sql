SELECT session_key, to_timestamp(floor(epoch_us(date_start) / 300e6) * 300) AS window_start,
       count(*) AS record_count, count(*) FILTER (is_pit_out_lap) AS pit_out_count,
       min(timed) AS fastest_lap_seconds
FROM {started_laps}
GROUP BY ALL
