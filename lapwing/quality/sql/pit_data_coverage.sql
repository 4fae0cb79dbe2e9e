SELECT *, matched_laps / nullif(pit_out_laps, 0) AS coverage
FROM (
    SELECT year, count(DISTINCT session_key) AS race_count,
           count(DISTINCT session_key) FILTER (pit_duration IS NOT NULL) AS races_with_pit_data,
           count(*) FILTER (is_pit_out_lap AND lap_number > 1) AS pit_out_laps,
           count(pit_duration) FILTER (is_pit_out_lap AND lap_number > 1) AS matched_laps,
           count(pit_duration) FILTER (NOT is_pit_out_lap) AS stray_pit_laps
    FROM {race_laps}
    GROUP BY ALL
)
