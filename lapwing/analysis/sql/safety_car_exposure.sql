SELECT circuit_short_name, count(DISTINCT session_key) AS race_count,
       count(DISTINCT session_key) FILTER (under_safety_car) AS races_with_safety_car,
       count(DISTINCT session_key) FILTER (under_vsc) AS races_with_vsc,
       count(*) AS lap_count, count(*) FILTER (under_safety_car OR under_vsc) AS neutralised_laps,
       neutralised_laps / lap_count AS neutralised_share, count(pit_duration) AS pit_stops,
       count(pit_duration) FILTER (under_safety_car OR under_vsc) AS neutralised_pit_stops
FROM {race_laps}
GROUP BY circuit_short_name
