WITH stats AS {gold_driver_season_stats}
SELECT driver_number, n.year, n.team_name, o.team_name AS previous_team_name,
       n.team_name != o.team_name AS team_changed,
       n.driver_name IS DISTINCT FROM o.driver_name AS name_changed,
       n.total_race_laps - o.total_race_laps AS race_laps_change,
       n.total_pit_stops - o.total_pit_stops AS pit_stops_change,
       (n.avg_lap_duration_seconds - o.avg_lap_duration_seconds)::DECIMAL(18, 3)
           AS avg_lap_change_seconds,
       (n.avg_pit_duration_seconds - o.avg_pit_duration_seconds)::DECIMAL(18, 3)
           AS avg_pit_change_seconds
FROM stats n JOIN stats o USING (driver_number)
WHERE n.year = o.year + 1
