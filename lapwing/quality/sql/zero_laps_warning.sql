SELECT s.driver_number, s.year, s.driver_name, s.team_name, session_count AS sessions_entered,
       'warning' AS severity
FROM {gold_driver_season_stats} s
JOIN {driver_seasons} d ON s.driver_number = d.driver_number AND s.year IS NOT DISTINCT FROM d.year
WHERE total_laps = 0
