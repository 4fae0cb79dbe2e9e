-- The points that the tyre profiles are found among.
SELECT driver_number, year, soft_lap_count / total_race_laps AS soft_share,
       medium_lap_count / total_race_laps AS medium_share,
       hard_lap_count / total_race_laps AS hard_share
FROM {gold_driver_season_stats}
WHERE total_race_laps > 0
