WITH lap_times AS {gold_lap_times}
SELECT * FROM {season_stats}
