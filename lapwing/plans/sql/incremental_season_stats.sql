SELECT * FROM {gold_driver_season_stats}
