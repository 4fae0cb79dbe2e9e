SELECT * FROM {gold_lap_times}
